"""Readers and writers for typed tables, text files, message topics and result tables."""
