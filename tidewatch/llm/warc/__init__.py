"""Parallel reader and writer for web archives in the WARC format (ISO 28500)."""
