"""Reusable DataFrame operators over keys, timestamps and conditions, with no shop-specific business logic."""
