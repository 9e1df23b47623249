"""Most-viewed items per one-hour sliding window."""
