"""PII detection and redaction: generate candidate spans, classify them with boosted trees, and redact the positives.

Documents are processed by a single column expression of built-in functions, with no shuffle and no Python UDFs.
"""
