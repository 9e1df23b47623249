"""Column expressions for URLs and IP addresses in access logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index

STATIC_FILE_ENDINGS = ("css", "js", "json", "png", "jpg", "ico")


def strip_query_and_fragment(url: Column) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def is_content_page(page: Column) -> Column:
    """Check that a page path is neither empty nor a static asset."""
    return (page != "") & ~page.rlike(rf"(?i)\.(?:{'|'.join(STATIC_FILE_ENDINGS)})\z")


def is_known_address(ip: Column) -> Column:
    """Check whether the server logged a client IP address rather than a placeholder."""
    return ~ip.isin("", "-")
