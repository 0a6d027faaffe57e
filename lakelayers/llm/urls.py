"""Column expressions for URL parsing. All parts are empty if the URL is null or lacks "://"."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the host (after the first "://", up to "/", "?" or "#"), lowercasing ASCII only."""
    return lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to "?" or "#")."""
    return _extract_url_part(url, 2)


def url_query(url: Column) -> Column:
    """Extract the query string (after the path, up to "#"), including the leading "?"."""
    return _extract_url_part(url, 3)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)
