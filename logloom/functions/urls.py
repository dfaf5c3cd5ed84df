"""URL-like keywords and host names.

A keyword is URL-like when the whole string is an optional lower-case ``http://`` or
``https://`` scheme, an optional leading label, a name of ASCII letters and digits, and at
least one dot-separated suffix of letters. Paths, ports, hyphens and spaces disqualify it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole-keyword pattern for URL-like searches; \A and \z anchor the entire string, so
# a trailing line break does not slip through as it would with ^ and $.
URL_LIKE_PATTERN = r"\A(https?://)?([A-Za-z]+\.)?[A-Za-z0-9]+(\.[A-Za-z]+)+\z"

# host(x): lower-case, drop a leading http:// or https://, drop a leading www., and cut
# before the first '/', ':', '?' or '#'.
HOST_PATTERN = r"^(?:https?://)?(?:www\.)?([^/:?#]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_url_like(keyword: Column | str) -> Column:
    """True when the whole keyword looks like a URL or host name (null stays null)."""
    return _col(keyword).rlike(URL_LIKE_PATTERN)


def host_of(text: Column | str) -> Column:
    """The host part of a URL or URL-like keyword, as defined in the module docstring."""
    return F.regexp_extract(F.lower(_col(text)), HOST_PATTERN, 1)
