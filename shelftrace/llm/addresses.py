"""Column expressions for parsing URLs. Missing URL components are null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capture groups: host, port, path and query of an absolute URL.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(?::(\d*))?([^?#]*)(?:\?([^#]*))?"

# The top-level domain, or the last two labels for country-code second-level domains such as co.uk.
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)"


def _extract_or_null(text: Column, pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def extract_host(url: Column) -> Column:
    return F.lower(_extract_or_null(url, _URL_PATTERN, 1))


def extract_suffix(host: Column) -> Column:
    return _extract_or_null(host, rf"\.({_SUFFIX_PATTERN})$", 1)


def extract_domain(host: Column) -> Column:
    """Return the registered domain (the suffix plus the preceding label), or the host itself if it has no suffix."""
    return F.coalesce(_extract_or_null(host, rf"([^.]+\.{_SUFFIX_PATTERN})$", 1), host)


def url_key(url: Column) -> Column:
    """Return the SURT-style sort key that web archives use to index a URL.

    ``http://www.Example.org/A?y=2&x=1`` becomes ``org,example)/a?x=1&y=2``. The scheme, fragment, ``www`` and default
    ports are dropped. A value without a host is only lowercased, and null becomes the empty string.
    """
    host = F.array_join(
        F.reverse(
            F.split(F.regexp_replace(extract_host(url), r"^www\d*\.", ""), r"\.")
        ),
        ",",
    )
    port, path, query = (
        _extract_or_null(F.lower(url), _URL_PATTERN, group) for group in (2, 3, 4)
    )
    authority = F.concat_ws(":", host, F.when(~port.isin("80", "443"), port))
    resource = F.concat_ws(
        "?",
        F.coalesce(path, F.lit("/")),
        F.array_join(F.sort_array(F.split(query, "&")), "&"),
    )
    return F.coalesce(
        F.when(host.isNotNull(), F.concat(authority, F.lit(")"), resource)),
        F.lower(url),
        F.lit(""),
    )
