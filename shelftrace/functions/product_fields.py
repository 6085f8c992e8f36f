"""Extract brands, authors and badges, which the detail history stores as JSON strings.

Each function takes a parsed variant and references it only once, so a parse expression can be passed in directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftrace.functions.evaluation import bind_once
from shelftrace.functions.json_literals import is_filled
from shelftrace.functions.json_values import (
    array_schema,
    as_text,
    member,
    object_schema,
)

# The brand name used for books, and the placeholder for products without a brand.
BOOK_BRAND = "Book"
UNKNOWN_BRAND = "unknown_brand"

_NAME_SEPARATOR = ", "


def _extract_strings(value: Column, path: str, key: str) -> Column:
    """Extract the string field ``key`` from each element of the array at ``path``; null for elements without one."""
    return F.transform(
        member(value, path, array_schema(object_schema(key))),
        lambda element: as_text(element[key]),
    )


def _join_names(value: Column, path: str) -> Column:
    return F.coalesce(
        F.array_join(_extract_strings(value, path, "name"), _NAME_SEPARATOR, ""),
        F.lit(""),
    )


def brand_name(brand: Column) -> Column:
    """Return the brand name for export: empty if the brand or name is missing, null if the name is not a string."""
    return bind_once(
        member(brand, "$.name"),
        lambda name: F.when(F.isnull(name), "").otherwise(as_text(name)),
    )


def author_names(brand: Column) -> Column:
    """Return a book's author names, comma-separated. A missing name becomes an empty string."""
    return _join_names(brand, "$.authors")


def badge_names(badges: Column) -> Column:
    """Return the badge names, comma-separated. Most badges have no name and become empty strings."""
    return _join_names(badges, "$")


def badge_codes(badges: Column) -> Column:
    """Return the non-null badge codes, preserving order and duplicates. Empty if ``badges`` is not an array."""
    return F.coalesce(F.array_compact(_extract_strings(badges, "$", "code")), F.array())


def brand_or_first_author(brand: Column) -> Column:
    """Return the first author's name for a book with authors, else the brand name. Null if that name is missing."""

    def resolve_name(value: Column) -> Column:
        name = as_text(member(value, "$.name"))
        first_author = member(value, "$.authors[0]", object_schema("name"))
        return F.when(
            (name == BOOK_BRAND) & F.isnotnull(first_author),
            as_text(first_author["name"]),
        ).otherwise(name)

    return bind_once(brand, resolve_name)


def reporting_brand(brand: Column) -> Column:
    """Return the name used in sales reports: a book's first author, else the brand, else ``UNKNOWN_BRAND``."""

    def resolve_name(value: Column) -> Column:
        candidates = F.array(
            brand_or_first_author(value),
            as_text(member(value, "$.name")),
            F.lit(UNKNOWN_BRAND),
        )
        return F.get(F.filter(candidates, is_filled), 0)

    return bind_once(brand, resolve_name)
