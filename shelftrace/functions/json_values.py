"""Strict JSON parsing on top of Spark's variant type.

The marketplace sends loosely typed JSON, and jobs must distinguish a missing key (SQL null) from a JSON null (a variant
null) and a number from a numeric string. JSON is therefore parsed with schemas of structs and arrays whose leaf fields
are variants, and each leaf is read with a typed accessor that returns null for any other JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftrace.functions.evaluation import bind_once

# Schemas used to test for an object or count elements without copying any values.
ANY_OBJECT = "struct<>"
_ANY_ELEMENTS = "array<struct<>>"
_ANY_MEMBERS = "map<string, struct<>>"

_EMPTY_VALUES = ("null", '""', "[]", "{}")

# Spark's JSON reader is permissive by default, and puts input that it cannot fully parse in the corrupt record column.
_CORRUPT_RECORD_COLUMN = "_damaged"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def object_schema(*leaves: str, **nested: str) -> str:
    """Build a DDL struct schema with ``leaves`` as variant fields and ``nested`` as fields with their own schemas."""
    fields = {**dict.fromkeys(leaves, "variant"), **nested}
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in fields.items())
        + ">"
    )


def array_schema(element_schema: str) -> str:
    """Build a DDL array schema. Elements that do not match ``element_schema`` parse as null and keep their position."""
    return f"array<{element_schema}>"


def parse_json(text: Column, schema: str = "variant") -> Column:
    """Parse ``text`` as exactly one JSON value with the given schema, or return null.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the input is wrapped as
    ``[text, hash of text]``: the hash sentinel is the second element only if ``text`` contains exactly one value.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    return bind_once(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel,
            member(pair, "$[0]", schema),
        ),
    )


def parse_large_object(text: Column, *leaves: str, **nested: str) -> Column:
    """Parse selected fields of a JSON object.

    Returns null unless ``text`` is exactly one object and each ``nested`` field matches its schema. Other fields are
    validated but not materialized, and the full object is never converted to a variant, which has a size limit.
    Trailing content is detected with a sentinel, as in ``parse_json``.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"pair": ['),
        text,
        F.lit(', {"_end": '),
        sentinel.cast("string"),
        F.lit("}]}"),
    )
    schema = object_schema(
        pair=array_schema(object_schema(*leaves, **nested, _end="bigint")),
        **{_CORRUPT_RECORD_COLUMN: "string"},
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        value = F.get(parsed["pair"], 0)
        trailer = F.get(parsed["pair"], 1)
        return F.when(
            F.isnull(parsed[_CORRUPT_RECORD_COLUMN]) & (trailer["_end"] == sentinel),
            value.dropFields("_end"),
        )

    return bind_once(
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid
    )


def member(value: Column, path: str, schema: str = "variant") -> Column:
    """Extract the value at a JSON path from a variant, or null if the path does not exist."""
    return F.try_variant_get(value, path, schema)


def as_text(value: Column) -> Column:
    """Return the value as a string if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Return the value as a bigint if it is a JSON integer within range, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def is_true(value: Column) -> Column:
    """Return whether the value is JSON ``true``. Never null."""
    return F.to_json(value).eqNullSafe("true")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object. Never null."""
    return F.isnotnull(value.try_cast(ANY_OBJECT))


def array_length(value: Column) -> Column:
    """Return the length of a JSON array, or null for any other type."""
    return F.array_size(value.try_cast(_ANY_ELEMENTS))


def object_size(value: Column) -> Column:
    """Return the number of keys in a JSON object, or null for any other type."""
    return F.array_size(F.map_keys(value.try_cast(_ANY_MEMBERS)))


def element_count(value: Column) -> Column:
    """Return the number of top-level elements or keys, or 0 for a scalar or missing value."""
    return F.coalesce(array_length(value), object_size(value), F.lit(0)).cast("bigint")


def integer_or_zero_if_absent(value: Column) -> Column:
    """Read a counter, defaulting to 0 because the marketplace omits zeros. JSON nulls and non-integers return null."""
    return F.when(F.isnull(value), 0).otherwise(as_integer(value))


def non_empty_json(value: Column) -> Column:
    """Serialize the value to JSON, or return null if it is missing, null, ``""``, ``[]`` or ``{}``."""
    return bind_once(
        F.to_json(value), lambda text: F.when(~text.isin(*_EMPTY_VALUES), text)
    )


def json_object(**fields: Column) -> Column:
    """Serialize the fields as a JSON object, including null fields."""
    return F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )


def json_array(serialized_elements: Column) -> Column:
    """Build a JSON array string from an array of already serialized elements."""
    return F.concat(F.lit("["), F.concat_ws(",", serialized_elements), F.lit("]"))


def append_json_members(object_json: Column, **serialized_fields: Column) -> Column:
    """Append already serialized fields to a non-empty JSON object string, skipping null fields.

    The strings are concatenated rather than re-parsed, so every key, null and number is preserved verbatim.
    """
    fragments = (
        F.concat(F.lit(f',"{name}":'), text) for name, text in serialized_fields.items()
    )
    return F.concat_ws(
        "", F.regexp_replace(object_json, r"\}\s*\z", ""), *fragments, F.lit("}")
    )
