"""Clean CSV exports, which are untyped and may have been modified by spreadsheets and scripts.

The functions take records in the format of ``csv_files.split_records``: every field as a string, plus a ``fits`` flag
for whether the field count matches the export kind. Other columns, such as ``file_name``, pass through.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelftrace.functions.evaluation import bind_once
from shelftrace.functions.json_literals import (
    is_filled,
    normalize_json,
    parse_json_like,
)
from shelftrace.functions.json_values import array_length, element_count, is_object
from shelftrace.functions.numbers import (
    parse_measure,
    parse_whole_measure,
    parse_whole_number,
    sum_or_zero,
)
from shelftrace.functions.product_fields import (
    UNKNOWN_BRAND,
    badge_codes,
    brand_or_first_author,
)
from shelftrace.functions.times import parse_time
from shelftrace.operators.frames import (
    create_local_dataframe,
    alias_columns,
    union_by_name,
)
from shelftrace.operators.memo import Memo
from shelftrace.operators.picks import last_per_key
from shelftrace.schemas import (
    CATALOG,
    DOUBLE,
    EXPORTS,
    LONG,
    METRIC_HISTORY_TABLES,
    OBSERVATION_COLUMNS,
    TEXT,
    TIME,
    get_columns_by_type,
)
from shelftrace.sources.csv_files import split_records

DETAILS_KIND = "product_details"
QUARANTINED = "quarantined"
DROPPED = "dropped"
KEPT = "kept"
ORIGIN_COLUMNS = ["file_name", "record_no"]

# Columns that must be non-null in stored rows.
_REQUIRED_FIELDS = ("name", "product_id", "price", "quantity_sold")

_CLEANED_DETAILS_COLUMNS = (
    *("id", "product_id", "product_name", "category_name", "specifications"),
    *("seller_id", "seller_name", "seller_total_follower", "crawl_timestamp"),
    *("spec_count", "badge_count", "badge_names", "brand_name"),
)


def export_name_pattern(kind: str) -> str:
    """Return a regex matching the export file names of ``kind``, excluding snapshots and cleaned tables."""
    return rf"^{kind}(?![A-Za-z]|_latest_snapshot|_cleaned)"


def parse_export_records(export_records: DataFrame, kind: str) -> DataFrame:
    """Split the ``(file_name, record_no, record_text)`` rows of one export kind into fields, skipping headers."""
    matches_kind = F.col("file_name").startswith(kind) & F.col("file_name").rlike(
        export_name_pattern(kind)
    )
    return split_records(
        export_records.filter(matches_kind & (F.col("record_no") != 0)),
        EXPORTS[kind].names,
    )


def get_time_column(kind: str) -> str:
    """Return the name of the export's only timestamp column."""
    return get_columns_by_type(EXPORTS[kind], TIME)[0]


def get_cleaned_columns(kind: str) -> list[str]:
    """Return the column names of the cleaned table for ``kind``."""
    return list(
        _CLEANED_DETAILS_COLUMNS if kind == DETAILS_KIND else EXPORTS[kind].names
    )


def get_cleaned_csv_schema(kind: str) -> StructType:
    """Return the schema for reading a cleaned table back from CSV, where arrays are stored as JSON strings."""
    measures = OBSERVATION_COLUMNS[kind] if kind in METRIC_HISTORY_TABLES else ()
    fields = (
        StructField(name, DOUBLE) if name in measures else EXPORTS[kind][name]
        for name in get_cleaned_columns(kind)
    )
    return StructType(list(fields))


def _rejection_reason(kind: str) -> Column:
    """Return the reason a record fails validation, or null if it is valid."""
    key = F.col(EXPORTS[kind].names[0])
    timestamp = F.col(get_time_column(kind))
    return (
        F.when(~F.col("fits"), "field_count")
        .when(F.isnull(parse_whole_number(key)), "bad_id")
        .when(F.isnotnull(timestamp) & F.isnull(parse_time(timestamp)), "bad_time")
    )


def accepted(records: DataFrame, kind: str) -> DataFrame:
    """Return the records with the expected field count, an integer id, and a valid or null timestamp."""
    return records.filter(F.isnull(_rejection_reason(kind)))


def _parse_brand(text: Column) -> Column:
    return brand_or_first_author(parse_json_like(text))


def _resolve_brand(parsed_brand: Column) -> Column:
    """Return a struct of the cleaned brand ``name`` and its ``source``, or null if a brand is present but unusable."""

    def build_brand_struct(source: str, name: Column | str) -> Column:
        return F.struct(*alias_columns({"source": source, "name": name}))

    old_name = F.col("brand_name")
    return bind_once(
        parsed_brand,
        lambda name: F.when(is_filled(name), build_brand_struct("json", name))
        .when(is_filled(old_name), build_brand_struct("old_name", old_name))
        .when(F.isnull("brand"), build_brand_struct("unknown", UNKNOWN_BRAND)),
    )


def _parse_badges(text: Column) -> Column:
    return badge_codes(parse_json_like(text))


def _with_brand_and_badges(
    details: DataFrame, parsed_brand: Column, parsed_badges: Column
) -> DataFrame:
    cleaned_columns = {
        "brand_name": _resolve_brand(parsed_brand)["name"],
        "badge_names": parsed_badges,
    }
    return details.withColumns(cleaned_columns).withColumn(
        "badge_count", F.array_size("badge_names").cast("bigint")
    )


def clean(records: DataFrame, kind: str) -> DataFrame:
    """Cast and clean every record and add its status as ``verdict``. No rows are removed.

    Records with a ``fault`` are marked as quarantined, and only those retain their ``record_text``. Detail records
    without a seller are marked as dropped. Non-numeric measures become null and their records are kept.
    """
    typed_columns = {
        name: parse_whole_number(F.col(name))
        for name in get_columns_by_type(EXPORTS[kind], LONG)
    }
    typed_columns[get_time_column(kind)] = parse_time(F.col(get_time_column(kind)))
    if kind in METRIC_HISTORY_TABLES:
        typed_columns.update(
            {name: parse_measure(F.col(name)) for name in OBSERVATION_COLUMNS[kind]}
        )
    df = records.withColumns({"fault": _rejection_reason(kind), **typed_columns})

    status = F.when(F.isnotnull("fault"), QUARANTINED)
    if kind == DETAILS_KIND:
        status = status.when(F.isnull("seller_id"), DROPPED)
        df = _with_brand_and_badges(
            df, _parse_brand(F.col("brand")), _parse_badges(F.col("badges"))
        )

    metadata_columns = (
        name
        for name in records.columns
        if name not in (*EXPORTS[kind].names, "fits", "record_text")
    )
    return df.select(
        *metadata_columns,
        status.otherwise(KEPT).alias("verdict"),
        "fault",
        F.when(F.isnotnull("fault"), F.col("record_text")).alias("record_text"),
        *get_cleaned_columns(kind),
    )


def clean_view(view: DataFrame, kind: str, table: DataFrame) -> DataFrame:
    """Clean a view of ``table`` as if it had been exported to CSV, without the round trip through text."""
    conversions = {
        name: F.nullif(name, F.lit(""))
        for name in get_columns_by_type(view.schema, TEXT)
    }
    if kind in METRIC_HISTORY_TABLES:
        conversions.update(
            {name: F.col(name).cast("double") for name in OBSERVATION_COLUMNS[kind]}
        )
    df = view.withColumns(conversions)
    if kind == DETAILS_KIND:
        memo = Memo.of(table, table.count(), brand=_parse_brand, badges=_parse_badges)
        offers = memo.recall(df.filter(F.isnotnull("seller_id")))
        df = _with_brand_and_badges(offers, memo.result("brand"), memo.result("badges"))
    return df.select(*get_cleaned_columns(kind))


def to_store_schema(records: DataFrame, kind: str) -> DataFrame:
    """Convert every record to the store table's schema, keeping its lineage columns and leaving strings unchanged.

    Records that ``clean`` would quarantine, or that lack a required value, get a ``fault`` and their ``record_text``.
    """
    parsers = {
        LONG: parse_whole_measure,
        DOUBLE: parse_measure,
        TIME: parse_time,
        TEXT: lambda text: text,
    }
    typed_columns = {
        field.name: parsers[field.dataType](F.col(field.name))
        for field in CATALOG[kind]
    }
    null_checks = (
        F.when(F.isnull(name), f"no_{name}")
        for name in _REQUIRED_FIELDS
        if name in typed_columns
    )
    df = records.withColumns(
        {"fault": _rejection_reason(kind), **typed_columns}
    ).withColumn("fault", F.coalesce("fault", *null_checks))
    record_text = F.when(F.isnotnull("fault"), F.col("record_text")).alias(
        "record_text"
    )
    return df.select(*ORIGIN_COLUMNS, "fault", record_text, *typed_columns)


def kept(validated_df: DataFrame) -> DataFrame:
    """Return the rows that ``clean`` marked as kept, without the validation columns."""
    return validated_df.filter(F.col("verdict") == KEPT).drop(
        "verdict", "fault", "record_text"
    )


def get_latest_records(cleaned_df: DataFrame, kind: str) -> DataFrame:
    """Deduplicate by key, keeping the last record of the newest export. A kind's file names sort chronologically."""
    return last_per_key(cleaned_df, EXPORTS[kind].names[:1], ORIGIN_COLUMNS)


def quarantined(validated_df: DataFrame, kind: str) -> DataFrame:
    """Return the records that ``clean`` quarantined, with their lineage columns, rejection reason and raw text."""
    quarantined_df = validated_df.filter(F.col("verdict") == QUARANTINED).drop(
        "verdict", *get_cleaned_columns(kind)
    )
    return quarantined_df.select(F.lit(kind).alias("table_name"), "*")


def build_cleaning_summary(validated_df: DataFrame, kind: str) -> DataFrame:
    """Return a single row with the record counts by status and the time range of the kept records."""
    status = F.col("verdict")
    kept_time = F.when(status == KEPT, F.col(get_time_column(kind)))
    summary = {
        "table_name": kind,
        "records_read": F.count("*"),
        "quarantined_rows": F.count_if(status == QUARANTINED),
        "dropped_rows": F.count_if(status == DROPPED),
        "row_count": F.count_if(status == KEPT),
        "column_count": F.lit(len(get_cleaned_columns(kind))).cast("bigint"),
        "min_time": F.min(kept_time),
        "max_time": F.max(kept_time),
    }
    return validated_df.agg(*alias_columns(summary))


def build_coercion_report(records_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Count each measure's parsed, empty and unparsable values in accepted records, and report the top bad value."""

    def unpivot_measures(kind: str) -> DataFrame:
        # A placeholder row with weight 0 keeps a kind in the report even if it has no accepted records.
        placeholder_df = create_local_dataframe(
            records_by_kind[kind].sparkSession, [(0,)], "weight int"
        )
        weighted_df = union_by_name(
            [
                accepted(records_by_kind[kind], kind).withColumn("weight", F.lit(1)),
                placeholder_df,
            ]
        )
        unpivoted_df = weighted_df.unpivot(
            "weight", list(OBSERVATION_COLUMNS[kind]), "column_name", "text"
        )
        return unpivoted_df.withColumn("table_name", F.lit(kind))

    # Parsable values collapse into one group, so only the few distinct unparsable values are shuffled.
    is_parsable = F.col("parses")
    weight = F.col("weight")
    counts = (
        union_by_name(map(unpivot_measures, records_by_kind))
        .withColumn("parses", F.isnotnull(parse_measure(F.col("text"))))
        .groupBy(
            "table_name",
            "column_name",
            is_parsable,
            F.when(~is_parsable, F.col("text")).alias("bad_text"),
        )
        .agg(F.sum(weight).alias("weight"))
    )
    is_malformed = F.isnotnull("bad_text")
    return counts.groupBy("table_name", "column_name").agg(
        sum_or_zero(F.when(is_parsable, weight)).alias("parsed_count"),
        sum_or_zero(F.when(~is_parsable & ~is_malformed, weight)).alias("empty_count"),
        sum_or_zero(F.when(is_malformed, weight)).alias("unparsable_count"),
        F.min_by("bad_text", F.when(is_malformed, F.struct(-weight, "bad_text"))).alias(
            "top_unparsable"
        ),
    )


def _describe_json(text: Column) -> Column:
    def describe(parse_result: Column) -> Column:
        value = parse_result["value"]
        json_type = (
            F.when(is_object(value), "object")
            .when(F.isnotnull(array_length(value)), "array")
            .otherwise("scalar")
        )
        fields = {
            "value_kind": json_type,
            "element_count": element_count(value),
            "json_text": F.to_json(value),
        }
        fields_if_parsed = {
            name: F.when(F.isnotnull(value), column) for name, column in fields.items()
        }
        return F.struct(
            *alias_columns({"read_as": parse_result["read_as"], **fields_if_parsed})
        )

    return bind_once(normalize_json(text), describe)


def normalize_json_fields(
    df: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    """Unpivot JSON-like columns to one row per value, with its parse method, type, size and normalized JSON."""
    described_df = df.select(
        *keys, *(_describe_json(F.col(name)).alias(name) for name in columns)
    )
    return described_df.unpivot(keys, columns, "column_name", "description").select(
        *keys, "column_name", "description.*"
    )


def audit_details(records: DataFrame) -> DataFrame:
    """Count each details file's accepted records by brand name source and by whether they have a seller."""
    source = F.col("source")
    rows_with_seller = F.count(parse_whole_number(F.col("seller_id")))
    counts = {
        "rows_before": F.count("*"),
        "brand_from_json": F.count_if(source == "json"),
        "brand_from_old_name": F.count_if(source == "old_name"),
        "brand_unknown": F.count_if(source == "unknown"),
        "brand_still_null": F.count_if(F.isnull(source)),
        "missing_seller": F.count("*") - rows_with_seller,
        "rows_after": rows_with_seller,
    }
    brand_source_df = accepted(records, DETAILS_KIND).withColumn(
        "source", _resolve_brand(_parse_brand(F.col("brand"))).source
    )
    return brand_source_df.groupBy("file_name").agg(*alias_columns(counts))
