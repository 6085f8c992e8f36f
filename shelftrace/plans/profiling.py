"""Data profiling for any set of tables, given as a mapping from table name to DataFrame."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from shelftrace.functions.numbers import parse_measure
from shelftrace.functions.times import ISO_FORMAT
from shelftrace.operators.frames import (
    explode_records,
    create_local_dataframe,
    alias_columns,
    union_by_name,
)
from shelftrace.operators.ordering import get_top_n_rows
from shelftrace.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    clamp_to_brackets,
    quantile_brackets,
)
from shelftrace.operators.sketches import aggregate_sketches
from shelftrace.schemas import TEXT, TIME, get_columns_by_type
from shelftrace.session import map_concurrently

Tables = Mapping[str, DataFrame]

PREVIEW_ROWS = 5

_COLUMN_KEY = ["table_name", "column_name"]
_COLUMN_KEY_SCHEMA = "table_name string, column_name string"
_STATISTICS = {
    "value_count bigint": F.count,
    "mean double": F.avg,
    "std double": F.stddev,
    "min_value double": F.min,
    "max_value double": F.max,
}
_NUMERIC_SUMMARY_SCHEMA = ", ".join(["column_no int", _COLUMN_KEY_SCHEMA, *_STATISTICS])


def _get_spark_session(tables: Tables) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def describe_numbers(tables: Tables) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per numeric column in two scans."""
    numeric_columns = {}
    for table_name, df in tables.items():
        column_names = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        if column_names:
            numeric_columns[table_name] = {
                name: F.col(name).cast("double") for name in column_names
            }

    def summarize_table(table_name: str) -> Row:
        def summarize_column(column: Column) -> Column:
            return F.struct(
                *(agg_func(column) for agg_func in _STATISTICS.values()),
                quantile_brackets(column, QUARTILES.values()),
            )

        return aggregate_sketches(
            tables[table_name],
            *map(summarize_column, numeric_columns[table_name].values()),
        ).first()

    # Use an integer column index as the shuffle key; it is far cheaper to group by than the table and column names.
    spark = _get_spark_session(tables)
    summary_rows = []
    value_dfs = []
    for table_name, summaries in map_concurrently(
        spark, summarize_table, numeric_columns
    ).items():
        column_offset = len(summary_rows)
        clamped_columns = []
        for (name, column), (*statistics, brackets) in zip(
            numeric_columns[table_name].items(), summaries
        ):
            summary_rows.append((len(summary_rows), table_name, name, *statistics))
            clamped_columns.append(clamp_to_brackets(column, brackets))
        unpivoted_df = tables[table_name].select(
            F.posexplode(F.array(*clamped_columns)).alias("position", "value")
        )
        value_dfs.append(
            unpivoted_df.select(
                (F.col("position") + column_offset).alias("column_no"), "value"
            )
        )

    quartiles = exact_quantiles(
        union_by_name(value_dfs), "value", QUARTILES, ["column_no"]
    )
    summary_df = create_local_dataframe(
        spark, summary_rows, _NUMERIC_SUMMARY_SCHEMA
    ).join(quartiles, "column_no", "left")
    return summary_df.select(
        *_COLUMN_KEY, "value_count", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def describe_texts(tables: Tables) -> DataFrame:
    """Compute count, exact distinct count and mode per string column. Ties for the mode go to the smallest value."""
    value_dfs = []
    for table_name, df in tables.items():
        column_names = get_columns_by_type(df.schema, TEXT)
        if column_names:
            column_keys_df = create_local_dataframe(
                df.sparkSession,
                [(table_name, name) for name in column_names],
                _COLUMN_KEY_SCHEMA,
            )
            labelled_df = df.withColumn("table_name", F.lit(table_name))
            value_dfs += [
                labelled_df.unpivot("table_name", column_names, "column_name", "value"),
                column_keys_df,
            ]

    # The null group has a count of 0, so null is only the mode when a column has no non-null values.
    value_counts = (
        union_by_name(value_dfs)
        .groupBy(*_COLUMN_KEY, "value")
        .agg(F.count("value").alias("n"))
    )
    return value_counts.groupBy(*_COLUMN_KEY).agg(
        F.sum("n").alias("value_count"),
        F.count("value").alias("distinct_count"),
        F.min_by("value", F.struct(-F.col("n"), "value")).alias("top_value"),
        F.nullifzero(F.max("n")).alias("top_count"),
    )


def _time_range(field: StructField | None) -> dict[str, Column]:
    if field is None or field.dataType != TIME:
        return dict.fromkeys(("min_time", "max_time"), F.lit(None).cast(TIME))
    return {"min_time": F.min(field.name), "max_time": F.max(field.name)}


def count_nulls(tables: Tables) -> DataFrame:
    """Return each column's type, row and null counts, null-count rank within its table and, for timestamps, range."""

    def profile_table(table_name: str) -> DataFrame:
        records = (
            {
                "table_name": table_name,
                "column_name": field.name,
                "data_type": field.dataType.simpleString(),
                "row_count": F.count("*"),
                "null_count": F.count_if(F.isnull(field.name)),
                **_time_range(field),
            }
            for field in tables[table_name].schema
        )
        return tables[table_name].agg(explode_records(records))

    rank_window = Window.partitionBy("table_name").orderBy(
        F.desc("null_count"), "column_name"
    )
    null_rank = F.row_number().over(rank_window).cast("bigint").alias("null_rank")
    profiles = union_by_name(map(profile_table, tables))
    return profiles.select(
        *_COLUMN_KEY,
        "data_type",
        "row_count",
        "null_count",
        null_rank,
        "min_time",
        "max_time",
    )


def infer_numeric_columns(df: DataFrame) -> DataFrame:
    """Convert each column of an all-string DataFrame to double if all of its non-null values parse as numbers."""
    failure_aggs = (
        F.count_if(F.isnotnull(name) & F.isnull(parse_measure(F.col(name))))
        for name in df.columns
    )
    failure_counts = dict(zip(df.columns, df.agg(*failure_aggs).first()))
    return df.withColumns(
        {
            name: parse_measure(F.col(name))
            for name, count in failure_counts.items()
            if count == 0
        }
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Return each column's kind (number, text, time or list), row and null counts, and kind-specific statistics."""
    data_type = F.col("data_type")
    kind = F.when(data_type == "string", "text").when(
        data_type == "timestamp_ntz", "time"
    )
    kind = (
        kind.when(data_type.startswith("array"), "list")
        .otherwise("number")
        .alias("column_kind")
    )
    numeric_stats, text_stats = (
        describe(tables).drop("value_count")
        for describe in (describe_numbers, describe_texts)
    )
    profiles = (
        count_nulls(tables)
        .join(numeric_stats, _COLUMN_KEY, "left")
        .join(text_stats, _COLUMN_KEY, "left")
    )
    stat_columns = (
        *numeric_stats.columns[2:],
        *text_stats.columns[2:],
        "min_time",
        "max_time",
    )
    return profiles.select(*_COLUMN_KEY, kind, "row_count", "null_count", *stat_columns)


def summarize_tables(tables: Tables) -> DataFrame:
    """Return one row per table with its row and column counts, column types, and its first timestamp column's range."""

    def summarize_table(table_name: str) -> DataFrame:
        schema = tables[table_name].schema
        summary = {
            "table_name": table_name,
            "row_count": F.count("*"),
            "column_count": F.lit(len(schema)).cast("bigint"),
            "column_types": ", ".join(field.simpleString() for field in schema),
            **_time_range(
                next((field for field in schema if field.dataType == TIME), None)
            ),
        }
        return tables[table_name].agg(*alias_columns(summary))

    return union_by_name(map(summarize_table, tables))


def preview_rows(tables: Tables, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` rows of each table, ordered by its first column and serialized as JSON."""

    def preview_table(table_name: str) -> DataFrame:
        df = tables[table_name]
        key = F.col(df.columns[0])
        # Only the key column is read in full. The second scan uses Parquet statistics to skip irrelevant row groups.
        max_key = df.select(key).orderBy(key).limit(limit).agg(F.max(key)).first()[0]
        row_json = F.to_json(
            F.struct(*df.columns),
            {"ignoreNullFields": "false", "timestampNTZFormat": ISO_FORMAT},
        )
        output_columns = {
            "table_name": table_name,
            "row_no": F.col("row_no"),
            "row_key": key,
            "row_json": row_json,
        }
        return get_top_n_rows(df.filter(key <= max_key), [key], limit, "row_no").select(
            *alias_columns(output_columns)
        )

    return union_by_name(
        map_concurrently(_get_spark_session(tables), preview_table, tables).values()
    )
