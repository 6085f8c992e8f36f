"""Reader for the configured list of categories to poll."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.functions.json_values import (
    array_schema,
    as_integer,
    as_text,
    object_schema,
    parse_json,
)
from shelftrace.operators.frames import create_local_dataframe
from shelftrace.operators.picks import first_per_key
from shelftrace.session import configure
from shelftrace.sources.filesystem import Location, escape_glob

log = logging.getLogger(__name__)

_CATEGORY_FILE_SCHEMA = object_schema(
    categories=array_schema(object_schema("id", "name", "url"))
)


def read_category_file(spark: SparkSession, path: str) -> DataFrame:
    """Read ``{"categories": [{"id", "name", "url"}, ...]}`` as a categories table with a 1-based ``list_order``.

    A missing or malformed file is logged and yields an empty DataFrame. Duplicate ids keep their first occurrence.
    """
    if Location(configure(spark), path).is_file():
        raw_df = spark.read.text(escape_glob(path), wholetext=True)
    else:
        raw_df = create_local_dataframe(spark, [], "value string")
    parsed_df = raw_df.select(
        parse_json(F.col("value"), _CATEGORY_FILE_SCHEMA)["categories"].alias(
            "categories"
        )
    ).dropna()
    if parsed_df.isEmpty():
        log.error("The category list %s cannot be read and counts as empty", path)

    categories = parsed_df.select(F.posexplode("categories")).select(
        as_integer(F.col("col.id")).alias("id"),
        as_text(F.col("col.name")).alias("name"),
        as_text(F.col("col.url")).alias("url"),
        (F.col("pos") + 1).alias("list_order"),
    )
    return first_per_key(categories.dropna(subset="id"), ["id"], ["list_order"])
