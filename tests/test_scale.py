"""Tests that jobs stay parallel on large, skewed tables, based on their query plans and partition sizes."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.operators.joins import join_lookup
from shelftrace.operators.ordering import with_row_number, with_running_totals
from shelftrace.plans import features, series, sightings, snapshot
from shelftrace.schemas import CATALOG, HISTORY_TABLES
from shelftrace.sources.tables import Catalog
from tests.support import at, make_catalog, with_sequential_ids, session_settings

SIGHTINGS, PRODUCTS, RUNS = 240_000, 4_000, 40

# Simulate terabyte scale on a few megabytes: disable broadcast joins and allow partitions of any size to be split.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    """Build a skewed catalog where product 0 has a third of the observations in each run, but only one in the last."""
    data_dir = tmp_path_factory.mktemp("skewed")
    row_id = F.col("id")
    run_index = F.floor(row_id * RUNS / SIGHTINGS)
    is_hot_key = ((row_id % 3 == 0) & (run_index < RUNS - 1)) | (
        row_id == SIGHTINGS - 1
    )
    columns = {
        "product_id": F.when(is_hot_key, 0).otherwise(
            F.floor(row_id * 2 / 3) % PRODUCTS + 1
        ),
        "crawl_timestamp": F.lit("2026-03-01 10:00").cast("timestamp_ntz")
        + F.make_dt_interval(run_index.cast("int")),
        "price": F.lit(10.0),
        "brand": F.lit('{"name": "Acme"}'),
    }
    history_dfs = dict.fromkeys(
        HISTORY_TABLES, spark.range(SIGHTINGS, numPartitions=8).withColumns(columns)
    )
    for table, schema in CATALOG.items():
        history_dfs.get(table, spark.range(PRODUCTS + 1)).to(schema).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return Catalog.open(spark, str(data_dir))


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition of the final stage."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "step",
    [
        lambda catalog: sightings.join_known_products(catalog.prices, catalog.products),
        lambda catalog: join_lookup(
            catalog.prices, catalog.prices.groupBy("product_id").count(), "product_id"
        ),
        lambda catalog: series.group_observations(catalog.prices, catalog.products),
    ],
    ids=["join to products", "join to an aggregate", "series"],
)
def test_hot_key_is_split_or_aggregated_when_broadcast_is_disabled(
    spark, catalog, step
):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        assert max_partition_fraction(step(catalog)) < 0.1


def test_join_fan_out_from_latest_timestamp_ties_is_spread_across_partitions(spark):
    base_row = {"product_id": 1, "crawl_timestamp": at("2026-03-01T10:00")}
    tied_rows = with_sequential_ids(
        {**base_row, "price": n, "quantity_sold": n, "review_count": n}
        for n in range(100)
    )
    tied_catalog = make_catalog(
        spark,
        products=[{"id": 1}, {"id": 2}],
        **dict.fromkeys(snapshot.UPDATE_TIME_COLUMNS, tied_rows),
    )
    with session_settings(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.shuffle.partitions": "8"}
    ):
        _, *joined_dfs = snapshot.iter_variant_joins(tied_catalog)
        assert all(
            max_partition_fraction(df.select("product_id", "price")) <= 1 / 4
            for df in joined_dfs
        )
        assert (
            joined_dfs[-1]
            .select("price", "quantity_sold", "review_count")
            .distinct()
            .count()
            == 100**3 + 1
        )


def test_feature_plan_prunes_columns_and_aggregates_histories_before_joins(
    spark, catalog
):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_query_plan(features.build_feature_table(catalog, at("2026-05-01")))

    assert "Or(LessThanOrEqual(crawl_timestamp," in plan
    assert not re.search(
        r"ReadSchema: .*(short_description|original_price|rating_average)", plan
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 4
    assert not re.search(r"Window|Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "step",
    [
        lambda catalog: with_row_number(catalog.products, [F.desc("id")]),
        lambda catalog: with_running_totals(catalog.products, [], "id", ["id"]),
    ],
    ids=["row numbers", "running totals"],
)
def test_ordering_is_stable_after_losing_shuffle_output_and_cached_blocks(
    spark, catalog, step
):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        df = step(catalog)
        expected = df.collect()

        java_context = spark.sparkContext._jsc
        spark_env = java_context.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for cached_rdd in java_context.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        assert df.collect() == expected
