"""Referential integrity checks for the store's tables, which have no enforced foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.numbers import sum_or_zero
from shelftrace.operators.frames import explode_records, alias_columns, union_by_name
from shelftrace.plans.sightings import PRODUCT, TIME, select_product_columns
from shelftrace.schemas import HISTORY_TABLES
from shelftrace.sources.tables import Catalog


def audit_integrity(catalog: Catalog) -> DataFrame:
    """Count null timestamps, orphan rows, products without rows and missing observations in each history table.

    Orphan rows reference an unknown product or seller, and the two are counted separately. An observation is missing if
    another history table has the product at that timestamp and this one does not. The product table and all four
    history tables are unioned and aggregated together, which avoids joins between them.
    """
    sources = {
        **catalog.tables(HISTORY_TABLES),
        "products": select_product_columns(catalog.products),
    }
    combined_df = union_by_name(
        df.withColumn("source", F.lit(name)) for name, df in sources.items()
    )
    per_observation = combined_df.groupBy(PRODUCT, TIME).agg(
        *(F.count_if(F.col("source") == name).alias(name) for name in sources)
    )

    aggregations = {"known": F.sum("products") > 0}
    for table_name in HISTORY_TABLES:
        aggregations[f"{table_name}_rows"] = F.sum(table_name)
        aggregations[f"{table_name}_undated"] = F.sum(
            F.when(F.isnull(TIME), F.col(table_name))
        )
        aggregations[f"{table_name}_missing"] = F.count_if(
            F.isnotnull(TIME) & (F.col(table_name) == 0)
        )
    per_product = per_observation.groupBy(PRODUCT).agg(*alias_columns(aggregations))

    offer_counts = (
        catalog.details.filter(F.col("seller_id") != 0).groupBy("seller_id").count()
    )
    unknown_seller_rows = (
        offer_counts.join(catalog.sellers, "seller_id", "left_anti")
        .agg(sum_or_zero("count"))
        .first()[0]
    )

    def build_report_row(table_name: str) -> dict[str, object]:
        row_count = F.col(f"{table_name}_rows")
        is_known = F.col("known")
        return {
            "table_name": table_name,
            "row_count": sum_or_zero(row_count),
            "undated_rows": sum_or_zero(f"{table_name}_undated"),
            "orphan_rows": sum_or_zero(F.when(~is_known, row_count)),
            "products_without_rows": F.count_if(is_known & (row_count == 0)),
            "unknown_seller_rows": F.lit(
                unknown_seller_rows if table_name == "product_details" else 0
            ).cast("bigint"),
            "missing_sightings": sum_or_zero(f"{table_name}_missing"),
        }

    return per_product.agg(explode_records(map(build_report_row, HISTORY_TABLES)))
