"""Profile CSV exports before and after cleaning, without a store."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.jobs.clean import export_paths, read_cleaned, read_exports
from shelftrace.plans import cleaning, profiling
from shelftrace.schemas import EXPORTS
from shelftrace.scratch import stage_to_parquet
from shelftrace.session import map_concurrently

log = logging.getLogger(__name__)

EXPORTED, CLEANED = "exported", "cleaned"


def _profile_tables(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    profile_df = profiling.profile_columns(
        {f"{stage} {kind}": df for (stage, kind), df in tables.items()}
    )
    stage, kind = (F.split("table_name", " ")[index] for index in (0, 1))
    return profile_df.select(
        stage.alias("stage"), kind.alias("table_name"), *profile_df.columns[1:]
    )


def profile_records(records: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``profiling.profile_columns`` on each export kind's accepted raw records and on its cleaned table.

    A raw column is treated as numeric if all its values parse as numbers. Quarantined records are excluded, and their
    count is logged.
    """

    def build_stages(kind: str) -> dict[tuple[str, str], DataFrame]:
        records_df = stage_to_parquet(
            records[kind].withColumn("record_text", F.lit("")), kind
        )
        accepted_df = cleaning.accepted(records_df, kind).select(*EXPORTS[kind].names)
        log.info(
            "%s: %d quarantined records are left out of the profile",
            kind,
            records_df.count() - accepted_df.count(),
        )
        cleaned_df = cleaning.kept(cleaning.clean(records_df, kind)).select(
            *cleaning.get_cleaned_columns(kind)
        )
        stages = {
            EXPORTED: profiling.infer_numeric_columns(accepted_df),
            CLEANED: cleaned_df,
        }
        return {
            (stage, kind): stage_to_parquet(df, kind) for stage, df in stages.items()
        }

    stages_by_kind = map_concurrently(
        next(iter(records.values())).sparkSession, build_stages, records
    )
    return _profile_tables(
        {key: df for stages in stages_by_kind.values() for key, df in stages.items()}
    )


def profile_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``profile_records`` on a folder of exports. If it contains only cleaned tables, profile those instead."""
    if export_paths(spark, folder):
        return profile_records(read_exports(spark, folder))
    return _profile_tables(
        {
            (CLEANED, kind): stage_to_parquet(df, kind)
            for kind, df in read_cleaned(spark, folder).items()
        }
    )
