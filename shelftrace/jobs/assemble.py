"""Assemble stored responses into run files for the loader."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelftrace.plans import responses as replay
from shelftrace.plans.responses import PRODUCTS_PER_CATEGORY, Responses
from shelftrace.plans.run_assembly import (
    ENTRIES_PER_DOCUMENT,
    parse_assembled_file_names,
    build_run_documents,
    run_tag,
)
from shelftrace.schemas import REQUEST_KEYS
from shelftrace.scratch import materialize_checkpoint, stage_to_parquet
from shelftrace.session import run_concurrently
from shelftrace.sources.categories import read_category_file
from shelftrace.sources.filesystem import Location
from shelftrace.sources.run_files import list_run_file_names, write_run_files
from shelftrace.sources.tables import read_table

log = logging.getLogger(__name__)


def read_responses(
    spark: SparkSession, folder: str, category_file: str | None = None
) -> Responses:
    """Read the response tables in a folder, with categories from a JSON file if given, else from the folder's table."""
    categories_df = (
        read_category_file(spark, category_file)
        if category_file
        else read_table(spark, folder, "categories")
    )
    return Responses(
        categories_df,
        **{endpoint: read_table(spark, folder, endpoint) for endpoint in REQUEST_KEYS},
    )


def assemble_runs(
    responses: Responses,
    raw_folder: str,
    limit: int = PRODUCTS_PER_CATEGORY,
    entries_per_document: int = ENTRIES_PER_DOCUMENT,
) -> DataFrame:
    """Write each run's documents to ``raw_folder``, with ``limit`` products per category. Returns one row per run.

    A rerun reuses each run's existing part file names and moves stale part files aside.
    """
    fetched_df = replay.build_fetch_outcomes(responses, limit)
    outcomes_df = stage_to_parquet(
        replay.with_followers(fetched_df, responses.follower_responses), "outcomes"
    )
    category_stats_df, run_stats_df = run_concurrently(
        outcomes_df.sparkSession,
        lambda: materialize_checkpoint(
            replay.compute_category_stats(responses, outcomes_df)
        ),
        lambda: materialize_checkpoint(replay.run_stats(responses, outcomes_df)),
    )
    bodies_df = replay.get_product_bodies(responses.product_responses)
    existing_files_df = parse_assembled_file_names(
        list_run_file_names(run_stats_df.sparkSession, raw_folder)
    )
    documents_df = build_run_documents(
        outcomes_df,
        bodies_df,
        category_stats_df,
        run_stats_df,
        existing_files_df,
        entries_per_document,
    )
    written_files_df = write_run_files(documents_df, raw_folder)
    log.info("Wrote %d run files to %s", written_files_df.count(), raw_folder)

    stale_files_df = existing_files_df.join(
        run_stats_df.select(run_tag()), "run_tag", "left_semi"
    ).join(written_files_df, "file_name", "left_anti")
    for (file_name,) in stale_files_df.select("file_name").toLocalIterator():
        (Location(run_stats_df.sparkSession, raw_folder) / file_name).set_aside()
    return run_stats_df
