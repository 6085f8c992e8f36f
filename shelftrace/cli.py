"""Keep and analyse the price, sales and rating history of a polled marketplace catalog."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from shelftrace.errors import ShelftraceError
from shelftrace.jobs import (
    assemble,
    clean,
    export,
    features,
    load,
    profile,
    refresh,
    restore,
    rich_details,
    training,
    upkeep,
)
from shelftrace.plans import merges
from shelftrace.plans.responses import PRODUCTS_PER_CATEGORY
from shelftrace.queries.index import QUERIES
from shelftrace.schemas import METRIC_HISTORY_TABLES
from shelftrace.session import build_session
from shelftrace.sources.csv_files import write_csv
from shelftrace.sources.run_files import read_run_files
from shelftrace.sources.store import Store
from shelftrace.sources.tables import Catalog, open_for_update, create_store_from_tables
from shelftrace.streaming import feeds
from shelftrace.streaming.ingest import watch_job

log = logging.getLogger(__name__)

_PATH_ARG_HELP = {
    "responses": "folder with the Parquet tables of stored responses",
    "tables": "folder with a <table>.parquet for each table",
    "raw": "folder of run files",
    "store": "folder of the catalog store",
    "source": "a catalog store, or a folder with a <table>.parquet for each table",
    "exports": "folder of CSV exports",
    "csv": "folder of CSV exports, or of cleaned CSV tables",
    "output": "folder to write to",
}
_MAX_DISPLAY_ROWS = 50


def _assemble(spark: SparkSession, args: Namespace) -> None:
    """Turn stored responses into run files."""
    responses = assemble.read_responses(spark, args.responses, args.categories)
    assemble.assemble_runs(responses, args.raw, args.limit).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Start a store from existing Parquet tables, without copying them."""
    create_store_from_tables(spark, args.tables, args.store)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build the store anew from all run files."""
    load.build_store(spark, args.raw, args.store)


def _update(spark: SparkSession, args: Namespace) -> None:
    """Load the run files that the store has not taken in yet."""
    load.update_store(
        spark,
        args.raw,
        args.store,
        latest=args.latest,
        file_name=args.file,
        keep_created_at=args.keep_created_at,
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Load run files as they arrive."""
    job = watch_job(spark, args.raw, files_per_batch=args.files_per_batch)
    job.start(open_for_update(spark, args.store).path, args.every).awaitTermination()


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep a derived table current as a store is loaded, or as Parquet tables gain files."""
    if Store.open(spark, args.source).version:
        job = feeds.create_store_job(spark, args.source, args.keep)
    else:
        job = feeds.create_folder_job(
            spark, args.source, args.keep, args.files_per_batch
        )
    job.start(args.output, args.every).awaitTermination()


def _refresh_sellers(spark: SparkSession, args: Namespace) -> None:
    """Bring sellers' names and follower counts up to their latest sighting."""
    files = read_run_files(spark, args.raw)
    store = open_for_update(spark, args.store)
    upkeep.merge_dimension(files, store, "sellers", merges.upsert_sellers)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Write the entries and files that a load would reject, and count them by reason."""
    output = upkeep.validate_run_files(
        read_run_files(spark, args.raw), Store.open(spark, args.output)
    )
    output.read(upkeep.REJECTED_ENTRIES).groupBy("reason").count().show()


def _load_details(spark: SparkSession, args: Namespace) -> None:
    """Give the loaded details their categories, specifications and authors, and keep those in a table of their own."""
    files = read_run_files(spark, args.raw)
    upkeep.append_full_details(
        files,
        rich_details.enrich_loaded_details(files, open_for_update(spark, args.store)),
    )


def _load_rich(spark: SparkSession, args: Namespace) -> None:
    """Load run files with categories, specifications and authors, and export the details and the compact snapshot."""
    rich_details.load_and_export(spark, args.raw, args.store, args.output)


def _log_runs(spark: SparkSession, args: Namespace) -> None:
    """Add an audit row to the store's run log for each new run file."""
    upkeep.append_run_log(
        read_run_files(spark, args.raw), open_for_update(spark, args.store)
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Remove the history rows that repeat an earlier row but for their id."""
    store = open_for_update(spark, args.store)
    upkeep.deduplicate_histories(Catalog(store.read), store)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the histories for fast reading, and print the folders that the store no longer needs."""
    for folder in upkeep.compact(open_for_update(spark, args.store)).unused_folders():
        print(folder)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the store's views as CSV."""
    manifest = export.export_store(
        spark, args.store, args.output, args.view, args.one_row_per_product
    )
    manifest.show(truncate=False)
    if not manifest.filter("status = 'failed'").isEmpty():
        raise ShelftraceError("some views could not be exported")


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Validate, type and clean CSV exports."""
    clean.clean_exports(spark, args.exports, args.output).summary.show(truncate=False)


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Write a profile of every column of CSV exports, before and after cleaning."""
    write_csv(profile.profile_folder(spark, args.csv), args.output, "export_profile")


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a store from CSV exports."""
    restore.restore_store(spark, args.exports, args.store).store.read(
        restore.REPORT_TABLE
    ).show(truncate=False)


def _csv_series(spark: SparkSession, args: Namespace) -> None:
    """Make the price series from CSV, without a store."""
    clean.price_series_from_csv(spark, args.csv, args.output)


def _series(spark: SparkSession, args: Namespace) -> None:
    """Reduce a history to a row per product, business date and section."""
    catalog = Catalog.open(spark, args.store)
    name = args.history.replace("history", "series")
    clean.write_series(
        catalog.table(args.history), args.output, name, catalog.products, args.keep
    )


def _target(spark: SparkSession, args: Namespace) -> None:
    """Write the units that each product sold in the observed period."""
    features.build_target(spark, args.store, args.output)


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Write the units that each product sold, corrected for counter glitches and recounts."""
    features.build_corrected_target(spark, args.store, args.output)


def _features(spark: SparkSession, args: Namespace) -> None:
    """Write the sales target and the feature table."""
    features.build_features(spark, args.store, args.output, args.as_of)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Load new run files, then export, clean and rebuild the features."""
    refresh.refresh(spark, args.raw, args.store, args.output, as_of=args.as_of)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate the models of period sales and save the best."""
    training.train_best_model(spark, args.store, args.output, args.as_of).show(
        truncate=False
    )


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast each product's units for the week after a cutoff, by day and in total."""
    training.forecast_week(spark, args.store, args.output, args.cutoff)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and show its first rows or write all of them as CSV."""
    rows = QUERIES[args.name](spark, args.tables)
    if args.output:
        print(write_csv(rows, args.output, args.name).path)
    else:
        rows.show(_MAX_DISPLAY_ROWS)


def build_parser() -> ArgumentParser:
    """The commands and their options."""
    parser = ArgumentParser(prog="shelftrace", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], None], *paths: str
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        options.set_defaults(run=run)
        for path in paths:
            options.add_argument(path, help=_PATH_ARG_HELP[path])
        return options

    def with_as_of(options: ArgumentParser) -> None:
        options.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="time at which ages are taken (default: now)",
        )

    def with_trigger(options: ArgumentParser) -> None:
        options.add_argument(
            "--every",
            help="keep polling at this interval, such as '1 minute' (default: run once)",
        )
        options.add_argument(
            "--files-per-batch", type=int, help="most files in one commit"
        )

    options = command(_assemble, "responses", "raw")
    options.add_argument(
        "--categories",
        help="JSON file of categories (default: the folder's categories table)",
    )
    options.add_argument(
        "--limit",
        type=int,
        default=PRODUCTS_PER_CATEGORY,
        help="products per category and run",
    )
    command(_adopt, "tables", "store")
    command(_build, "raw", "store")

    options = command(_update, "raw", "store")
    options.add_argument(
        "--keep-created-at",
        action="store_true",
        help="do not reset a known product's created_at",
    )
    one_file = options.add_mutually_exclusive_group()
    one_file.add_argument("--latest", action="store_true", help="only the newest file")
    one_file.add_argument("--file", help="only the file of this name")

    with_trigger(command(_watch, "raw", "store"))
    options = command(_monitor, "source", "output")
    options.add_argument(
        "--keep", choices=feeds.JOBS, required=True, help="the table to keep current"
    )
    with_trigger(options)
    command(_refresh_sellers, "raw", "store")
    command(_validate, "raw", "output")
    command(_load_details, "raw", "store")
    command(_load_rich, "raw", "store", "output")
    command(_log_runs, "raw", "store")
    command(_repair, "store")
    command(_compact, "store")

    options = command(_export, "store", "output")
    options.add_argument("--view", choices=["all", *export.VIEWS], default="all")
    options.add_argument(
        "--one-row-per-product",
        action="store_true",
        help="the compact form of the snapshot",
    )
    command(_clean, "exports", "output")
    command(_profile, "csv", "output")
    command(_restore, "exports", "store")
    command(_csv_series, "csv", "output")

    options = command(_series, "store", "output")
    options.add_argument(
        "--history", choices=METRIC_HISTORY_TABLES, default="price_history"
    )
    options.add_argument(
        "--keep",
        choices=["first", "last", "alone"],
        default="first",
        help="which sighting stays",
    )
    command(_target, "store", "output")
    command(_reconcile, "store", "output")
    with_as_of(command(_features, "store", "output"))
    with_as_of(command(_refresh, "raw", "store", "output"))
    with_as_of(command(_train, "store", "output"))

    options = command(_forecast, "store", "output")
    options.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="last date to learn from (default: the last)",
    )

    options = command(_query)
    options.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    options.add_argument(
        "tables",
        help=f"{_PATH_ARG_HELP['tables']}; a store will do for a query on its six tables",
    )
    options.add_argument("--output", help=_PATH_ARG_HELP["output"])
    options.epilog = "queries:\n" + "\n".join(
        f"  {name:30}{query.__doc__}" for name, query in QUERIES.items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelftrace").setLevel(logging.INFO)
    try:
        args.run(build_session(f"shelftrace {args.command}"), args)
    except ShelftraceError as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0
