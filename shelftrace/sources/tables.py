"""Read catalog tables from a store or from a plain folder of ``<table>.parquet`` files or directories."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from shelftrace import schemas
from shelftrace.errors import MissingInputError, WriteConflictError
from shelftrace.session import configure
from shelftrace.sources.filesystem import Location, escape_glob
from shelftrace.sources.store import VERSIONS, Store

# Approximate minimum input split size that Spark assigns to a scan task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table_path(folder: str, table: str) -> str:
    """Return the path of a table in a plain folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def _has_plain_tables(spark: SparkSession, folder: str) -> bool:
    return any(
        Location(spark, table_path(folder, table)).exists() for table in schemas.CATALOG
    )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table from a plain folder using its declared schema."""
    return (
        configure(spark)
        .read.schema(schemas.TABLES[table])
        .parquet(escape_glob(table_path(folder, table)))
    )


def repartition_if_small(df: DataFrame, folder: str, table: str) -> DataFrame:
    """Repartition a raw text table (batch or streaming) across all cores if its scan would leave most of them idle.

    JSON and CSV compress so well that a table too small to split can still be slow to parse. Larger tables are not
    shuffled.
    """
    size_bytes, num_files = Location(df.sparkSession, table_path(folder, table)).usage()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if num_files + size_bytes / _MIN_SPLIT_BYTES <= num_cores / 2
        else df
    )


def read_raw_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table of unparsed text, repartitioning it if it is small."""
    return repartition_if_small(read_table(spark, folder, table), folder, table)


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file source options that never skip a file because of its age, however late it arrives."""
    return {
        "maxFileAge": "36500d",
        **({"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}),
    }


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files from a plain folder, oldest first."""
    location = Location(configure(spark), table_path(folder, table))
    reader = spark.readStream.schema(schemas.TABLES[table]).options(
        **file_stream_options(files_per_batch)
    )
    # The streaming file source accepts a single file only as a glob pattern.
    path = escape_glob(location.path)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if location.is_file() else path)


def stream_commits(spark: SparkSession, store_path: str) -> DataFrame:
    """Return a stream with one row per committed store version."""
    versions_path = escape_glob(f"{store_path.rstrip('/')}/{VERSIONS}")
    return (
        configure(spark)
        .readStream.options(**file_stream_options(None))
        .text(versions_path)
    )


class Catalog:
    """The six catalog tables: two dimension tables and four history tables with one row per product observation."""

    def __init__(self, reader: Callable[[str], DataFrame]):
        self.table = cache(reader)

    @classmethod
    def of(cls, **tables: DataFrame) -> Catalog:
        """Create a catalog from the given DataFrames."""
        return cls(tables.__getitem__)

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, days: Collection[date] | None = None
    ) -> Catalog:
        """Open the latest version of the store at ``path``, falling back to plain Parquet tables in that folder.

        If ``days`` is given, the store's other day partitions are pruned.
        """
        store = Store.open(spark, path)
        if store.version:
            return cls(partial(store.read, days=days))
        if not _has_plain_tables(spark, path):
            raise MissingInputError(f"there is no store at {path}")
        return cls(partial(read_table, spark, path))

    def tables(
        self, names: Iterable[str] = tuple(schemas.CATALOG)
    ) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by name."""
        return {name: self.table(name) for name in names}

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def prices(self) -> DataFrame:
        return self.table("price_history")

    @property
    def sales(self) -> DataFrame:
        return self.table("sales_history")

    @property
    def ratings(self) -> DataFrame:
        return self.table("rating_history")

    @property
    def details(self) -> DataFrame:
        return self.table("product_details")


def create_store_from_tables(
    spark: SparkSession, folder: str, store_path: str
) -> Store:
    """Create a store as a shallow clone of a plain folder's tables. No data files are copied."""
    store = Store.open(spark, store_path)
    if store.version:
        raise WriteConflictError(f"there already is a store at {store_path}")
    if not _has_plain_tables(spark, folder):
        raise MissingInputError(f"there are no catalog tables in {folder}")
    return store.adopt(
        {
            table: (table_path(folder, table), schema)
            for table, schema in schemas.CATALOG.items()
        }
    )


def open_for_update(spark: SparkSession, path: str) -> Store:
    """Open the catalog store at ``path``. A new store is initialized from any plain tables there, or starts empty."""
    store = Store.open(spark, path)
    return (
        create_store_from_tables(spark, path, path)
        if not store.version and _has_plain_tables(spark, path)
        else store
    )
