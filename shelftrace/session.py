"""Spark session configuration required by the jobs, and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

# Settings that can be changed on a running session.
RUNTIME_SETTINGS = {
    # Split join partitions skewed by a hot product or seller key, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A hot key's rows compress several times better than others, so partition size in bytes understates the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Broadcast threshold for sizes measured at runtime. Plan-time estimates still use Spark's lower default.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Duplicate keys are valid JSON. The last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Maps a setting to the one Spark falls back to when it is unset. Setting the fallback counts as overriding both.
_FALLBACK_SETTINGS = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "spark.sql.autoBroadcastJoinThreshold"
}

# Settings that only take effect at session startup.
STARTUP_SETTINGS = {
    # Above 2,000 shuffle partitions Spark reports average block sizes, which would hide hot keys from skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Streaming jobs checkpoint in every micro-batch, so have Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load generates more classes than the default codegen cache holds, so every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_SETTINGS`` to a session without overriding explicitly configured values."""
    for name, value in RUNTIME_SETTINGS.items():
        if all(
            spark.conf.get(conf_key, None) is None
            for conf_key in {name, _FALLBACK_SETTINGS.get(name, name)}
        ):
            spark.conf.set(name, value)
    return spark


def build_session(
    app_name: str = "shelftrace", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override the package defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def map_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run ``action(key)`` concurrently for a small set of keys, so straggler tasks do not leave the cluster idle."""
    keys = list(keys)
    with ThreadPoolExecutor(max_workers=max(len(keys), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
        return {key: future.result() for key, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run zero-argument callables with ``map_concurrently`` and return their results in input order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())
