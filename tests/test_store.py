"""Tests for store versioning, session configuration and staging of intermediate results."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelftrace import scratch
from shelftrace.errors import MissingInputError, WriteConflictError
from shelftrace.operators.frames import create_local_dataframe
from shelftrace.session import configure
from shelftrace.sources.filesystem import Location
from shelftrace.sources.store import Append, Replace, Store
from tests.support import collect_sorted_tuples

FIRST, SECOND = date(2026, 3, 1), date(2026, 3, 2)


@pytest.fixture
def store(spark, tmp_path):
    return Store.open(spark, str(tmp_path / "store")).save(numbers=spark.range(2))


def test_version_is_isolated_from_later_commits(spark, store):
    updated_store = store.commit({"numbers": Append(spark.range(5, 6))})
    assert collect_sorted_tuples(store.read("numbers")) == [(0,), (1,)]
    assert collect_sorted_tuples(Store.open(spark, store.path).read("numbers")) == [
        (0,),
        (1,),
        (5,),
    ]
    assert updated_store.last_id("numbers") == 5


@pytest.mark.parametrize(
    "hint", ["1", "", None], ids=["stale", "half written", "missing"]
)
def test_open_finds_latest_version_regardless_of_version_hint(spark, store, hint):
    latest_store = store.commit({}).commit({})
    hint_path = Path(store.path, "_versions", "_newest")
    if hint is None:
        hint_path.unlink()
    else:
        Location(spark, str(hint_path)).write_text(hint)
    assert Store.open(spark, store.path) == latest_store


def test_jvm_call_count_does_not_grow_with_versions_or_files(spark, store, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: calls.append(command)
        or original_send(command, **kwargs),
    )

    def count_open_and_list_calls() -> int:
        calls.clear()
        assert Store.open(spark, store.path).version == len(
            Location(spark, f"{store.path}/_versions").names("*.json")
        )
        return sum(command.startswith("c\n") for command in calls)

    baseline_count = count_open_and_list_calls()
    for _ in range(20):
        store = store.commit({})
    assert count_open_and_list_calls() == baseline_count


def test_commit_is_atomic_when_one_table_write_fails(spark, store):
    with pytest.raises(PySparkException):
        store.save(
            numbers=spark.range(9),
            other=spark.range(1).select(F.raise_error("lost").cast("int")),
        )
    assert Store.open(spark, store.path) == store


def test_second_writer_raises_write_conflict(spark, store):
    store.save(numbers=spark.range(3))
    with pytest.raises(WriteConflictError):
        store.save(numbers=spark.range(4))
    assert Store.open(spark, store.path).read("numbers").count() == 3


def test_day_partitions_are_overwritten_and_read_independently(spark, store):
    def replace_partitions(*rows):
        return {
            "daily": Replace(
                create_local_dataframe(spark, rows, "day date, v string"), by_day="day"
            )
        }

    store = store.commit(
        replace_partitions((FIRST, "kept"), (SECOND, "replaced"))
    ).commit(replace_partitions((SECOND, "new")))
    assert collect_sorted_tuples(store.read("daily")) == [
        (FIRST, "kept"),
        (SECOND, "new"),
    ]
    assert collect_sorted_tuples(store.read("daily", days=[SECOND])) == [
        (SECOND, "new")
    ]
    assert store.unused_folders() == []


def test_store_copy_without_unused_folders_is_complete(spark, store, tmp_path):
    updated_store = store.save(numbers=spark.range(3)).commit(
        {"numbers": Append(spark.range(1))}
    )
    assert store.unused_folders() == []
    (unused_folder,) = updated_store.unused_folders()

    copy_path = shutil.copytree(
        store.path,
        tmp_path / "copy",
        ignore=shutil.ignore_patterns(Path(unused_folder).name),
    )
    numbers_df = Store.open(spark, str(copy_path)).read("numbers")
    assert numbers_df.count() == 4
    assert all("/copy/" in path for path in numbers_df.inputFiles())


def test_reading_missing_table_raises_unless_schema_is_given(spark, store):
    with pytest.raises(MissingInputError, match="no table other"):
        store.read("other")
    assert store.read("other", like=spark.range(1).schema).isEmpty()


def test_configure_respects_disabled_broadcast_joins(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        configure(session).conf.get(
            "spark.sql.adaptive.autoBroadcastJoinThreshold", None
        )
        is None
    )
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_intermediate_results_are_staged_in_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in path
        for path in scratch.stage_to_parquet(spark.range(3), "numbers").inputFiles()
    )
    assert shared_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_compaction_merges_only_fragmented_partitions_and_skips_external_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelftrace.sources.store.MAX_FOLDERS", 2)
    schema = "id bigint, day date"
    external_df = create_local_dataframe(spark, [(0, FIRST)], schema)
    external_df.write.parquet(str(tmp_path / "given"))
    before = Store.open(spark, str(tmp_path / "store")).adopt(
        {"plain": (str(tmp_path / "given"), external_df.schema)}
    )
    for batch in (
        [(1, FIRST), (2, SECOND), (3, None)],
        [(4, SECOND), (5, None)],
        [(6, SECOND), (7, None)],
    ):
        assert before.consolidate() is before
        batch_df = create_local_dataframe(spark, batch, schema)
        before = before.commit(
            {
                "plain": Append(batch_df),
                "daily": Append(batch_df, by_day="day", last_id=batch[-1][0]),
            }
        )

    after = before.consolidate()
    assert after == Store.open(spark, before.path)
    assert after.last_id("daily") == 7
    assert [len(folders) for folders in after.folders["daily"].values()] == [1, 1, 1]
    assert (
        after.folders["daily"][FIRST.isoformat()]
        == before.folders["daily"][FIRST.isoformat()]
    )
    assert after.folders["plain"]["all"][:-1] == before.folders["plain"]["all"][:1]
    assert collect_sorted_tuples(after.read("daily", days=[SECOND]), "id") == [
        (2,),
        (4,),
        (6,),
    ]
    for table in ("plain", "daily"):
        assert collect_sorted_tuples(
            after.read(table), "id", "day"
        ) == collect_sorted_tuples(before.read(table), "id", "day")
    assert len(after.unused_folders()) == 5
