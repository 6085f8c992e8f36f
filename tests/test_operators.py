"""Tests for distributed operators against Python and NumPy, on skewed data where one key has at least a third of the rows."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelftrace.operators import timeline
from shelftrace.operators.components import find_connected_components
from shelftrace.operators.fixed_effects import estimate_day_effects
from shelftrace.operators.frames import create_local_dataframe
from shelftrace.operators.joins import grid_join, join_lookup, upsert
from shelftrace.operators.ordering import (
    sort_and_number_rows,
    get_top_n_rows,
    with_running_totals,
)
from shelftrace.operators.picks import (
    last_per_key_with_ties,
    deduplicate_with_counts,
    first_per_key,
    last_per_key,
)
from shelftrace.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    clamp_to_brackets,
    quantile_brackets,
)
from tests.support import at, session_settings, collect_sorted_tuples


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups in the small test data span multiple partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def dice():
    return random.Random(5)


def random_skewed_key(rng: random.Random) -> int | None:
    return rng.choice([0, 0, rng.randrange(12), rng.choice([None, 3])])


def test_rows_are_numbered_across_partitions(spark, dice):
    values = dice.sample(range(10_000), 2_000)
    numbered_df, count = sort_and_number_rows(
        create_local_dataframe(spark, zip(values), "v int").repartition(5),
        [F.desc("v")],
        "no",
    )
    assert count == len(values)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_tuples(numbered_df, "no", "v") == list(
        enumerate(sorted(values, reverse=True), start=1)
    )


def test_top_n_rows_are_ranked(spark):
    df = create_local_dataframe(
        spark, [(5, "a"), (9, "b"), (9, "a"), (1, "c")], "score int, name string"
    ).repartition(3)
    top_df = get_top_n_rows(df, [-F.col("score"), F.col("name")], 3, "rank")
    assert collect_sorted_tuples(top_df) == [(1, 9, "a"), (2, 9, "b"), (3, 5, "a")]


def test_running_totals_accumulate_across_partitions(spark, dice):
    rows = [
        (random_skewed_key(dice), position, dice.randrange(9))
        for position in range(1_500)
    ]
    expected = set()
    for key in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == key]
        prefix_sums = list(accumulate((weight for *_, weight in group_rows), initial=0))
        expected |= {
            (*row, prefix_sum, prefix_sums[-1])
            for row, prefix_sum in zip(group_rows, prefix_sums)
        }
    totals_df = with_running_totals(
        create_local_dataframe(spark, rows, "k int, o int, w bigint"), ["k"], "o", ["w"]
    )
    assert set(collect_sorted_tuples(totals_df)) == expected


@pytest.mark.parametrize("weight", [None, "w"])
def test_exact_quantiles_match_numpy(spark, dice, weight):
    rows = [
        (
            random_skewed_key(dice),
            dice.choice([None, 1.0, dice.gauss(0, 9)]),
            dice.randint(1, 4),
        )
        for _ in range(1_500)
    ]
    result_df = exact_quantiles(
        create_local_dataframe(spark, rows, "k int, v double, w bigint"),
        "v",
        QUARTILES,
        ["k"],
        weight,
    )
    actual = {key: quartiles for key, *quartiles in result_df.collect()}
    assert set(actual) == {key for key, value, _ in rows if value is not None}
    for key, quartiles in actual.items():
        values = [
            v
            for k, v, w in rows
            if k == key and v is not None
            for _ in range(w if weight else 1)
        ]
        assert quartiles == pytest.approx(np.quantile(values, list(QUARTILES.values())))


def test_clamping_preserves_quantiles_and_reduces_cardinality(spark):
    noise = F.xxhash64("id") % 1_000_003
    columns = {
        "spread": noise,
        "tied": noise % 3,
        "sparse": F.when(F.col("id") < 9, noise),
    }
    df = spark.range(60_000).select(
        *(value.cast("double").alias(name) for name, value in columns.items())
    )
    brackets = df.agg(
        *(
            quantile_brackets(df[name], QUARTILES.values()).alias(name)
            for name in columns
        )
    ).first()
    original_pdf = df.toPandas()
    clamped_pdf = df.withColumns(
        {name: clamp_to_brackets(df[name], brackets[name]) for name in columns}
    ).toPandas()
    assert clamped_pdf.quantile(list(QUARTILES.values())).equals(
        original_pdf.quantile(list(QUARTILES.values()))
    )
    assert clamped_pdf.count().equals(original_pdf.count())
    assert clamped_pdf["spread"].nunique() < original_pdf["spread"].nunique() / 50


def test_first_and_last_per_key_return_whole_rows(spark):
    rows = [
        (1, 1, 10, "old"),
        (1, 2, 11, "tied"),
        (1, 2, 12, None),
        (2, None, 13, "undated"),
    ]
    history_df = create_local_dataframe(spark, rows, "k int, t int, id int, v string")
    assert collect_sorted_tuples(first_per_key(history_df, ["k"], ["t", "id"])) == [
        rows[0],
        rows[3],
    ]
    assert collect_sorted_tuples(last_per_key(history_df, ["k"], ["t", "id"])) == [
        rows[2],
        rows[3],
    ]
    assert (
        collect_sorted_tuples(last_per_key_with_ties(history_df, "k", "t")) == rows[1:3]
    )


def test_deduplication_treats_nulls_as_equal(spark):
    df = create_local_dataframe(
        spark, [(7, None), (3, None), (5, "a"), (6, "A")], "id int, v string"
    )
    assert collect_sorted_tuples(deduplicate_with_counts(df)) == [
        (3, None, 2),
        (5, "a", 1),
        (6, "A", 1),
    ]


def test_lookup_join_is_null_safe(spark):
    df = create_local_dataframe(spark, [(None,), (1,), (2,)], "k int")
    lookup_df = create_local_dataframe(
        spark, [(None, "none"), (1, "one")], "k int, v string"
    )
    assert collect_sorted_tuples(join_lookup(df, lookup_df, "k", how="left")) == [
        (None, "none"),
        (1, "one"),
        (2, None),
    ]


def test_upsert_overwrites_existing_values_with_nulls(spark):
    existing_df = create_local_dataframe(
        spark, [(1, "kept"), (2, "replaced")], "k int, v string"
    )
    updates_df = create_local_dataframe(
        spark, [(2, None), (3, "added")], "k int, v string"
    )
    assert collect_sorted_tuples(upsert(existing_df, updates_df, ["k"])) == [
        (1, "kept"),
        (2, None),
        (3, "added"),
    ]


def test_grid_join_matches_left_join(spark):
    key_counts = {
        1: (40, 40),
        2: (600, 0),
        3: (1, 700),
        4: (900, 2),
        5: (2, 2),
        6: (1, 0),
        7: (0, 300),
    }
    left, right = (
        create_local_dataframe(
            spark,
            [
                (key, n)
                for key, counts in key_counts.items()
                for n in range(counts[side])
            ],
            f"key bigint, {name} int",
        )
        for side, name in enumerate("ab")
    )
    assert collect_sorted_tuples(
        grid_join(left, right, "key", key_counts)
    ) == collect_sorted_tuples(left.join(right, "key", "left"))


class TestTimeline:
    SCHEMA = "product_id int, crawl_timestamp timestamp_ntz, v int"

    @pytest.fixture
    def rows(self, dice):
        key_offsets = {
            (random_skewed_key(dice) or 0, dice.randrange(200)) for _ in range(500)
        }
        start = at("2026-03-08T00:00")
        return sorted(
            (key, start + timedelta(minutes=offset), dice.choice([None, None, offset]))
            for key, offset in key_offsets
        )

    @pytest.fixture(params=[1_000, 30], ids=["one span", "many spans"])
    def line(self, request, spark, rows, monkeypatch):
        monkeypatch.setattr(timeline, "MAX_TIMES_PER_SPAN", request.param)
        product_timeline = timeline.Timeline.of(
            create_local_dataframe(spark, rows, self.SCHEMA)
        )
        assert bool(product_timeline.cuts) == (request.param == 30)
        return product_timeline

    def test_look_back_returns_previous_non_null_value(self, spark, rows, line):
        def get_previous_value(key, ts):
            return next(
                (
                    v
                    for k, t, v in reversed(rows)
                    if k == key and t < ts and v is not None
                ),
                None,
            )

        result_df = line.look_back(
            create_local_dataframe(spark, rows, self.SCHEMA), {"before": F.col("v")}
        )
        assert collect_sorted_tuples(result_df) == [
            (key, ts, value, get_previous_value(key, ts)) for key, ts, value in rows
        ]

    def test_look_ahead_aggregates_all_following_values(self, spark, rows, line):
        def sum_following_values(key, ts):
            following = [v for k, t, v in rows if k == key and t > ts and v is not None]
            return sum(following) if following else None

        result_df = line.look_ahead(
            create_local_dataframe(spark, rows, self.SCHEMA),
            {"after": F.col("v")},
            F.sum,
        )
        assert collect_sorted_tuples(result_df) == [
            (key, ts, value, sum_following_values(key, ts)) for key, ts, value in rows
        ]

    def test_as_of_join_includes_exact_timestamp_matches(self, spark, rows, line):
        def get_value_as_of(key, ts):
            return next(
                (
                    v
                    for k, t, v in reversed(rows)
                    if k == key and t <= ts and v is not None
                ),
                None,
            )

        history_df = create_local_dataframe(spark, rows, self.SCHEMA)
        result_df = line.as_of(history_df.drop("v"), history_df.dropna(), "v")
        assert collect_sorted_tuples(result_df) == [
            (key, ts, get_value_as_of(key, ts)) for key, ts, _ in rows
        ]


def test_connected_components_on_path_star_and_random_graphs(spark, dice):
    path_nodes = dice.sample(range(1_000, 1_200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((599, leaf) for leaf in range(500, 599)),
        (7, 7),
        (-1, 2_000),
    ]
    edges += [(dice.randrange(150), dice.randrange(150)) for _ in range(90)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    roots_df = find_connected_components(
        create_local_dataframe(spark, edges, "a int, b int"), "a", "b"
    )
    assert collect_sorted_tuples(roots_df) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_day_effects_match_least_squares(spark, dice):
    num_units = 40
    num_days = 6
    start_date = date(2026, 3, 1)
    observations = [
        (unit, day, dice.gauss(unit, 1))
        for unit in range(num_units)
        for day in range(num_days)
        if dice.random() < 0.5
    ]
    design_matrix = np.array(
        [
            [*np.eye(num_units)[unit], *np.eye(num_days)[day, 1:]]
            for unit, day, _ in observations
        ]
    )
    expected_effects = np.linalg.lstsq(
        design_matrix, [value for *_, value in observations]
    )[0][num_units:]

    disconnected = [(99, num_days, 1.0), (99, num_days + 1, 2.0)]
    rows = [
        (None, unit, start_date + timedelta(days=day), value)
        for unit, day, value in [*observations, *disconnected]
    ]
    df = create_local_dataframe(
        spark, [*rows, (5, 1, start_date, 3.0)], "g bigint, u int, d date, v double"
    )
    effects = estimate_day_effects(df, "g", "u", "d", "v").orderBy("g", "d").collect()

    assert [row.effect for row in effects] == pytest.approx(
        [0.0, *expected_effects, None, None, 0.0]
    )
    assert [row.units for row in effects[:num_days]] == [
        sum(obs[1] == day for obs in observations) for day in range(num_days)
    ]
