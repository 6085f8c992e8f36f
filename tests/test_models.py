"""Tests that models match NumPy's least squares, beat baselines on held-out data, and have no label leakage."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelftrace.jobs.training import forecast_week
from shelftrace.models import forecasts as weekly
from shelftrace.models import period_sales
from shelftrace.models.period_sales import FEATURE_COLUMNS, TrainingData
from shelftrace.models.segments import SEGMENT_FEATURES, segment_products
from shelftrace.models.storage import load_model
from shelftrace.plans.features import UNITS_SOLD
from shelftrace.queries import analysis, analysis_sql, features_sql, modelling
from shelftrace.schemas import CATALOG, HISTORY_TABLES
from shelftrace.sources.store import Store, create_scratch_store
from tests.support import (
    assert_same_rows,
    at,
    make_catalog,
    with_sequential_ids,
    read_rows,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

COUNTERS_SQL = """(
    SELECT product_id, crawl_timestamp::DATE AS day, max(all_time_quantity_sold) AS counter FROM sales_history
    WHERE crawl_timestamp IS NOT NULL AND all_time_quantity_sold IS NOT NULL GROUP BY 1, 2)"""


@pytest.fixture(params=["large_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def scaled_features(tables_dir: str) -> pd.DataFrame:
    features_pdf = (
        run_sql(tables_dir, f"{features_sql.FEATURE_TABLE} ORDER BY 1")
        .to_pandas()
        .set_index("product_id")
    )
    numeric_pdf = features_pdf.drop(columns=["name", "created_at"])
    return (np.sign(numeric_pdf) * np.log1p(numeric_pdf.abs())).fillna(0.0)


def predict_least_squares(
    train_pdf: pd.DataFrame, test_pdf: pd.DataFrame, feature_cols
) -> pd.Series:
    x = train_pdf[list(feature_cols)]
    y = train_pdf[UNITS_SOLD]
    return (test_pdf[list(feature_cols)] - x.mean()) @ np.linalg.lstsq(
        x - x.mean(), y - y.mean()
    )[0] + y.mean()


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def to_pandas_by_product(df) -> pd.DataFrame:
    return df.toPandas().set_index("product_id").sort_index()


def test_regression_matches_least_squares(spark, tables):
    features = scaled_features(tables)
    actual = to_pandas_by_product(modelling.sales_regression(spark, tables))
    held_out = features.index % 5 == 0
    assert list(actual.held_out) == list(held_out)
    assert list(actual.label) == pytest.approx(list(features[UNITS_SOLD]))
    assert list(actual.prediction) == pytest.approx(
        list(predict_least_squares(features[~held_out], features, FEATURE_COLUMNS))
    )


def test_underdetermined_regression_uses_minimum_norm_solution(
    spark, awkward_dir, tmp_path
):
    rows_by_table = {table: read_rows(awkward_dir, table) for table in CATALOG}
    subset_dir = write_tables(
        tmp_path, **{**rows_by_table, "products": rows_by_table["products"][:6]}
    )
    features = scaled_features(subset_dir)
    expected = predict_least_squares(
        features[features.index % 5 != 0], features, FEATURE_COLUMNS
    )
    assert list(
        to_pandas_by_product(modelling.sales_regression(spark, subset_dir)).prediction
    ) == pytest.approx(list(expected))


def test_forward_selection(spark, tables):
    pdf, selected = scaled_features(tables), []

    def r_squared(feature_cols) -> float:
        return 1 - rmse(
            predict_least_squares(pdf, pdf, feature_cols) - pdf[UNITS_SOLD]
        ) ** 2 / pdf[UNITS_SOLD].var(ddof=0)

    for step in sorted(modelling.feature_selection(spark, tables).collect()):
        selected.append(
            max(
                (name for name in FEATURE_COLUMNS if name not in selected),
                key=lambda name: r_squared([*selected, name]),
            )
        )
        assert tuple(step) == (
            len(selected),
            selected[-1],
            pytest.approx(r_squared(selected)),
        )
    assert len(selected) == len(FEATURE_COLUMNS)


def test_ensemble_beats_mean_baseline_on_held_out_products(spark, large_dir):
    predictions = to_pandas_by_product(modelling.sales_ensemble(spark, large_dir))
    held_out = predictions[predictions.held_out]
    baseline = predictions.label[~predictions.held_out].mean()
    assert len(held_out) >= 500
    assert rmse(held_out.prediction - held_out.label) <= 0.95 * rmse(
        baseline - held_out.label
    )


@pytest.mark.parametrize("candidate", ["linear", "ensemble"])
def test_held_out_labels_do_not_leak_and_saved_model_reproduces_predictions(
    spark, small_dir, candidate
):
    features_df = spark.createDataFrame(run_sql(small_dir, features_sql.FEATURE_TABLE))
    corrupted_label = F.when(F.col("product_id") % 5 == 0, 10**6).otherwise(
        F.col(UNITS_SOLD)
    )
    training_data = TrainingData.of(features_df)
    output_store = create_scratch_store(spark)
    corrupted_data = TrainingData.of(
        features_df.withColumn(UNITS_SOLD, corrupted_label).repartition(3)
    )

    columns = ("product_id", "prediction")
    expected = period_sales.train_and_predict(
        training_data, candidate, output_store
    ).select(*columns)
    assert_same_rows(
        period_sales.train_and_predict(
            corrupted_data, candidate, create_scratch_store(spark)
        )[columns],
        expected,
    )
    assert_same_rows(
        load_model(Store.open(spark, output_store.path)).predict(training_data.rows)[
            columns
        ],
        expected,
    )


def test_cross_validation(spark, awkward_dir):
    pdf = scaled_features(awkward_dir)
    output_store = create_scratch_store(spark)
    training_data = TrainingData.of(
        spark.createDataFrame(run_sql(awkward_dir, features_sql.FEATURE_TABLE))
    )
    cv_results = (
        period_sales.select_model(training_data, output_store)
        .toPandas()
        .set_index("model_name")
    )

    for candidate, feature_cols in {"mean": [], "linear": FEATURE_COLUMNS}.items():
        fold_predictions = (
            predict_least_squares(
                pdf[pdf.index % 5 != fold], pdf[pdf.index % 5 == fold], feature_cols
            )
            for fold in range(5)
        )
        assert cv_results.cv_rmse[candidate] == pytest.approx(
            rmse(pd.concat(fold_predictions) - pdf[UNITS_SOLD])
        )
    assert list(cv_results.index[cv_results.is_best]) == [cv_results.cv_rmse.idxmin()]
    assert set(cv_results.product_count) == {len(pdf)}

    saved_store = Store.open(spark, output_store.path)
    assert saved_store.read("fold_errors").count() == 3 * 5
    assert load_model(saved_store).predict(training_data.rows).dropna().count() == len(
        pdf
    )


def test_segments_are_compact_and_centroids_are_saved(spark, large_dir):
    features = scaled_features(large_dir)[list(SEGMENT_FEATURES)]
    output_store = create_scratch_store(spark)
    points = (features - features.mean()) / features.std(ddof=0)
    actual = to_pandas_by_product(
        segment_products(
            spark.createDataFrame(run_sql(large_dir, features_sql.FEATURE_TABLE)),
            output_store,
        )
    )
    centroids = points.groupby(actual.segment_id).mean()
    squared_distances = np.square(
        points.to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)

    assert list(centroids.index) == list(range(6))
    assert np.mean(squared_distances.argmin(axis=1) == actual.segment_id) >= 0.97
    assert (
        squared_distances[np.arange(len(points)), actual.segment_id].sum()
        <= 0.55 * np.square(points.to_numpy()).sum()
    )
    assert list(actual.segment_size) == list(
        actual.segment_id.map(actual.segment_id.value_counts())
    )
    saved_centroids = (
        Store.open(spark, output_store.path)
        .read("segment_centres")
        .orderBy("segment_id")
        .select(*SEGMENT_FEATURES)
        .toPandas()
    )
    assert saved_centroids.to_numpy() == pytest.approx(centroids.to_numpy())


def test_models_handle_products_without_history(spark, tmp_path):
    no_history_dir = write_tables(
        tmp_path, products=[{"id": product_id} for product_id in (5, 10, 15)]
    )
    assert set(
        to_pandas_by_product(
            modelling.product_segments(spark, no_history_dir)
        ).segment_size
    ) == {3}
    assert (
        to_pandas_by_product(modelling.sales_ensemble(spark, no_history_dir))
        .prediction.isna()
        .all()
    )
    assert modelling.feature_selection(spark, no_history_dir).isEmpty()
    assert [
        row[2:] for row in modelling.select_sales_model(spark, no_history_dir).collect()
    ] == [
        (None, True),
        (None, False),
        (None, False),
    ]


@pytest.mark.parametrize(
    "query",
    [
        modelling.sales_regression,
        modelling.product_segments,
        modelling.predict_next_week_sales,
        modelling.daily_sales_forecast,
        analysis.daily_price_index,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_weekly_predictions(spark, tables):
    sql = f"""
        SELECT a.product_id, a.day AS cutoff_date, if(b.counter < a.counter, 0, b.counter - a.counter) AS actual_units
        FROM {COUNTERS_SQL} a LEFT JOIN {COUNTERS_SQL} b ON b.product_id = a.product_id AND b.day = a.day + 7
        WHERE a.day = (SELECT max(day) - 7 FROM {COUNTERS_SQL}) AND a.product_id IN (SELECT id FROM products)"""
    predictions_df = modelling.predict_next_week_sales(spark, tables)
    assert_same_rows(predictions_df.drop("predicted_units"), run_sql(tables, sql))

    predictions_pdf = predictions_df.toPandas()
    assert predictions_pdf.predicted_units.between(0, np.inf, inclusive="left").all()
    log_units = np.log1p(predictions_pdf[["actual_units", "predicted_units"]].dropna())
    if len(log_units) >= 100:
        assert rmse(
            log_units.predicted_units - log_units.actual_units
        ) <= 0.6 * log_units.actual_units.std(ddof=0)


def test_weekly_model_trains_on_all_complete_weeks_with_single_product(spark):
    start = at("2026-01-01T10:00")
    sales = with_sequential_ids(
        {
            "product_id": 1,
            "all_time_quantity_sold": day * day,
            "crawl_timestamp": start + timedelta(days=day),
        }
        for day in range(71)
    )
    cutoff = start.date() + timedelta(days=70)
    examples_df = weekly.build_weekly_examples(
        make_catalog(spark, products=[{"id": 1}], sales_history=sales), cutoff
    )

    complete_weeks = [
        (start.date() + timedelta(weeks=week), 49 * (2 * week + 1))
        for week in range(10)
    ]
    assert collect_sorted_tuples(examples_df, "cutoff_date", "actual_units") == [
        *complete_weeks,
        (cutoff, None),
    ]
    assert (
        load_model(
            weekly.train_weekly_model(examples_df, create_scratch_store(spark), cutoff)
        ).slopes["lifetime_units"]
        != 0
    )


def test_random_forest_is_independent_of_default_parallelism(
    spark, small_dir, monkeypatch
):
    def predict_with_parallelism(parallelism: int) -> list[tuple]:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        return collect_sorted_tuples(modelling.sales_ensemble(spark, small_dir))

    assert predict_with_parallelism(2) == predict_with_parallelism(4)


def test_daily_forecasts(spark, tables):
    sql = f"""
        WITH units AS (
            SELECT b.product_id, b.day, greatest(b.counter - a.counter, 0) AS units
            FROM {COUNTERS_SQL} a JOIN {COUNTERS_SQL} b ON b.product_id = a.product_id AND b.day = a.day + 1),
        cutoff AS (SELECT max(day) - 7 FROM {COUNTERS_SQL}),
        horizon AS (
            SELECT product_id, (FROM cutoff) + unnest([1, 2, 3, 4, 5, 6, 7]) AS day, last_units
            FROM (SELECT product_id, arg_max(units, day) AS last_units
                  FROM units WHERE day <= (FROM cutoff) GROUP BY 1))
        SELECT product_id, day AS forecast_date, units AS actual_units, last_units
        FROM horizon LEFT JOIN units USING (product_id, day)"""
    forecasts_df = modelling.daily_sales_forecast(spark, tables)
    expected = run_sql(tables, sql)
    assert_same_rows(
        forecasts_df.drop("forecast_units"), expected.drop_columns("last_units")
    )

    def mean_abs_log_error(pdf: pd.DataFrame, prediction_col: str) -> float:
        return (np.log1p(pdf[prediction_col]) - np.log1p(pdf.actual_units)).abs().mean()

    forecasts_pdf = forecasts_df.toPandas()
    assert forecasts_pdf.forecast_units.between(0, np.inf, inclusive="left").all()
    if forecasts_pdf.actual_units.count() >= 1_000:
        assert mean_abs_log_error(
            forecasts_pdf, "forecast_units"
        ) <= 0.95 * mean_abs_log_error(expected.to_pandas(), "last_units")


def test_forecasts_ignore_rows_after_cutoff_or_with_null_timestamp(
    spark, large_dir, tmp_path
):
    (cutoff,) = run_sql(large_dir, f"SELECT max(day) - 7 FROM {COUNTERS_SQL}")[
        0
    ].to_pylist()
    truncated_histories = {
        table: run_sql(
            large_dir, f"FROM {table} WHERE crawl_timestamp::DATE <= '{cutoff}'"
        ).to_pylist()
        for table in HISTORY_TABLES[:3]
    }
    truncated_dir = write_tables(
        tmp_path / "tables",
        products=read_rows(large_dir, "products"),
        **truncated_histories,
    )

    backtests = forecast_week(spark, large_dir, str(tmp_path / "backtest"), cutoff)
    forecasts = forecast_week(spark, truncated_dir, str(tmp_path / "outlook"))
    for backtest_df, forecast_df in zip(backtests, forecasts):
        assert_same_rows(
            backtest_df.drop("actual_units"), forecast_df.drop("actual_units")
        )
    assert forecasts[0].agg(
        F.max("forecast_date"), F.count("actual_units")
    ).first() == (cutoff + timedelta(days=7), 0)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_price_index_matches_least_squares(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    sql = f"""
        SELECT category_id, product_id, crawl_timestamp::DATE AS day,
            ln(last(price ORDER BY crawl_timestamp, h.id)) AS y
        FROM price_history h JOIN products p ON p.id = product_id
        WHERE crawl_timestamp IS NOT NULL AND price > 0 AND h.id NOT IN (SELECT id FROM ({analysis_sql.PRICE_OUTLIERS}))
        GROUP BY 1, 2, 3"""
    expected_counts, expected_index = [], []
    for _, category_pdf in (
        run_sql(tables_dir, sql).to_pandas().groupby("category_id", dropna=False)
    ):
        day_dummies = pd.get_dummies(category_pdf.day, dtype=float)
        design_matrix = np.hstack(
            [
                day_dummies.to_numpy()[:, 1:],
                pd.get_dummies(category_pdf.product_id, dtype=float),
            ]
        )
        pseudo_inverse = np.linalg.pinv(design_matrix, rcond=1e-10)
        day_effect_slice = slice(day_dummies.shape[1] - 1)
        is_identifiable = np.isclose(np.diag(pseudo_inverse @ design_matrix), 1)
        expected_counts += list(day_dummies.sum())
        expected_index += [
            100.0,
            *np.where(
                is_identifiable, 100 * np.exp(pseudo_inverse @ category_pdf.y), np.nan
            )[day_effect_slice],
        ]

    actual = (
        analysis.daily_price_index(spark, tables_dir)
        .orderBy(F.asc_nulls_last("category_id"), "price_date")
        .toPandas()
    )
    assert list(actual.product_count) == expected_counts
    assert list(actual.price_index) == pytest.approx(expected_index, nan_ok=True)
