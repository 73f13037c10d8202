"""Tests for model accuracy on held-out rows, determinism and data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotledger.analytics.reports import latest_capture_date
from lotledger.functions.times import end_date
from lotledger.models import (
    bidding_styles,
    closing_offer,
    price_index,
    quick_exit,
    valuation,
)
from lotledger.models.linear import LinearModel
from lotledger.queries import estimates as queries
from lotledger.queries.catalog import sql_for
from lotledger.sources.inputs import read_history
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    rows_of,
)
from tests.rows import make_df, history, make_listing


@pytest.fixture(scope="module")
def market(spark, data_root):
    return read_history(spark, str(data_root / "sf0.01"))


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def mean_absolute_log_error(predicted, actual):
    return np.abs(np.log(predicted / actual)).mean()


def scale_column_where(df, column, condition):
    """Multiply ``column`` by three in rows that match ``condition``."""
    return df.withColumn(column, F.col(column) * F.when(condition, 3).otherwise(1))


@pytest.mark.parametrize(
    "query, cases, estimate, is_sound",
    [
        (
            queries.predict_final_price,
            "new_plates",
            "predicted_price",
            "0 < predicted_price < inf",
        ),
        (
            queries.forecast_closing_offer,
            "recent_auctions",
            "predicted_offer",
            "early_offer <= predicted_offer < inf",
        ),
        (
            queries.predict_quick_exit,
            "recent_debuts",
            "probability",
            "0 <= probability <= 1",
        ),
        (
            queries.cluster_bidding_curves,
            "bidding_curves",
            "cluster",
            "1 <= cluster <= 3",
        ),
    ],
)
def test_every_case_has_a_valid_prediction(
    spark, data_dir, query, cases, estimate, is_sound
):
    result_df = query(spark, data_dir)
    assert_matches_sql(
        result_df.drop(estimate), connect_duckdb(data_dir), sql_for(f"parts/{cases}")
    )
    pdf = to_pandas(result_df)
    assert len(pdf) > 0 and pdf.eval(is_sound).all()


def test_valuation_halves_median_baseline_error(market, tmp_path):
    pdf = to_pandas(valuation.predict_final_price(market, str(tmp_path)))
    baseline_error = mean_absolute_log_error(pdf.final_price.median(), pdf.final_price)
    assert len(pdf) >= 100
    assert (
        mean_absolute_log_error(pdf.predicted_price, pdf.final_price)
        <= 0.5 * baseline_error
    )


def test_saved_model_scores_unseen_plates_and_ignores_data_after_cutoff(
    spark, market, tmp_path
):
    is_recent = F.datediff(latest_capture_date(market), "scraped_date") < 30
    valuation.predict_final_price(market, str(tmp_path / "a"))
    perturbed_df = scale_column_where(market, "current_offer", is_recent).repartition(5)
    valuation.predict_final_price(perturbed_df, str(tmp_path / "b"))
    model = LinearModel.load(spark, str(tmp_path / "a"))
    assert model == LinearModel.load(spark, str(tmp_path / "b"))

    unseen_df = make_df(
        spark, [("X7",), ("X777",), ("X729",), ("X729451",)], "plate string"
    )
    prices = [
        row.predicted_price
        for row in valuation.predict_plate_prices(unseen_df, model).collect()
    ]
    assert prices == sorted(set(prices), reverse=True)


def test_forecast_beats_early_offer_baseline_without_leakage(market):
    result_df = closing_offer.forecast_closing_offer(market)
    pdf = to_pandas(result_df)
    baseline_error = mean_absolute_log_error(pdf.early_offer, pdf.final_offer)
    assert (
        len(pdf) >= 100
        and mean_absolute_log_error(pdf.predicted_offer, pdf.final_offer)
        <= 0.8 * baseline_error
    )

    is_late = F.datediff(end_date(), "scraped_date") < 3
    is_held_out = F.datediff(latest_capture_date(market), end_date()) < 30
    perturbed_df = scale_column_where(market, "current_offer", is_late & is_held_out)
    rerun_df = closing_offer.forecast_closing_offer(perturbed_df).drop("final_offer")
    assert sorted(rows_of(rerun_df)) == sorted(rows_of(result_df.drop("final_offer")))


def test_forecast_learns_tenfold_increase_despite_outlier(spark):
    def make_auction(plate, month, final_offer):
        fields = {"offers_number": 1, "time_to_go_label": f"09.{month}.2024"}
        early, late = (f"2024-{month}-{day}" for day in ("01", "09"))
        return [
            make_listing(plate, early, 100, **fields),
            make_listing(plate, late, final_offer, **fields),
        ]

    rows = [*make_auction("NEW7", "03", 1000), *make_auction("MISREAD7", "01", 100_000)]
    rows += [
        row for series in "ABCDEFGHIJ" for row in make_auction(f"{series}7", "01", 1000)
    ]
    result_df = closing_offer.forecast_closing_offer(
        history(spark, *rows, make_listing("1", "2024-03-10"))
    )
    assert result_df.first().predicted_offer == pytest.approx(1000, rel=0.05)


def test_quick_exit_model_meets_auc_target_and_is_deterministic(market):
    result_df = quick_exit.predict_quick_exit(market)
    pdf = to_pandas(result_df)
    positive_count = pdf.quick.sum()
    negative_count = (~pdf.quick).sum()
    roc_auc = (
        pdf.probability.rank()[pdf.quick].mean() - (positive_count + 1) / 2
    ) / negative_count
    assert min(positive_count, negative_count) >= 50 and roc_auc >= 0.7
    rerun_df = quick_exit.predict_quick_exit(market.repartition(5))
    assert sorted(rows_of(rerun_df)) == sorted(rows_of(result_df))


@pytest.mark.parametrize("family", ["gaussian", "binomial"])
@pytest.mark.parametrize("examples", [[(1, 1)], [(1, 0), (1, 0)], [(0, 0), (1, 1)]])
def test_fit_handles_degenerate_training_data(spark, family, examples):
    train_df = make_df(spark, examples, "x int, y int")
    features = {"x": F.col("x"), "copy": F.col("x"), "never": F.lit(0)}
    model = LinearModel.fit(train_df, features, F.col("y"), family)
    assert np.isfinite([model.intercept, *model.weights.values()]).all()


def test_clusters_are_compact_ordered_and_deterministic(market):
    result_df = bidding_styles.cluster_bidding_curves(market)
    pdf = to_pandas(result_df)
    points = pdf[["rise_5", "rise_2"]]
    inertia = (
        ((points - points.groupby(pdf.cluster).transform("mean")) ** 2).to_numpy().sum()
    )
    assert (
        len(pdf) >= 100
        and inertia <= 0.25 * ((points - points.mean()) ** 2).to_numpy().sum()
    )
    mean_rise_by_cluster = (
        points.sum(axis=1).groupby(pdf.cluster).mean().sort_values(ascending=False)
    )
    assert list(mean_rise_by_cluster.index) == [1, 2, 3]
    assert_same_rows(
        bidding_styles.cluster_bidding_curves(market.repartition(5)), result_df
    )


def test_price_index_matches_least_squares_over_all_pairs(spark, data_dir):
    pairs = connect_duckdb(data_dir).sql(sql_for("parts/resales")).fetchall()
    weeks = sorted({week for pair in pairs for week in pair[:2]})
    design_matrix = np.array(
        [[(w == sold) - (w == bought) for w in weeks] for bought, sold, _ in pairs]
    )
    log_levels = np.linalg.lstsq(design_matrix[:, 1:], [pair[2] for pair in pairs])[0]
    expected = zip(
        weeks,
        np.abs(design_matrix).sum(axis=0).tolist(),
        100 * np.exp([0, *log_levels]),
    )
    assert_same_rows(queries.repeat_sales_index(spark, data_dir), expected)


def test_price_index_is_null_for_weeks_disconnected_from_base_week(spark):
    sales = [("1", 1, 100), ("1", 15, 200), ("2", 8, 50), ("2", 22, 70), ("2", 23, 99)]
    rows = [
        make_listing(
            plate, f"2024-01-{day:02}", offer, time_to_go_label=f"{day:02}.01.2024"
        )
        for plate, day, offer in sales
    ]
    index_df = price_index.repeat_sales_index(
        history(spark, *rows, make_listing("3", "2024-02-01"))
    )
    levels = {1: 100.0, 8: None, 15: 200.0, 22: None}
    assert_same_rows(
        index_df, [(date(2024, 1, day), 1, level) for day, level in levels.items()]
    )


def test_price_index_handles_thousands_of_chained_weeks(spark):
    weeks = [date(1950, 1, 2) + timedelta(weeks=n) for n in range(3001)]
    rows = [
        make_listing(
            f"{n}",
            "2024-01-01",
            100 + week_index,
            time_to_go_label=f"{weeks[week_index]:%d.%m.%Y}",
        )
        for n in range(3000)
        for week_index in (n, n + 1)
    ]
    index_df = price_index.repeat_sales_index(history(spark, *rows)).drop("pairs")
    assert_same_rows(index_df, [(week, 100.0 + n) for n, week in enumerate(weeks)])
