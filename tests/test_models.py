"""Test models and approximations against holdout data and exact computations."""

import math
from datetime import date

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.support import run_sql, collect_sorted
from tillbook.jobs import cleaning, models, revenue
from tillbook.jobs.common_sql import CLEANING_CTES
from tillbook.models import kmeans
from tillbook.models.customers import customer_segments
from tillbook.models.forecast import forecast_category_revenue
from tillbook.models.orders import predict_ratings, predict_return_risk
from tillbook.plans.cleaning import kept_orders
from tillbook.schema import ORDERS
from tillbook.shop import Shop
from tillbook.sources.folders import spooled
from tillbook.sources.inputs import read_shop


@pytest.fixture(scope="module")
def kept(medium_data):
    table = run_sql(f"WITH {CLEANING_CTES} FROM kept", medium_data)
    return table.append_column(
        "amount", pc.cast(table["order_value"], "float64")
    ).to_pandas()


def test_odds_model_matches_maximum_likelihood_estimate(spark, medium_data, kept):
    matched_orders = kept.dropna(subset="name")
    is_cod = matched_orders.payment_method == "COD"
    is_outer_tier = matched_orders.city_tier != 1
    features = np.column_stack(
        [
            np.ones(len(matched_orders)),
            is_cod,
            is_outer_tier,
            is_cod & is_outer_tier,
            matched_orders.discount_pct.fillna(0) / 10,
        ]
    )
    coefficients = np.zeros(5)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        coefficients += np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features,
            features.T @ (matched_orders.returned - probs),
        )

    fitted = models.return_odds_model(spark, medium_data).toPandas()
    assert list(fitted.term) == [
        "intercept",
        "cod",
        "outer_tier",
        "cod_outer_tier",
        "discount_10",
    ]
    assert np.allclose(fitted.coefficient, coefficients, atol=1e-5)
    assert np.allclose(fitted.odds_ratio, np.exp(coefficients), rtol=1e-4)
    assert set(fitted.order_count) == {len(matched_orders)}


def test_holdout_risk_scores_meet_auc_threshold_and_are_calibrated(
    spark, medium_data, kept
):
    scores = models.return_risk_scores(spark, medium_data).toPandas()
    assert sorted(scores.order_id) == sorted(
        kept.order_id[kept.order_date >= models.HOLD_OUT_FROM]
    )
    return_count = scores.returned.sum()
    rank_sum = scores.risk.rank()[scores.returned == 1].sum()
    assert (rank_sum - return_count * (return_count + 1) / 2) / (
        return_count * (len(scores) - return_count)
    ) > 0.70
    assert abs(scores.risk.mean() - scores.returned.mean()) < 0.02
    assert scores.risk.between(0, 1).all()


def test_predicted_ratings_beat_median_baseline(spark, medium_data, kept):
    is_training = kept.rating.notna() & (kept.order_date < models.HOLD_OUT_FROM)
    predicted = models.rating_prediction(spark, medium_data).toPandas()
    assert sorted(predicted.order_id) == sorted(kept.order_id[~is_training])
    assert predicted.predicted_rating.between(1, 5).all()

    def rmse(y_pred):
        return math.sqrt(((predicted.rating - y_pred) ** 2).mean())

    assert rmse(predicted.predicted_rating) < 0.75 * rmse(
        kept.rating[is_training].median()
    )


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_segments_converge_with_low_within_cluster_variance(request, spark, data):
    customers = models.customer_segments(
        spark, request.getfixturevalue(data)
    ).toPandas()
    points = np.column_stack(
        [
            np.log1p(customers.order_count),
            np.log1p(customers.total_spend),
            customers.return_share,
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [points[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == customers.segment).mean() > 0.985
    assert ((points - centroids[customers.segment]) ** 2).sum() < 0.25 * (
        points**2
    ).sum()


def test_forecast_beats_trailing_mean_baseline(spark, medium_data, kept):
    non_outliers = kept[~kept.is_outlier].dropna(subset="category")
    recent_orders = non_outliers[
        non_outliers.order_date.between(date(2026, 5, 6), date(2026, 6, 2))
    ]
    daily_revenue = non_outliers.groupby(["category", "order_date"]).amount.sum()

    forecast = models.category_revenue_forecast(spark, medium_data).toPandas()
    assert len(forecast) == 28 * non_outliers.category.nunique()
    actual = [
        daily_revenue.get(key, 0)
        for key in zip(forecast.category, forecast.forecast_day)
    ]
    assert np.allclose(forecast.actual_revenue, actual)
    baseline = forecast.category.map(
        recent_orders.groupby("category").amount.sum() / 28
    )
    errors = [
        (forecast.actual_revenue - y_pred).abs().sum()
        for y_pred in (forecast.forecast_revenue, baseline)
    ]
    assert errors[0] < 0.9 * errors[1]


@pytest.mark.parametrize(
    ("predict", "hidden"),
    [
        (
            lambda shop: predict_return_risk(shop, models.HOLD_OUT_FROM).drop(
                "returned"
            ),
            ["returned", "rating"],
        ),
        (
            lambda shop: predict_ratings(shop.orders, models.HOLD_OUT_FROM).drop(
                "rating"
            ),
            ["rating"],
        ),
        (
            lambda shop: forecast_category_revenue(shop, models.HOLD_OUT_FROM).drop(
                "actual_revenue"
            ),
            ["discount_pct"],
        ),
        (customer_segments, []),
    ],
    ids=["risk", "rating", "forecast", "segments"],
)
def test_predictions_are_independent_of_holdout_values_and_partitioning(
    spark, small_data, predict, hidden
):
    shop = read_shop(spark, small_data)
    orders_df = spooled(
        kept_orders(shop.orders)
        .dropDuplicates(["customer_id", "product_id"])
        .select(*ORDERS.columns)
    )
    is_holdout = F.col("order_date") >= models.HOLD_OUT_FROM
    perturbed_df = orders_df.withColumns(
        {
            name: F.when(is_holdout, 1 - F.col(name)).otherwise(F.col(name))
            for name in hidden
        }
    )
    baseline_shop, perturbed_shop = (
        Shop(shop.customers, shop.products, df)
        for df in (orders_df, perturbed_df.repartition(7))
    )
    assert collect_sorted(predict(baseline_shop)) == collect_sorted(
        predict(perturbed_shop)
    )


def test_approx_quartiles_are_within_rank_tolerance(spark, medium_data, kept):
    amounts_by_month = {
        month: np.sort(group.amount)
        for month, group in kept.dropna(subset="amount").groupby("year_month")
    }
    estimates = cleaning.approx_value_fences(spark, medium_data).collect()
    assert {row.year_month: row.order_count for row in estimates} == {
        m: len(v) for m, v in amounts_by_month.items()
    }
    for row in estimates:
        values = amounts_by_month[row.year_month].round(4)
        for quantile, estimate in (
            (0.25, row.q1),
            (0.5, row.median_value),
            (0.75, row.q3),
        ):
            assert (
                (values < estimate).mean() - 0.004
                <= quantile
                <= (values <= estimate).mean() + 0.004
            )
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))


def test_approx_distinct_buyers_are_within_tolerance(spark, medium_data):
    orders = run_sql(
        f"WITH {CLEANING_CTES} FROM submits WHERE category IS NOT NULL", medium_data
    ).to_pandas()
    groups = dict(iter(orders.groupby(["category", "year_month"]).customer_id))
    groups |= {
        (category, "all"): buyers
        for category, buyers in orders.groupby("category").customer_id
    }
    rows = revenue.approx_distinct_buyers(spark, medium_data).collect()
    estimates = {(row.category, row.period): row for row in rows}
    assert estimates.keys() == groups.keys()
    for key, buyers in groups.items():
        assert estimates[key].order_count == len(buyers)
        assert estimates[key].buyers == pytest.approx(buyers.nunique(), rel=0.05, abs=2)


def test_kmeans_converges_from_poor_initial_centroids(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans,
        "_best_of_restarts",
        lambda *_: np.array([[-1.73], [-1.72], [-1.71], [-1.70]]),
    )
    df = spark.range(0, 4000, numPartitions=1)
    cluster_sizes_df = df.groupBy(
        kmeans.cluster(df, [F.col("id")], k=4, tolerance=0.002)
    ).count()
    assert [row["count"] for row in cluster_sizes_df.collect()] == pytest.approx(
        [1000] * 4, abs=15
    )
