"""Order-level predictions of return risk and ratings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.functions.columns import clamp
from tillbook.models.additive import IDENTITY, LOG_ODDS, Effect, LinkFunction, fit
from tillbook.plans.cleaning import deduplicate_orders, kept_orders
from tillbook.shop import Shop
from tillbook.sources.folders import spooled

RISK_EFFECTS = (
    Effect(("payment_method", "city_tier", "acquisition_source"), shrinkage=5),
    Effect(("category", "price_band"), shrinkage=10),
    Effect(("product_id",), shrinkage=25),
    Effect(("customer_id",), shrinkage=4),
)

RATING_EFFECTS = (
    Effect(("returned", "discount_pct"), shrinkage=2),
    Effect(("product_id",), shrinkage=4),
    Effect(("customer_id",), shrinkage=6),
)

LOWEST_RATING = 1.0
MIDDLE_RATING = 3.0
HIGHEST_RATING = 5.0


def predict_return_risk(shop: Shop, cutoff_date: date) -> DataFrame:
    """Predict the return probability of each deduplicated order from `cutoff_date` on, training on earlier orders.

    Only features known at dispatch are used, which excludes the rating.
    """

    def build_features(orders: DataFrame, *extra_cols: str) -> DataFrame:
        orders = shop.with_product(orders, "category", "price", how="left")
        orders = shop.with_customer(
            orders, "city_tier", "acquisition_source", how="left"
        )
        return orders.withColumn("price_band", F.floor(F.log2("price"))).select(
            *extra_cols, *_feature_columns(RISK_EFFECTS)
        )

    is_training = F.col("order_date") < cutoff_date
    train_df = build_features(
        deduplicate_orders(shop.orders.filter(is_training)), "returned"
    )
    scoring_df = build_features(
        kept_orders(shop.orders.filter(~is_training)), "order_id", "returned"
    )
    scored = _fit_and_predict(
        train_df,
        (F.col("returned") == 1).cast("double"),
        RISK_EFFECTS,
        LOG_ODDS,
        scoring_df,
    )
    return scored.select("order_id", "returned", F.col("prediction").alias("risk"))


def predict_ratings(orders: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict a rating for each unrated deduplicated order, training on rated orders before `cutoff_date`.

    Later rated orders are also scored, as a holdout set for evaluating the model.
    """
    columns = ["rating", *_feature_columns(RATING_EFFECTS)]
    is_training = F.col("rating").isNotNull() & (F.col("order_date") < cutoff_date)
    train_df = deduplicate_orders(orders.filter(is_training)).select(*columns)
    scoring_df = kept_orders(orders.filter(~is_training)).select("order_id", *columns)
    centred_rating = (
        clamp(F.col("rating"), LOWEST_RATING, HIGHEST_RATING) - MIDDLE_RATING
    )
    scored = _fit_and_predict(
        train_df, centred_rating, RATING_EFFECTS, IDENTITY, scoring_df
    )
    predicted = clamp(
        F.col("prediction") + MIDDLE_RATING, LOWEST_RATING, HIGHEST_RATING
    )
    return scored.select("order_id", "rating", predicted.alias("predicted_rating"))


def _fit_and_predict(
    train_df: DataFrame,
    target: Column,
    effects: tuple[Effect, ...],
    link: LinkFunction,
    scoring_df: DataFrame,
) -> DataFrame:
    model, materialised_df = run_concurrently(
        scoring_df.sparkSession,
        lambda: fit(spooled(train_df), target, effects, link),
        lambda: spooled(scoring_df),
    )
    return model.transform(materialised_df)


def _feature_columns(effects: tuple[Effect, ...]) -> list[str]:
    return [name for effect in effects for name in effect.columns]
