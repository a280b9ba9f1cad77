"""Logistic regression comparing the effects of payment method, city tier and discount on returns."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import explode_records
from tillbook.functions.money import total
from tillbook.plans.cleaning import deduplicate_orders, build_histogram
from tillbook.shop import Shop
from tillbook.sources.folders import checkpoint_reliably


def _regression_terms() -> dict[str, Column]:
    is_cod = (F.col("payment_method") == "COD").cast("int")
    is_outer_tier = (F.col("city_tier") != 1).cast("int")
    return {
        "cod": is_cod,
        "outer_tier": is_outer_tier,
        "cod_outer_tier": is_cod * is_outer_tier,
        "discount_10": F.coalesce("discount_pct", F.lit(0)) / 10,
    }


def fit_return_odds(shop: Shop) -> DataFrame:
    """Estimate each term's unpenalised coefficient and odds ratio from the deduplicated orders of known customers.

    Orders with identical terms and label are aggregated into one weighted row. This preserves the likelihood and
    avoids rescanning the orders on each solver iteration. Estimates are null unless both classes are present.
    """
    terms = _regression_terms()
    orders = deduplicate_orders(
        shop.orders, shop.customer_columns("city_tier", how="inner")
    )
    labelled_df = orders.withColumns(
        {**terms, "label": (F.col("returned") == 1).cast("double")}
    )
    weighted_df = checkpoint_reliably(build_histogram(labelled_df, *terms, "label"))

    estimates = [None] * (1 + len(terms))
    if weighted_df.agg(F.min("label") < F.max("label")).first()[0]:
        train_df = VectorAssembler(
            inputCols=list(terms), outputCol="features"
        ).transform(weighted_df)
        model = LogisticRegression(
            weightCol="order_count", regParam=0.0, tol=1e-10, maxIter=300
        ).fit(train_df)
        estimates = [model.intercept, *model.coefficients.toArray().tolist()]

    coefficient_rows = explode_records(
        {"term": term, "coefficient": F.lit(estimate).cast("double")}
        for term, estimate in zip(["intercept", *terms], estimates)
    )
    return (
        weighted_df.agg(total("order_count").alias("order_count"))
        .select(coefficient_rows, "order_count")
        .select(
            "term",
            "coefficient",
            F.exp("coefficient").alias("odds_ratio"),
            "order_count",
        )
    )
