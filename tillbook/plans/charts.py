"""Labelled data series for the two standard charts, independent of any plotting library."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import make_struct
from tillbook.functions.money import rounded_ratio
from tillbook.functions.text import fill_template, money_text, rate_text
from tillbook.operators.ranking import max_by_score, with_position
from tillbook.plans.returns import method_return_rate


def build_rate_chart(
    rates: DataFrame, method: str = "COD", baseline: str = "CARD"
) -> DataFrame:
    """Build one bar per payment method, ranked by descending return rate.

    `method` is highlighted, and the title compares it with `baseline`.
    """
    bars = with_position(rates, [F.desc("return_rate_pct"), "payment_method"])
    comparison = bars.agg(
        make_struct(
            rate=method_return_rate(method), baseline_rate=method_return_rate(baseline)
        )
    ).scalar()
    rate = F.col("compared.rate")
    baseline_rate = F.col("compared.baseline_rate")
    template_values = {
        "method": F.lit(method),
        "baseline": F.lit(baseline),
        "rate": rate_text(rate),
        "times": rounded_ratio(rate, baseline_rate, 0),
    }
    title = F.coalesce(
        fill_template(
            "{rate} of {method} orders come back, about {times} times the {baseline} rate",
            **template_values,
        ),
        fill_template("{rate} of {method} orders come back", **template_values),
        F.lit("Return rate by payment method"),
    )
    ratio = F.try_divide(rate.cast("double"), baseline_rate.cast("double"))
    return bars.withColumn("compared", comparison).select(
        "payment_method",
        "position",
        "return_rate_pct",
        rate_text(F.col("return_rate_pct")).alias("bar_label"),
        (F.col("payment_method") == method).alias("highlighted"),
        ratio.alias(f"{method}_to_{baseline}_ratio".lower()),
        title.alias("title"),
    )


def build_trend_chart(monthly: DataFrame) -> DataFrame:
    """Build the monthly revenue series excluding bulk orders, and flag its peak.

    Months with only bulk orders are omitted.
    """
    series = monthly.select(
        "year_month", F.col("corrected_revenue").alias("revenue")
    ).dropna()
    is_peak = (
        F.col("year_month")
        == series.agg(
            max_by_score("year_month", F.col("revenue"), "year_month")
        ).scalar()
    )
    label = F.concat(F.lit("Peak: "), money_text(F.round("revenue"), places=0))
    return series.withColumn("is_peak", is_peak).withColumn(
        "peak_label", F.when(F.col("is_peak"), label)
    )
