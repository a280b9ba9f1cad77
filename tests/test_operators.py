"""Tests comparing the generic operators with brute-force results. One hot key holds a third of the rows."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from statistics import correlation

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted
from tillbook.operators import quantiles, ranking
from tillbook.operators.correlation import correlate, correlate_weighted, strength_band
from tillbook.operators.fences import Fences
from tillbook.operators.joins import anti_join_batch, lookup, merge_summaries
from tillbook.operators.ranked_values import RankedValues
from tillbook.operators.skew import detect_hot_keys

ROWS = 36_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 0, a third are null and the rest are evenly distributed."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 5_000)
    return spark.range(ROWS, numPartitions=5).select("id", key.alias("key"))


def test_detects_only_hot_keys_with_proportional_salt_counts(spark, skewed):
    assert [
        3 <= salt_count <= 4 for salt_count in detect_hot_keys(skewed, ["key"]).values()
    ] == [True, True]
    assert detect_hot_keys(skewed, ["id"]) == {}
    assert detect_hot_keys(skewed.limit(0), ["key"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    dimension = spark.range(0, 5_000, 2).select(
        F.col("id").alias("key"), (F.col("id") * 7).alias("detail")
    )
    assert collect_sorted(lookup(skewed, dimension, "key", how)) == collect_sorted(
        skewed.join(dimension, "key", how)
    )


def test_salted_lookup_distributes_hot_key_across_partitions(spark, as_if_large):
    facts = spark.range(300_000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    joined_df = lookup(
        facts, spark.range(300_000).toDF("key"), "key", "inner"
    ).withColumn("task", F.spark_partition_id())
    assert (
        max(row["count"] for row in joined_df.groupBy("task").count().collect())
        < 0.37 * 300_000
    )


def test_anti_join_supports_null_safe_equality(spark):
    batch, table = (
        make_df(spark, rows, "a int, b int")
        for rows in ([(1, None), (2, 2)], [(1, None), (1, None)])
    )
    assert collect_sorted(
        anti_join_batch(batch, table, ["a", "b"], nulls_equal=True)
    ) == [(2, 2)]
    assert collect_sorted(anti_join_batch(batch, table, ["a", "b"])) == [
        (1, None),
        (2, 2),
    ]


def test_merge_summaries_returns_row_when_one_input_is_empty(spark):
    assert collect_sorted(
        merge_summaries([make_df(spark, [(1,)], "a int"), make_df(spark, [], "b int")])
    ) == [(1, None)]


def test_positions_are_consecutive_across_partitions_and_ties(skewed, as_if_large):
    ranked_df = ranking.with_position(skewed, [F.desc_nulls_last("key"), "id"])
    assert ranked_df.rdd.getNumPartitions() > 1
    rows = sorted(
        ranked_df.collect(), key=lambda row: (row.key is None, -(row.key or 0), row.id)
    )
    assert [row.position for row in rows] == list(range(1, ROWS + 1))


def test_partial_last_page_returns_remaining_rows(spark):
    assert collect_sorted(
        ranking.paginate(spark.range(4), [F.desc("id")], limit=3, offset=2)
    ) == [(3, 1), (4, 0)]


def test_row_numbering_is_consistent_for_hot_and_regular_keys(skewed, as_if_large):
    numbered_df = ranking.number_in_groups(skewed, ["key"], [F.desc("id")], label="id")
    rows = sorted(
        numbered_df.withColumn("task", F.spark_partition_id()).collect(),
        key=lambda row: -row.id,
    )
    counts, first_ids = Counter(), {}
    for row in rows:
        counts[row.key] += 1
        assert (row.place, row.first_label) == (
            counts[row.key],
            first_ids.setdefault(row.key, row.id),
        )
    assert len({row.task for row in rows if row.key == 0}) > 1


def test_max_by_score_ignores_nulls_and_breaks_ties(spark):
    df = make_df(
        spark, [("a", None), ("c", 5), ("b", 5), ("d", 1)], "name string, score int"
    )
    assert (
        df.agg(ranking.max_by_score("name", F.col("score"), "name")).first()[0] == "b"
    )


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark):
    histogram = make_df(
        spark, [(1, 2), (2, 3), (3, 1), (40, 1), (None, 9)], "x int, n long"
    )
    fences = quantiles.compute_exact_fences(histogram, "x", "n")
    assert fences == Fences(q1=1.5, q3=2.5, lower_fence=0.0, upper_fence=4.0)
    values = make_df(spark, [(-1,), (0,), (4,), (5,), (None,)], "x int")
    flags = values.select(fences.is_outlier(F.col("x")))
    assert [row[0] for row in flags.collect()] == [True, False, False, True, False]


@pytest.mark.parametrize("values_per_task", [1_000, 10])
def test_quantiles_are_exact_with_single_or_multiple_tasks(
    spark, monkeypatch, values_per_task
):
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_TASK", values_per_task)
    rng = random.Random(6)
    rows = [
        (rng.choice("ab"), rng.randint(-(2**31), 2**31 - 1), rng.randint(1, 2))
        for _ in range(300)
    ]
    histogram = make_df(
        spark, [*rows, ("a", None, 500), ("c", None, 1)], "g string, x int, n long"
    )
    probabilities = {
        "least": 0,
        "tiny": 1e-7,
        "eighth": 0.125,
        "third": 1 / 3,
        "median": 0.5,
        "high": 0.999,
        "most": 1.0,
    }

    def expected_quantiles(groups):
        values = [
            value
            for group, value, weight in rows
            if group in groups
            for _ in range(weight)
        ]
        return pytest.approx(
            list(np.quantile(values, list(probabilities.values()))), rel=1e-12
        )

    assert list(
        quantiles.exact_quantiles(histogram, "x", "n", probabilities).values()
    ) == expected_quantiles("ab")
    by_group = quantiles.quantiles_by(histogram, "g", "x", "n", probabilities).collect()
    assert {group: actual for group, *actual in by_group} == {
        "a": expected_quantiles("a"),
        "b": expected_quantiles("b"),
    }


def test_deep_pagination_matches_shallow_pagination(spark, monkeypatch):
    df = spark.range(500).withColumn("score", F.col("id") % 7)
    order_by = [F.desc("score"), "id"]
    shallow_page = ranking.paginate(df, order_by, limit=5, offset=300)
    monkeypatch.setattr(ranking, "MAX_ROWS_PER_TASK", 100)
    deep_page = ranking.paginate(df, order_by, limit=5, offset=300)
    assert (deep_page.dtypes, collect_sorted(deep_page)) == (
        shallow_page.dtypes,
        collect_sorted(shallow_page),
    )


def reference_iqr_fences(values):
    def quantile(probability):
        index, fraction = divmod(probability * (len(values) - 1), 1)
        return values[index] + fraction * (
            values[min(index + 1, len(values) - 1)] - values[index]
        )

    q1 = quantile(Fraction(1, 4))
    q3 = quantile(Fraction(3, 4))
    return q1 - (q3 - q1) * 3 / 2, q3 + (q3 - q1) * 3 / 2


@pytest.mark.parametrize("many_groups", [False, True])
def test_ranked_values_match_exact_fractions(request, spark, many_groups):
    if many_groups:
        request.getfixturevalue("as_if_large")
    rng = random.Random(5)
    rows = [
        ("tail", Decimal(round(rng.lognormvariate(12, 1))) / 10_000) for _ in range(202)
    ]
    rows += [("signed", Decimal(rng.randint(-9, 9)) ** 3) for _ in range(99)]
    rows += [
        ("single", Decimal("0.0001")),
        *[("flat", Decimal(5))] * 9,
        ("flat", Decimal(6)),
    ]
    groups = defaultdict(list)
    for group, value in sorted(rows):
        groups[group].append(Fraction(value))

    ranked = RankedValues(
        make_df(spark, [*rows, ("flat", None)], "g string, x decimal(29,4)"), "g", "x"
    )
    outliers, trimmed = (
        {row.g: row for row in result.collect()}
        for result in (ranked.outliers(), ranked.trimmed())
    )

    for group, values in groups.items():
        lower, upper = reference_iqr_fences(values)
        expected_outliers = [value for value in values if not lower <= value <= upper]
        assert tuple(outliers[group])[-4:] == (
            lower,
            upper,
            len(expected_outliers),
            sum(expected_outliers),
        )
        rounds, remaining = 0, values
        while (
            inliers := [value for value in remaining if lower <= value <= upper]
        ) != remaining:
            rounds, remaining = rounds + 1, inliers
            lower, upper = reference_iqr_fences(remaining)
        assert tuple(trimmed[group]) == (
            group,
            rounds,
            len(values) - len(remaining),
            len(remaining),
            lower,
            upper,
        )
    assert trimmed["tail"].rounds > 1


def test_correlations_use_complete_pairs_and_are_null_for_constant_columns(spark):
    rows = [
        (2_000_000_001, 2, 7, 1),
        (2_000_000_002, 1, 7, 1),
        (2_000_000_004, 9, 7, 1),
        (0, None, 7, 1),
    ]
    df = make_df(spark, rows, "a int, b int, c int, n long")
    pairs = [("a", "b"), ("a", "c")]
    expected = [
        ("a", "b", 3, pytest.approx(correlation([1, 2, 4], [2, 1, 9]))),
        ("a", "c", 4, None),
    ]
    assert collect_sorted(correlate(df, pairs)) == expected
    assert collect_sorted(correlate_weighted(df, pairs, "n")) == expected


def test_weighted_correlation_does_not_overflow_on_large_counts(spark):
    histogram = make_df(
        spark, [(2**31 - 1, 0, 10**13), (0, 1, 10**13)], "a int, b int, n long"
    )
    assert correlate_weighted(histogram, [("a", "b")], "n").first().r == pytest.approx(
        -1
    )


def test_strength_band_lower_bound_is_inclusive(spark):
    values = make_df(spark, [(0.19,), (-0.2,), (0.4,), (-0.7,), (None,)], "r double")
    bands = [row[0] for row in values.select(strength_band(F.col("r"))).collect()]
    assert bands == ["negligible", "weak", "moderate", "strong", None]
