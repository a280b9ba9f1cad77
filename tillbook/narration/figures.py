"""Validates that a narrative contains all required figures and no unsupported ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import evaluate_once, make_struct
from tillbook.functions.dates import month_name
from tillbook.functions.text import formatted, short_number
from tillbook.operators.joins import lookup
from tillbook.plans.findings import method_rate
from tillbook.sources.findings_json import LAYOUT

FIGURES = (
    "cleaned_revenue",
    "cod_rate",
    "segment_rate",
    "delta",
    "peak_month",
    "peak_revenue",
)

_NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def needles() -> Column:
    """Build a struct of the six strings that a narrative must contain, from a flat row of findings.

    Trailing zeros are stripped from numbers, so that `97.3` matches both `97.3` and `97.30`.
    """
    return make_struct(
        cleaned_revenue=short_number(F.col("cleaned_revenue")),
        cod_rate=short_number(method_rate("COD")),
        segment_rate=short_number(F.col("segment_rate")),
        delta=short_number(F.col("delta")),
        peak_month=month_name(F.col("true_peak_month")),
        peak_revenue=short_number(F.col("true_peak_revenue")),
    ).alias("needles")


def with_expected_figures(
    texts: DataFrame, findings: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Inner join texts to findings on `report_id`, adding the expected figures as `needles`."""
    return lookup(
        texts, findings.select("report_id", needles()), "report_id", "inner", keys_like
    )


def with_figure_checks(texts: DataFrame) -> DataFrame:
    """Add columns reporting whether `narrative` contains each of its `needles` as a substring, ignoring commas.

    `results` lists PASS or FAIL in the order of `FIGURES`. Figures missing from the findings are skipped.
    """
    outcomes = F.col("_outcomes")
    matches = F.array(
        *(
            _narrative_without_commas().contains(F.col("needles")[figure])
            for figure in FIGURES
        )
    )
    result_cols = {
        "results": F.array_join(
            F.transform(outcomes, lambda ok: F.when(ok, "PASS").when(~ok, "FAIL")),
            ",",
            "SKIP",
        ),
        "figures_expected": F.size(F.array_compact(outcomes)),
        "figures_passed": F.size(F.filter(outcomes, lambda ok: ok)),
        "all_passed": ~F.array_contains(F.array_compact(outcomes), False),
    }
    return (
        texts.withColumn("_outcomes", matches)
        .withColumns(result_cols)
        .drop("_outcomes", "needles")
    )


def check_reply_figures(replies: DataFrame, findings: DataFrame) -> DataFrame:
    """Return six check rows per reply. `passed` matches `44.4` in `144.45`; `passed_strict` requires the full number.

    Replies are deduplicated after checking to avoid shuffling the narrative text.
    """

    def check_figure(figure: str) -> Column:
        expected = F.col("needles")[figure]
        passed = F.col("text").contains(expected)
        unsigned = F.replace(expected, F.lit("-"), F.lit(""))
        is_full_match = (
            F.lit(True)
            if figure == "peak_month"
            else F.array_contains("values", unsigned)
        )
        return make_struct(
            figure=figure,
            needle=expected,
            passed=passed,
            passed_strict=passed & is_full_match,
        )

    return (
        with_expected_figures(replies, findings)
        .withColumn("text", _narrative_without_commas())
        .withColumn(
            "values", F.transform(_extract_numbers(F.col("text")), _normalise_number)
        )
        .select(
            "reply_id",
            "report_id",
            F.array(*map(check_figure, FIGURES)).alias("checks"),
        )
        .distinct()
        .select("reply_id", "report_id", F.inline("checks"))
        .select("reply_id", "figure", "report_id", "needle", "passed", "passed_strict")
    )


def find_unsupported_numbers(replies: DataFrame, findings: DataFrame) -> DataFrame:
    """Find the numbers in each reply that match no amount, rate, tier or year in its findings. Signs are ignored."""
    amounts = [
        F.col(name)
        for name, (_, data_type) in LAYOUT.items()
        if data_type in ("double", "int")
    ]
    years = [
        F.substring(name, 1, 4).cast("int")
        for name in ("true_peak_month", "inflated_month")
    ]
    supplied = F.transform(
        F.concat(F.array(*amounts, *years), F.map_values("rates")),
        lambda n: formatted(F.abs(n), _FULL_PRECISION_FORMAT),
    )
    numbers = replies.select(
        "reply_id",
        "report_id",
        evaluate_once(numbers=_extract_numbers(_narrative_without_commas())),
    )
    unsupported = F.filter(
        "numbers",
        lambda number: ~F.array_contains("supplied", _normalise_number(number)),
    )
    return (
        lookup(
            numbers,
            findings.select("report_id", supplied.alias("supplied")),
            "report_id",
            "inner",
            replies,
        )
        .withColumn("unsupported", unsupported)
        .select(
            "reply_id",
            "report_id",
            F.size("numbers").alias("number_count"),
            F.size("unsupported").alias("unsupported_count"),
            F.get("unsupported", 0).alias("first_unsupported"),
        )
        .distinct()
    )


def _narrative_without_commas() -> Column:
    return F.replace("narrative", F.lit(","), F.lit(""))


def _extract_numbers(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_NUMBER_PATTERN), 0)


def _normalise_number(number: Column) -> Column:
    """Strip redundant leading and trailing zeros, so equal values compare equal as strings at any precision."""
    return F.regexp_extract(number, r"\A0*([0-9]+(?:\.[0-9]*[1-9])?)", 1)
