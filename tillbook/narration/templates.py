"""Prompt and narrative templates, rendered as column expressions over a flat row of findings.

The templates contain no hard-coded figures, so every figure in the rendered text comes from the findings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import make_struct
from tillbook.functions.dates import month_label
from tillbook.functions.text import fill_template, money_text, rate_text

INSTRUCTION = (
    "Brief the people who run a shop's regional operations and its accounts. "
    "Organise the briefing under the headings Situation, Complication and Resolution, in that order, "
    "and use no other heading. Quote only the supplied figures, exactly as they are written; "
    "never round, derive or add one. Give all money in INR. Aim for about 250 words of everyday language."
)

PROMPT = """Here is what the order data shows. Build the briefing from these facts alone.

- Sales after cleaning: {cleaned_text}
- Sales as first recorded: {raw_text}
- Gap left by repeated submissions: {delta_text}
- Share of orders sent back, by way of paying: {rates_text}
- Most exposed group: {segment_label} in tier {segment_tier} cities, with {segment_rate_text} sent back
- Best month without bulk orders: {peak_label}, with {peak_text}
- Best month with bulk orders: {inflated_label}, with {apparent_text}, or {corrected_text} without them

Open with the sales figures, go on to returns and bulk orders, and close with the best month and what to do next."""

UNNAMED_METHOD = "unlabelled payment"

# Sentence templates for each narrative heading. A sentence with a null placeholder value is omitted.
SECTIONS = {
    "SITUATION": (
        "Sales on the cleaned order book come to {cleaned_text}.",
        "The unadjusted book shows {raw_text}; repeated submissions of the same order explain the gap of {delta_text}.",
    ),
    "COMPLICATION": (
        "Of the reported ways of paying, {top_label} sees the most parcels come back, at {top_rate_text}.",
        "That compares with {compared_rates}.",
        "The most exposed group is {segment_label} in tier {segment_tier} cities, "
        "where {segment_rate_text} of orders are sent back.",
        "{misleading_label} tops the unadjusted trend with {apparent_text}, "
        "yet it brings in {corrected_text} when bulk orders are set aside.",
    ),
    "RESOLUTION": (
        "Everyday demand was strongest in {peak_label}, at {peak_text}, so let that month guide stock and staffing.",
        "Confirm {segment_label} orders from tier {segment_tier} cities before dispatch, "
        "and ask those buyers why they send parcels back.",
        "Keep the accounts on the cleaned order book.",
    ),
}


def with_phrases(findings: DataFrame) -> DataFrame:
    """Format the findings as text columns named after the template placeholders."""
    rate_entries = F.map_entries(
        F.map_filter("rates", lambda _, rate: rate.isNotNull())
    )
    ranked_rates = F.sort_array(
        F.transform(
            rate_entries,
            lambda e: make_struct(order=-e.value, key=e.key, value=e.value),
        )
    )
    peak_moved = F.col("inflated_month") != F.col("true_peak_month")

    def format_rates(rates: Column, template: str, separator: str) -> Column:
        texts = F.transform(
            rates,
            lambda entry: fill_template(
                template, method=entry.key, rate=rate_text(entry.value)
            ),
        )
        return F.array_join(texts, separator)

    formatted_df = findings.withColumns(
        {
            "cleaned_text": money_text(F.col("cleaned_revenue")),
            "raw_text": money_text(F.col("raw_revenue")),
            "delta_text": money_text(F.col("delta")),
            "rates_text": format_rates(
                F.sort_array(rate_entries), "{method} {rate}", ", "
            ),
            "top_method": F.get(ranked_rates, 0).key,
            "top_rate_text": rate_text(F.get(ranked_rates, 0).value),
            "other_rates": format_rates(
                F.slice(ranked_rates, 2, F.size(rate_entries)),
                "{rate} for {method}",
                " and ",
            ),
            "segment_rate_text": rate_text(F.col("segment_rate")),
            "peak_label": month_label(F.col("true_peak_month")),
            "peak_text": money_text(F.col("true_peak_revenue")),
            "inflated_label": month_label(F.col("inflated_month")),
            "apparent_text": money_text(F.col("apparent_revenue")),
            "corrected_text": money_text(F.col("corrected_revenue")),
            "peak_moved": peak_moved,
        }
    )
    return formatted_df.withColumns(
        {
            "top_label": F.coalesce(
                F.when(F.col("top_method") == "", UNNAMED_METHOD), "top_method"
            ),
            "segment_label": F.coalesce(
                F.when(F.col("segment_method") == "", UNNAMED_METHOD), "segment_method"
            ),
            "compared_rates": F.nullif("other_rates", F.lit("")),
            "misleading_label": F.when(F.col("peak_moved"), F.col("inflated_label")),
        }
    )


def with_prompt(
    findings: DataFrame, prompt: str = PROMPT, instruction: str = INSTRUCTION
) -> DataFrame:
    """Add the formatted text columns, plus the `prompt` and `instruction` used to request an LLM narrative."""
    return with_phrases(findings).withColumns(
        {"prompt": fill_template(prompt), "instruction": F.lit(instruction)}
    )


def with_narrative(
    findings: DataFrame, sections: Mapping[str, Sequence[str]] = SECTIONS
) -> DataFrame:
    """Add the formatted text columns and a deterministic `narrative` rendered from templates, without an LLM."""
    paragraphs = [
        F.concat_ws(
            "\n", F.lit(heading), F.concat_ws(" ", *map(fill_template, templates))
        )
        for heading, templates in sections.items()
    ]
    return with_phrases(findings).withColumn(
        "narrative", F.concat_ws("\n\n", *paragraphs)
    )
