"""Reply selection, format validation and usage metrics for the LLM reply log.

The log has at-least-once delivery, so rows that share a `reply_id` are exact duplicates and are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_day
from tillbook.functions.money import total
from tillbook.narration.figures import needles, with_figure_checks
from tillbook.narration.templates import SECTIONS, with_narrative
from tillbook.operators.joins import merge_summaries
from tillbook.operators.ranking import max_by_score

_HEADINGS = [heading.lower() for heading in SECTIONS]

# Matches a section name at the start of a line, after any Markdown markers. Only LF counts as a line terminator.
_HEADING_PATTERN = rf"(?imd)^[ #*]*+({'|'.join(_HEADINGS)})(?![a-z])"
_WORD_PATTERN = r"[^ \t\r\n]++"


def has_text() -> Column:
    return F.col("narrative").isNotNull() & (F.col("narrative") != "")


def is_usable() -> Column:
    """Return whether the call succeeded and produced non-empty text."""
    return F.col("status").eqNullSafe("success") & has_text()


def get_latest_usable_replies(replies: DataFrame) -> DataFrame:
    """Return the latest usable `reply` per `report_id`, as a struct of `reply_id`, `tokens` and `narrative`."""
    latest_reply = F.max_by(
        F.struct("reply_id", "tokens", "narrative"), F.struct("replied_at", "reply_id")
    )
    return (
        replies.filter(is_usable())
        .groupBy("report_id")
        .agg(latest_reply.alias("reply"))
    )


def choose_narratives(findings: DataFrame, replies: DataFrame) -> DataFrame:
    """Select a narrative for each report and validate its figures.

    Uses the latest usable reply (`route` is online), falling back to the template narrative (`route` is offline).
    """
    narratives = with_narrative(
        findings.join(get_latest_usable_replies(replies), "report_id", "left")
    ).select(
        "report_id",
        F.when(F.col("reply").isNotNull(), "online")
        .otherwise("offline")
        .alias("route"),
        "reply.reply_id",
        "reply.tokens",
        F.coalesce("reply.narrative", "narrative").alias("narrative"),
        needles(),
    )
    return with_figure_checks(narratives).drop("results", "figures_expected")


def check_format(
    replies: DataFrame, min_words: int = 200, max_words: int = 300
) -> DataFrame:
    """Check that each non-empty reply has exactly the three sections, in order, and a word count within range."""
    headings = F.lower(
        F.array_join(F.regexp_extract_all("narrative", F.lit(_HEADING_PATTERN), 1), ",")
    )
    return (
        replies.filter(has_text())
        .select(
            "reply_id",
            headings.alias("headings"),
            F.regexp_count("narrative", F.lit(_WORD_PATTERN)).alias("word_count"),
        )
        .distinct()
        .select(
            "reply_id",
            "headings",
            (F.col("headings") == ",".join(_HEADINGS)).alias("sections_ok"),
            "word_count",
            F.col("word_count").between(min_words, max_words).alias("length_ok"),
        )
    )


def usage_by_day(replies: DataFrame) -> DataFrame:
    """Return call, failure and token counts and the most frequent error for each UTC day."""
    day_col = utc_day("replied_at").alias("reply_day")
    usable_col = is_usable().alias("usable")
    calls = replies.select(
        "reply_id", "report_id", "tokens", "message", day_col, usable_col
    ).distinct()
    usable = F.col("usable")
    usage = calls.groupBy("reply_day").agg(
        F.count("*").alias("calls"),
        F.count_distinct("report_id").alias("reports"),
        F.count_if(usable).alias("usable_calls"),
        F.count_if(~usable).alias("failed_calls"),
        total("tokens").alias("total_tokens"),
    )
    error_counts = calls.groupBy(
        "reply_day", F.when(~usable, F.col("message")).alias("error")
    ).count()
    frequency = F.when(F.col("error").isNotNull(), F.col("count"))
    top_errors = error_counts.groupBy("reply_day").agg(
        max_by_score("error", frequency, "error").alias("top_message")
    )
    return merge_summaries([usage, top_errors], ["reply_day"])
