"""Streaming validation metrics for LLM replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_day
from tillbook.narration.figures import with_expected_figures, with_figure_checks
from tillbook.narration.replies import has_text
from tillbook.streaming.live import StreamingTable, RunningTotals, deduplicate_stream


def figure_checks(
    replies: DataFrame, findings: DataFrame, static_replies: DataFrame, output_dir: str
) -> StreamingTable:
    """Count, per UTC day, the replies validated against their findings and those containing all six figures.

    Validation runs before deduplication to keep reply text out of the state store. Streams cannot be sampled,
    so skewed report keys are detected from `static_replies`, a static DataFrame of the replies received so far.
    """
    schema = "reply_day date, checked_texts bigint, passed_texts bigint"
    totals = RunningTotals(
        replies.sparkSession, f"{output_dir}/daily_checks", schema, keys=["reply_day"]
    )
    check_results = with_figure_checks(
        with_expected_figures(
            replies.filter(has_text()), findings, keys_like=static_replies
        )
    ).select(
        "reply_id",
        utc_day("replied_at").alias("reply_day"),
        F.col("all_passed").cast("int").alias("passed_texts"),
    )
    return StreamingTable(
        deduplicate_stream(check_results).withColumn("checked_texts", F.lit(1)),
        totals.add,
        totals.read,
        output_dir,
    )
