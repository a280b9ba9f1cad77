"""Jobs that generate and validate narratives."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.jobs.common import resolve_output_folder, cast_decimals_to_double
from tillbook.jobs.narrator import validate_narratives
from tillbook.narration import figures, replies, templates
from tillbook.narration.answer_log import get_or_generate_answers
from tillbook.narration.hosted_model import ChatModel, Model
from tillbook.operators.joins import union_tables
from tillbook.plans.cleaning import quantity_fences
from tillbook.plans.findings import findings, method_rate, build_shop_cells
from tillbook.sources.findings_json import get_complete_findings, parse_documents
from tillbook.sources.folders import publish, spooled
from tillbook.sources.inputs import read_shop, read_table
from tillbook.sources.text_files import read_texts, write_texts

log = logging.getLogger(__name__)


def narrative_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model instruction and prompt for each complete findings document."""
    return templates.with_prompt(_findings(spark, data_dir)).select(
        "report_id",
        *(
            "cleaned_text",
            "raw_text",
            "delta_text",
            "rates_text",
            "peak_label",
            "inflated_label",
        ),
        "prompt",
        "instruction",
    )


def offline_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the narrative template for each complete document, without calling a model."""
    narratives = templates.with_narrative(_findings(spark, data_dir))
    return narratives.select(
        "report_id",
        "top_method",
        "other_rates",
        "peak_label",
        "peak_moved",
        "narrative",
    )


def online_narratives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    tasks: int = 4,
) -> DataFrame:
    """Generate a narrative per complete document with a hosted model, logging each text or error in `model_answers/`.

    Answers are logged incrementally, so a later or restarted run only sends requests for documents with no
    narrative yet. If no endpoint is configured, no requests are sent and every document is recorded as an error.
    """
    parsed = spooled(
        parse_documents(read_table(spark, data_dir, "findings_docs")).drop(
            "findings_json"
        )
    )
    is_complete = F.col("status") == "complete"
    prompts = templates.with_prompt(parsed.filter(is_complete)).select(
        "report_id", "instruction", "prompt"
    )
    log_folder = f"{resolve_output_folder(spark, output_dir)}/model_answers"
    skipped = parsed.filter(~is_complete).select(
        "report_id",
        F.lit("error").alias("status"),
        F.concat(F.lit("the findings are "), "status").alias("message"),
    )
    return union_tables(
        [
            get_or_generate_answers(
                prompts, model or ChatModel.from_settings(spark), log_folder, tasks
            ),
            skipped,
        ]
    )


def narration_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select, validate and save each document's model narrative, falling back to the template.

    Output is partitioned into `narratives/route=online` and `narratives/route=offline`, even if validation fails.
    """
    folder = resolve_output_folder(spark, output_dir)
    documents = read_table(spark, data_dir, "findings_docs")
    parsed = parse_documents(documents)
    is_complete = F.col("status") == "complete"
    narratives = replies.choose_narratives(
        parsed.filter(is_complete), read_table(spark, data_dir, "model_replies")
    )
    invalid_docs = parsed.filter(~is_complete).select(
        *documents.columns, F.col("status").alias("reason")
    )
    saved, _ = run_concurrently(
        spark,
        lambda: write_texts(narratives, f"{folder}/narratives", partition_by="route"),
        lambda: publish(invalid_docs, f"{folder}/quarantine/findings_docs"),
    )
    return saved


def saved_narrative_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write model narratives to `model_texts/`, then read them back and check for the six required figures."""
    folder = f"{resolve_output_folder(spark, output_dir)}/model_texts"
    write_texts(
        _read_replies_with_text(spark, data_dir)
        .select("reply_id", "report_id", "narrative")
        .distinct(),
        folder,
    )
    texts = read_texts(spark, folder, "reply_id bigint, report_id bigint")
    validation = validate_narratives(
        figures.with_expected_figures(texts, _findings(spark, data_dir)),
        "reply_id",
        "report_id",
    )
    if validation.failed_texts:
        log.warning("%d saved texts lack a required figure", validation.failed_texts)
    return validation.results


def figure_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every model narrative for each required figure, by both substring and exact numeric match."""
    return figures.check_reply_figures(
        _read_replies_with_text(spark, data_dir), _findings(spark, data_dir)
    )


def unsupported_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numbers in model narratives that do not appear in the source findings."""
    return figures.find_unsupported_numbers(
        _read_replies_with_text(spark, data_dir), _findings(spark, data_dir)
    )


def narrative_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the section headings and word count of every model narrative."""
    return replies.check_format(read_table(spark, data_dir, "model_replies"))


def model_usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate model calls, failures and token usage by day."""
    return replies.usage_by_day(read_table(spark, data_dir, "model_replies"))


def narratives_by_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate a narrative for each product sold from raw orders, validate it, and save it to `product_narratives/`."""
    shop = read_shop(spark, data_dir)
    cells = build_shop_cells(shop, ["product_id"])
    product_findings = findings(cells, quantity_fences(cells), ["product_id"]).join(
        shop.products, "product_id", "left_semi"
    )
    checked = figures.with_figure_checks(
        templates.with_narrative(product_findings).select("*", figures.needles())
    ).select(
        "product_id",
        *(
            "cleaned_revenue",
            "delta",
            method_rate("COD"),
            "segment_rate",
            "true_peak_month",
            "true_peak_revenue",
        ),
        "narrative",
        "figures_expected",
        "figures_passed",
    )
    return write_texts(
        cast_decimals_to_double(checked),
        f"{resolve_output_folder(spark, output_dir)}/product_narratives",
    )


def _findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_complete_findings(read_table(spark, data_dir, "findings_docs"))


def _read_replies_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_replies").filter(replies.has_text())
