"""The restartable end-to-end narration job, and validation-only commands for saved narratives.

A findings document is keyed by `source` and `document_key`: (`shop`, `all`), (`city`, the city),
(`category`, the category), or (`delivered`, its report id).
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.jobs.common import resolve_output_folder
from tillbook.jobs.findings import publish_findings, publish_slices
from tillbook.narration import figures, templates
from tillbook.narration.answer_log import get_or_generate_answers
from tillbook.narration.hosted_model import ChatModel, Model
from tillbook.narration.replies import is_usable, get_latest_usable_replies
from tillbook.operators.joins import lookup, union_tables
from tillbook.plans.findings import build_shop_cells
from tillbook.sources import folders
from tillbook.sources.findings_json import parse_documents
from tillbook.sources.inputs import INPUT_SCHEMAS, read_shop, read_table, table_path
from tillbook.sources.text_files import read_texts, read_whole_files, write_texts

DOCUMENT_KEY = ["source", "document_key"]

# Output folder of the findings jobs for each document source.
_WRITTEN = {
    "shop": "findings",
    "city": "findings_by_city",
    "category": "findings_by_category",
}


class TextCheckResult(NamedTuple):
    results: DataFrame
    failed_texts: int


def findings_to_narratives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    tasks: int = 4,
) -> DataFrame:
    """Write shop-wide and per-city findings, then generate narratives for them and for `findings_docs`."""
    folder = resolve_output_folder(spark, output_dir)
    shop = read_shop(spark, data_dir)
    cells = build_shop_cells(shop, ["city"])
    run_concurrently(
        spark,
        partial(publish_findings, shop, cells, folder),
        partial(publish_slices, cells, "city", folder),
    )
    documents = union_tables(
        [
            _read_written_documents(spark, folder, "shop"),
            _read_written_documents(spark, folder, "city"),
            _read_delivered_documents(spark, data_dir),
        ]
    )
    return _narrate(
        documents, read_table(spark, data_dir, "model_replies"), folder, model, tasks
    )


def narrate_findings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    tasks: int = 4,
) -> DataFrame:
    """Generate, save and validate model narratives for all findings in a folder, falling back to the template.

    The folder may contain output from the findings jobs, the `findings_docs` table, and earlier `model_replies`
    for that table. Incomplete documents are quarantined and assigned the route `skipped`. New answers are logged
    in `narrator_answers/`, so a restart reuses the usable ones. The output in `narratives/` is partitioned by
    route and overwritten on each run.
    """
    has_replies = folders.exists(spark, table_path(data_dir, "model_replies"))
    empty_replies = spark.createDataFrame([], INPUT_SCHEMAS["model_replies"]).limit(0)
    replies = (
        read_table(spark, data_dir, "model_replies") if has_replies else empty_replies
    )
    return _narrate(
        _read_all_documents(spark, data_dir),
        replies,
        resolve_output_folder(spark, output_dir),
        model,
        tasks,
    )


def check_saved_texts(
    spark: SparkSession, texts_path: str, *findings_dirs: str
) -> TextCheckResult:
    """Validate each narrative saved by a narration job against its source findings, without generating anything.

    A narrative whose findings are incomplete or missing from `findings_dirs` fails with null `results`.
    """
    texts = read_texts(
        spark, texts_path, "source string, document_key string, report_id bigint"
    )
    texts = texts.withColumns(
        {
            name: F.coalesce(name, fallback)
            for name, fallback in zip(DOCUMENT_KEY, _delivered_key_columns())
        }
    )
    complete_docs = union_tables(
        _read_all_documents(spark, folder) for folder in dict.fromkeys(findings_dirs)
    ).filter(_is_complete())
    join_key = F.concat_ws("/", *DOCUMENT_KEY).alias("document")
    joined = lookup(
        texts.select("*", join_key),
        complete_docs.select(join_key, figures.needles()),
        "document",
        "left",
    )
    return validate_narratives(joined, *DOCUMENT_KEY)


def check_text_files(
    spark: SparkSession, texts_path: str, findings_path: str
) -> TextCheckResult:
    """Validate narratives stored one per file, such as hand-edited ones, against a single findings document."""
    files = read_whole_files(spark, findings_path, "findings_json").filter(
        F.col("findings_json") != ""
    )
    document = parse_documents(files, own=True)
    if [row.status for row in document.select("status").take(2)] != ["complete"]:
        raise ValueError(
            f"{findings_path} does not hold exactly one complete findings document"
        )
    search_terms = document.select(figures.needles()).scalar()
    return validate_narratives(
        read_whole_files(spark, texts_path).withColumn("needles", search_terms),
        "file_name",
    )


def validate_narratives(texts: DataFrame, *labels: str) -> TextCheckResult:
    """Return the validation result for each `narrative` with its `labels` columns, and the failure count.

    A row whose search terms (`needles`) are null fails validation.
    """
    has_findings = F.col("has_findings")
    checked = figures.with_figure_checks(
        texts.withColumn("has_findings", F.col("needles").isNotNull())
    ).select(
        *labels,
        F.length("narrative").alias("text_length"),
        F.when(has_findings, F.col("results")).alias("results"),
        (has_findings & F.col("narrative").isNotNull() & F.col("all_passed")).alias(
            "all_passed"
        ),
    )
    results = folders.checkpoint_reliably(checked)
    return TextCheckResult(results, results.filter(~F.col("all_passed")).count())


def _narrate(
    documents: DataFrame,
    replies: DataFrame,
    folder: str,
    model: Model | None,
    tasks: int,
) -> DataFrame:
    spark = documents.sparkSession
    latest_replies = get_latest_usable_replies(replies).select(
        *_delivered_key_columns(), "reply"
    )
    invalid_json = F.when(~_is_complete(), F.col("findings_json"))
    documents = folders.spooled(
        documents.withColumn("findings_json", invalid_json).join(
            latest_replies, DOCUMENT_KEY, "left"
        )
    )
    invalid_docs = documents.filter(~_is_complete()).select(
        *DOCUMENT_KEY, "findings_json", F.col("status").alias("reason")
    )
    skipped = folders.publish(invalid_docs, f"{folder}/quarantine/findings").select(
        *DOCUMENT_KEY
    )

    complete_docs = documents.filter(_is_complete())
    prompts = templates.with_prompt(complete_docs.filter(F.isnull("reply"))).select(
        *DOCUMENT_KEY, "instruction", "prompt"
    )
    answers = get_or_generate_answers(
        prompts,
        model or ChatModel.from_settings(spark),
        f"{folder}/narrator_answers",
        tasks,
    )
    usable_answers = answers.filter(is_usable()).select(
        *DOCUMENT_KEY, F.col("narrative").alias("answer")
    )
    model_text = F.coalesce("reply.narrative", "answer")
    narratives = templates.with_narrative(
        complete_docs.join(usable_answers, DOCUMENT_KEY, "left")
    ).select(
        *DOCUMENT_KEY,
        F.when(model_text.isNotNull(), "online").otherwise("offline").alias("route"),
        F.col("reply.reply_id").alias("logged_reply_id"),
        F.coalesce(model_text, "narrative").alias("narrative"),
        figures.needles(),
    )

    saved = write_texts(narratives, f"{folder}/narratives", partition_by="route")
    expected_figures = F.concat_ws(
        ",", *(f"needles.{figure}" for figure in figures.FIGURES)
    )
    checked = figures.with_figure_checks(saved.withColumn("figures", expected_figures))
    results = checked.drop("results", "figures_expected", "all_passed")
    return union_tables([results, skipped.withColumn("route", F.lit("skipped"))])


def _read_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    existing_names = folders.list_names(spark, folder)
    documents = [
        _read_written_documents(spark, folder, source)
        for source, name in _WRITTEN.items()
        if name in existing_names
    ]
    if folders.exists(spark, table_path(folder, "findings_docs")):
        documents.append(_read_delivered_documents(spark, folder))
    if not documents:
        raise FileNotFoundError(
            f"{folder} holds neither written nor delivered findings"
        )
    return union_tables(documents)


def _read_written_documents(spark: SparkSession, folder: str, source: str) -> DataFrame:
    lines = spark.read.text(f"{folder}/{_WRITTEN[source]}")
    key = (
        F.lit("all")
        if source == "shop"
        else F.from_json("value", f"{source} string")[source]
    )
    return parse_documents(
        lines.select(F.lit(source), key, "value").toDF(*DOCUMENT_KEY, "findings_json"),
        own=True,
    )


def _read_delivered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_documents(
        read_table(spark, data_dir, "findings_docs").select(
            *_delivered_key_columns(), "findings_json"
        )
    )


def _delivered_key_columns() -> list[Column]:
    return [
        F.lit("delivered").alias("source"),
        F.col("report_id").cast("string").alias("document_key"),
    ]


def _is_complete() -> Column:
    return F.col("status") == "complete"
