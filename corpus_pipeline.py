"""Corpus pipeline: toxicity filtering, deduplication, decontamination and packing into training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory with the `labels` and `benchmark`
tables, and processes the full output of the previous stage. All but the last return rows of `docs` with all
columns preserved. Every stage handles null ids, null, empty or very long texts, duplicate rows, extra columns
and empty input; see each stage's docstring for its behaviour and the underlying operator for details.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.documents import read_corpus_table
from tillbook.llm.jobs import make_packing_encoder, train_toxicity_with_holdout
from tillbook.llm.line_dedup import remove_repeated_lines
from tillbook.llm.packing import pack_sequences, sequence_pieces
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.tasks import freeing_shuffles
from tillbook.llm.toxicity import drop_toxic
from tillbook.llm.words import ALPHANUMERIC_WORD
from tillbook.sources import folders
from tillbook.sources.inputs import table_path


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train the toxicity classifier on labelled documents and drop toxic ones. Texts without words are kept."""
    return drop_toxic(docs, train_toxicity_with_holdout(docs, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update `n_chars` if the column exists.

    A document is dropped only if all its words were removed. Texts that had no words and duplicate rows are kept.
    """
    is_unchanged = F.col("n_removed") == 0
    text = F.col("document.text")
    deduped_df = remove_repeated_lines(docs).filter(
        is_unchanged | text.rlike(ALPHANUMERIC_WORD)
    )
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_unchanged, F.col("document.n_chars")).otherwise(length)
        deduped_df = deduped_df.withColumn(
            "document", F.col("document").withField("n_chars", n_chars)
        )
    return deduped_df.select("document.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Null and blank texts form one cluster, as does each set of duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences and return the pieces with their token ids. Null text encodes as EOS only."""
    return sequence_pieces(pack_sequences(docs, make_packing_encoder()))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Each stage's output is written as Parquet and read back.

    A stage's scratch tables are deleted once its output is written, so only one stage's exist at a time.

    If `output_dir` is set, outputs are persisted there by stage name, and a rerun on the same inputs skips
    completed stages. Input changes are detected but code changes are not: use a new directory after changing code.
    """
    root = output_dir or folders.create_scratch_folder(spark)
    success_marker = f"_finished-{_input_fingerprint(spark, sf_dir)}"
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = f"{root}/{name}"
        if folders.exists(spark, f"{stage_dir}/{success_marker}"):
            docs = spark.read.parquet(stage_dir)
            continue
        with folders.freeing_scratch(spark):
            output_df = stage(spark, docs, sf_dir)
            with freeing_shuffles(spark):
                docs = folders.publish(output_df, stage_dir)
        folders.write_marker(spark, f"{stage_dir}/{success_marker}")
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    fingerprints = [
        folders.get_path_fingerprint(spark, table_path(sf_dir, name))
        for name in ("documents", "labels", "benchmark")
    ]
    return hashlib.sha256("\n".join(fingerprints).encode()).hexdigest()[:16]
