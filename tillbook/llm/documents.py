"""Helpers for reading corpus tables and joining per-document results back to their source rows.

The document key is `doc_id` plus `version`, a hash of the text. This distinguishes rows with duplicate
or null ids: rows count as the same document only when both id and text match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.inputs import table_path

DOCUMENT_KEY = ("doc_id", "version")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `documents` (doc_id, text and any extra columns), `labels` (doc_id, toxic) or `benchmark` (item_id, text)."""
    return spark.read.parquet(table_path(data_dir, name))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def version() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("version")


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def corpus_order() -> list[Column]:
    """Return the corpus sort keys: `doc_id` ascending with nulls last, then `version`."""
    return [
        F.col("doc_id").isNull().alias("lacks_id"),
        F.col("doc_id"),
        F.col("version"),
    ]


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Check whether the CRC-32 of the id string modulo `num_folds` equals `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def join_to_documents(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to results on `doc_id` and `version`, nesting each source row in a `document` struct.

    Nesting prevents name collisions between document columns and result columns.
    """
    nested_docs = documents.select(
        F.struct("*").alias("document"),
        doc_id().alias("own_id"),
        version().alias("own_version"),
    )
    join_condition = F.col("own_id").eqNullSafe(F.col("doc_id")) & (
        F.col("own_version") == F.col("version")
    )
    return nested_docs.join(results, join_condition, how)
