"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
BENCHMARK_SCHEMA = "item_id long, text string"
_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tra", "vé", "zor", "ß", "the"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "version",
    "document",
    "score",
    "n_words",
    "count",
    "kept",
    "lines",
    "shard",
    "own_id",
    "a.b c",
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (None, generate_text(1, 60)),
    (None, None),
    (4, generate_text(2, 70)),
    (4, generate_text(2, 70)),
    (4, generate_text(3, 55)),
    (5, generate_text(2, 70)),
    (-6, "É́ İ ΣΑΣ 漢字 x y\x1c\x85 😀 \x00 it's ~ <|endoftext|> 1984"),
    (2**62, "\n".join(generate_text(seed, 100) for seed in range(100, 1600))),
    (7, "lo" * 20_000),
    (8, "one"),
    (9, "One  two\n\nOne  two\r\nOne  two"),
]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a repartitioned documents DataFrame with extra columns that collide with the operators' internal names."""
    df = make_df(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def collect_in_corpus_order(df: DataFrame) -> list[tuple]:
    ordered_df = df.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    return [tuple(row) for row in ordered_df.select("doc_id", "text").collect()]
