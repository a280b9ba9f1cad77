"""Rule-based quality filtering that scans each text once and records rule failures in a bitmask.

`compute_quality_metrics` returns each text's metrics and failed rules; persist that table for reuse. A policy is a
versioned set of rules evaluated as a mask, so applying one or measuring a rule's impact never rereads the texts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import explode_records
from tillbook.llm.arrays import combine_hashes, distinct, segment_sums
from tillbook.llm.documents import doc_id, text_bytes
from tillbook.llm.tasks import Columns, map_texts
from tillbook.llm.words import WHITESPACE, split_words

# Maps each rule name to a SQL predicate on the metrics that is true when a text fails the rule. A rule's position
# determines its bit, so append new rules at the end to keep stored `failed_bits` values valid.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_line_words > 30 * n_words",
    "shouting": "n_upper > n_lower AND 100 * n_upper > 25 * word_chars",
    "many_exclamations": "100 * n_exclamations > 25 * n_words",
    "mostly_digits": "100 * n_digits > 50 * word_chars",
    "stuttering": "100 * n_echo_words > 20 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines AND n_lines >= 5",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines AND n_ellipsis_lines >= 3",
}

# The bytes counted by each character metric. UTF-8 continuation bytes are excluded so each code point counts once.
_COUNTED_BYTES = {
    "word_chars": bytes(
        code for code in range(256) if code not in WHITESPACE and code >> 6 != 0b10
    ),
    "n_symbols": b"#*$%&|<>",
    "n_upper": string.ascii_uppercase.encode(),
    "n_lower": string.ascii_lowercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
}
_BULLETS = tuple(mark.encode() for mark in ("- ", "* ", "•"))
_ELLIPSES = tuple(mark.encode() for mark in ("...", "…"))
_LINE_METRICS = (
    "n_lines",
    "n_dup_lines",
    "n_dup_line_words",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
METRICS = ("n_words", "n_repeat_words", "n_echo_words", *_COUNTED_BYTES, *_LINE_METRICS)


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass. Published versions must not be modified."""

    version: int
    rules: tuple[str, ...]

    def broken_bits(self) -> Column:
        return F.col("failed_bits").bitwiseAND(sum(map(rule_bit, set(self.rules))))

    def keeps(self) -> Column:
        return self.broken_bits() == 0


MINIMAL_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *MINIMAL_POLICY.rules,
        "odd_word_length",
        "many_symbols",
        "shouting",
        "many_exclamations",
        "stuttering",
    ),
)
STRICT_POLICY = QualityPolicy(
    3,
    (
        *STANDARD_POLICY.rules,
        "repeated_lines",
        "mostly_digits",
        "mostly_bullets",
        "cut_off_lines",
    ),
)
POLICIES = (MINIMAL_POLICY, STANDARD_POLICY, STRICT_POLICY)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, the `METRICS` of the full text and `failed_bits` for each input row, without a shuffle.

    Words are split on ASCII whitespace, and blank lines are not counted. `n_repeat_words` counts words in any
    trigram that occurs more than once in the text, and `n_echo_words` counts words equal to the previous word.

    Null or empty text has 0 for every metric and fails `too_short`. Null ids and duplicate rows pass through,
    other columns are ignored, and empty input gives empty output.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *METRICS))
    metrics = map_texts(
        documents.select(doc_id(), text_bytes()), _compute_metrics, schema
    )
    bits = [
        F.when(F.expr(condition), rule_bit(rule)).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    ]
    return metrics.withColumn("failed_bits", sum(bits))


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add `kept`, `reasons` (the policy rules that failed) and `policy_version` to the metrics table."""
    reasons = [
        F.when(policy.broken_bits().bitwiseAND(rule_bit(rule)) != 0, rule)
        for rule in RULES
    ]
    return metrics.withColumns(
        {
            "kept": policy.keeps(),
            "reasons": F.array_compact(F.array(*reasons)),
            "policy_version": F.lit(policy.version),
        }
    )


def rule_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Per policy and rule, count documents that pass the policy, fail the rule, or are rejected by that rule alone.

    Metrics are pre-aggregated by `failed_bits`, which has low cardinality, so all policies share a single scan.
    """
    mask_counts = metrics.groupBy("failed_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rules = explode_records(
        {
            "policy_version": policy.version,
            "rule": rule,
            "bit": rule_bit(rule),
            "broken": policy.broken_bits(),
        }
        for policy in policies
        for rule in policy.rules
    )
    violations, bit = F.col("broken"), F.col("bit")

    def sum_if(measure: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(measure)).otherwise(0))

    return (
        mask_counts.select("documents", "words", policy_rules)
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("documents", violations == 0).alias("kept_documents"),
            sum_if("documents", violations.bitwiseAND(bit) != 0).alias(
                "failing_documents"
            ),
            sum_if("documents", violations == bit).alias("regained_documents"),
            sum_if("words", violations == bit).alias("regained_words"),
        )
    )


def _compute_metrics(chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].to_pylist()
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    return {
        "doc_id": chunk["doc_id"],
        **_compute_word_metrics(texts),
        **{
            name: byte_counts[:, list(codes)].sum(axis=1)
            for name, codes in _COUNTED_BYTES.items()
        },
        **dict(zip(_LINE_METRICS, zip(*map(_compute_line_metrics, texts)))),
    }


def _compute_word_metrics(texts: list[bytes]) -> Columns:
    words = split_words(texts)
    hashes = words.hashes()
    text_idx = words.text_numbers().astype(np.uint64)
    starts = np.flatnonzero(text_idx[2:] == text_idx[:-2])
    _, trigram_ids = distinct(
        combine_hashes(text_idx[:-2], hashes[:-2], hashes[1:-1], hashes[2:])[starts]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    in_repeated_trigram, equals_previous = np.zeros((2, len(hashes)), bool)
    for offset in range(3):
        in_repeated_trigram[repeated_starts + offset] = True
    equals_previous[1:] = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    return {
        "n_words": words.counts,
        "n_repeat_words": segment_sums(in_repeated_trigram, words.bounds),
        "n_echo_words": segment_sums(equals_previous, words.bounds),
    }


def _compute_line_metrics(text: bytes) -> tuple[int, ...]:
    seen = set()
    n_lines = n_dup_lines = n_dup_line_words = n_bullet_lines = n_ellipsis_lines = 0
    for line in text.split(b"\n"):
        if stripped := line.strip():
            n_lines += 1
            n_bullet_lines += stripped.startswith(_BULLETS)
            n_ellipsis_lines += stripped.endswith(_ELLIPSES)
            if line in seen:
                n_dup_lines += 1
                n_dup_line_words += len(line.split())
            seen.add(line)
    return n_lines, n_dup_lines, n_dup_line_words, n_bullet_lines, n_ellipsis_lines
