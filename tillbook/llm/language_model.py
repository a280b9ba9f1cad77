"""Trains a hashed maximum-entropy language model on a whole corpus, and scores documents with it.

Texts are split on ASCII whitespace, with ASCII letters lowercased and an end token appended. The model predicts
each symbol from the preceding symbols. The most frequent tokens get dedicated symbols. The rest share one symbol
per suffix hash bucket, whose probability is split between them by their exact corpus counts.

Token counts stay in a distributed table. Only a bounded set of the most frequent tokens (the head) is
broadcast, which also removes all hot keys from the join that looks up the rest (the tail).
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    distinct,
    make_list_array,
    mix64,
    segment_sums,
)
from tillbook.llm.documents import doc_id, text_bytes, version
from tillbook.llm.maxent import MaxEnt
from tillbook.llm.model_files import load_arrays, save_arrays
from tillbook.llm.table_sums import sum_partition_tables
from tillbook.llm.tasks import CHUNK_BYTES, Columns, map_texts, materialise, text_chunks
from tillbook.llm.words import split_words

SMOOTHING = 0.5
_END_TOKEN = 0
_SUFFIX_BYTES = 3
# Each task returns a table of weight updates, and needs this many tokens to justify the transfer cost.
_MIN_TOKENS_PER_TASK = 2_000_000
_PARTIAL_SCHEMA = "doc_id long, n_tokens long, n_known long, count_score double, symbol_score double, tail array<long>"


@dataclass(frozen=True)
class Vocabulary:
    """Head tokens sorted by hash with their counts and dedicated symbols (-1 for none), the symbol for each
    suffix bucket, and each symbol's smoothed count."""

    tokens: np.ndarray
    counts: np.ndarray
    own_symbols: np.ndarray
    ending_symbols: np.ndarray
    masses: np.ndarray

    def read(
        self, chunk: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's hash, count (0 outside the head) and symbol, plus the number of tokens per text."""
        tokens, suffix_ids, lengths = _tokenize(chunk, len(self.ending_symbols))
        unique_idx, inverse = distinct(tokens)
        # Searching in ascending order keeps the head in the CPU cache.
        order = np.argsort(tokens[unique_idx])
        head_idx = np.empty_like(unique_idx)
        head_idx[order] = np.searchsorted(self.tokens, tokens[unique_idx[order]])
        in_head = self.tokens[head_idx] == tokens[unique_idx]
        own_symbols = self.own_symbols[head_idx]
        symbols = np.where(
            in_head & (own_symbols >= 0),
            own_symbols,
            self.ending_symbols[suffix_ids[unique_idx]],
        )
        return (
            tokens,
            (self.counts[head_idx] * in_head)[inverse],
            symbols[inverse],
            lengths,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `counts` holds each training token's hash (`token`) and frequency (`count`)."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    maxent: MaxEnt


def train_language_model(
    documents: DataFrame,
    classes: int = 32,
    weight_bits: int = 17,
    num_rounds: int = 2,
    head_size: int = 1 << 20,
) -> LanguageModel:
    """Count tokens and train the model for one epoch over all documents.

    The model has `classes ** 2` symbols and `2 ** weight_bits` weight rows. In each of `num_rounds` rounds, tasks
    start from the same weights and run gradient ascent on their partitions. Their updates to a row are averaged,
    weighted by how often each task used it, so the weights depend on partitioning while the counts do not.
    At most `head_size` counts are broadcast; at `classes ** 2` or above, this only affects performance.

    Null and empty texts contribute only the end token, duplicates all count, and empty input gives an untrained model.
    """
    if classes < 2 or classes % 2:
        raise ValueError("the number of classes must be even")
    num_buckets = classes**2 // 2
    texts = documents.select(
        text_bytes(),
        F.pmod(F.xxhash64(doc_id(), version()), max(num_rounds, 1)).alias("round"),
    )
    counts = materialise(_count_tokens(texts.select("text"), num_buckets))
    totals = (
        counts.groupBy("ending")
        .agg(F.sum("count").alias("all"), F.count("*").alias("distinct"))
        .toArrow()
    )
    occurrences, distinct_counts = np.zeros((2, num_buckets), np.int64)
    (
        occurrences[totals["ending"].to_numpy()],
        distinct_counts[totals["ending"].to_numpy()],
    ) = (totals["all"], totals["distinct"])

    vocabulary = _build_vocabulary(
        _select_head_tokens(counts, head_size),
        occurrences + SMOOTHING * (distinct_counts + 1),
    )
    maxent = MaxEnt.untrained(
        vocabulary.masses.reshape(classes, classes), 1 << weight_bits
    )
    for round_idx in range(num_rounds):
        num_partitions = max(
            math.ceil(occurrences.sum() / num_rounds / _MIN_TOKENS_PER_TASK), 1
        )
        _train_round(
            texts.filter(F.col("round") == round_idx).coalesce(num_partitions),
            vocabulary,
            maxent,
        )
    return LanguageModel(
        counts.drop("ending"),
        int(occurrences.sum()),
        int(distinct_counts.sum()),
        vocabulary,
        maxent,
    )


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save the model to a new folder. Counts stay distributed; weights are written last and mark the save complete."""
    model.counts.write.parquet(f"{folder}/counts")
    totals = {
        "train_tokens": model.train_tokens,
        "distinct_tokens": model.distinct_tokens,
    }
    save_arrays(
        spark,
        f"{folder}/weights",
        totals=totals,
        vocabulary=vars(model.vocabulary),
        maxent=vars(model.maxent),
    )


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a saved model. Training depends on partitioning, so reuse one model for comparable scores across corpora."""
    arrays = load_arrays(spark, f"{folder}/weights")
    return LanguageModel(
        counts=spark.read.parquet(f"{folder}/counts"),
        vocabulary=Vocabulary(**arrays["vocabulary"]),
        maxent=MaxEnt(**arrays["maxent"]),
        **{name: int(total) for name, total in arrays["totals"].items()},
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` per input row.

    `score` is the model's log10 probability of the full text, treating all unseen tokens in a suffix bucket as one
    outcome. `base_score` is the smoothed unigram equivalent, and `n_known` counts tokens seen in training.

    Null and empty texts are scored as just the end token, and long texts are not truncated. Null ids and duplicate
    rows are preserved, extra columns are ignored, and empty input gives an empty result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.maxent)
    )

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        vocabulary, maxent = broadcast_model.value
        tokens, counts, symbols, lengths = vocabulary.read(chunk)
        bounds = lengths_to_offsets(lengths)
        num_head_tokens = segment_sums(counts > 0, bounds)
        log_prob_per_count = (
            maxent.log10_probabilities(symbols, lengths)
            - np.log10(vocabulary.masses)[symbols]
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_tokens": lengths,
            "n_known": num_head_tokens,
            "count_score": segment_sums(np.log10(counts + SMOOTHING), bounds),
            "symbol_score": segment_sums(log_prob_per_count, bounds),
            "tail": make_list_array(tokens[counts == 0], lengths - num_head_tokens),
        }

    # Score tail tokens as unseen first, then join to the counts to correct those seen in training.
    partial_scores = map_texts(
        documents.select(doc_id(), text_bytes()), score_chunk, _PARTIAL_SCHEMA
    )
    partial_scores = materialise(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    tail_counts = partial_scores.select("row", F.explode("tail").alias("token")).join(
        model.counts, "token"
    )
    corrections = tail_counts.groupBy("row").agg(
        F.count("*").alias("tail_known"),
        F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("tail_score"),
    )
    count_score = F.col("count_score") + F.coalesce("tail_score", F.lit(0.0))
    unigram_mass = model.train_tokens + SMOOTHING * (model.distinct_tokens + 1)
    scores = partial_scores.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"),
        (count_score - F.col("n_tokens") * math.log10(unigram_mass)).alias(
            "base_score"
        ),
        (count_score + F.col("symbol_score")).alias("score"),
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _tokenize(
    chunk: pa.RecordBatch, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's hash and suffix bucket id, plus the number of tokens per text."""
    words = split_words(chunk["text"].to_pylist(), lower=True)
    suffix_lengths = np.minimum(words.lengths, _SUFFIX_BYTES)
    suffix_ids = (
        mix64(
            words.packed(words.starts + words.lengths - suffix_lengths, suffix_lengths)
        )
        >> 32
    ) * num_buckets >> 32
    tokens, suffix_ids = (
        np.insert(values.view(np.int64), words.bounds[1:], _END_TOKEN)
        for values in (words.hashes(), suffix_ids)
    )
    return tokens, suffix_ids, words.counts + 1


def _count_tokens(texts: DataFrame, num_buckets: int) -> DataFrame:
    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        tokens, suffix_ids, _ = _tokenize(chunk, num_buckets)
        unique_idx, inverse = distinct(tokens)
        return {
            "token": tokens[unique_idx],
            "ending": suffix_ids[unique_idx],
            "count": np.bincount(inverse),
        }

    partial_counts = map_texts(
        texts, count_chunk, "token long, ending int, count long", 4 * CHUNK_BYTES
    )
    return partial_counts.groupBy("token").agg(
        F.min("ending").alias("ending"), F.sum("count").alias("count")
    )


def _select_head_tokens(counts: DataFrame, head_size: int) -> pa.Table:
    """Select up to `head_size` of the most frequent tokens, taking only whole log-frequency bands."""
    banded = counts.withColumn("band", F.floor(8 * F.log2("count")))
    bands = (
        banded.groupBy("band")
        .agg(F.count("*").alias("tokens"))
        .toArrow()
        .sort_by([("band", "descending")])
    )
    tail_bands = bands["band"].to_numpy()[
        np.cumsum(bands["tokens"].to_numpy()) > head_size
    ]
    return (
        banded.filter(F.col("band") > int(tail_bands.max(initial=-1)))
        .drop("band")
        .toArrow()
        .sort_by("token")
    )


def _build_vocabulary(head: pa.Table, suffix_masses: np.ndarray) -> Vocabulary:
    """Assign half the symbols to individual tokens and half to suffix buckets, numbered by descending mass."""
    tokens, suffix_ids, counts = (
        head[name].to_numpy() for name in ("token", "ending", "count")
    )
    top_idx = np.argsort(-counts, kind="stable")[: len(suffix_masses)]
    # Symbols left unused by a very small corpus get near-zero mass.
    masses = np.concatenate([suffix_masses, np.full(len(suffix_masses), 1e-12)])
    dedicated_idx = len(suffix_masses) + np.arange(len(top_idx))
    masses[dedicated_idx] = counts[top_idx] + SMOOTHING
    np.subtract.at(masses, suffix_ids[top_idx], masses[dedicated_idx])

    order = np.argsort(-masses, kind="stable")
    symbols = np.argsort(order)
    own_symbols = np.full(len(tokens) + 1, -1, np.int32)
    own_symbols[top_idx] = symbols[dedicated_idx]
    # Append a zero-count sentinel so searchsorted always returns a valid index.
    tokens = np.append(tokens, np.iinfo(np.int64).max)
    counts = np.append(counts, 0)
    return Vocabulary(
        tokens, counts, own_symbols, symbols[: len(suffix_masses)], masses[order]
    )


def _train_round(texts: DataFrame, vocabulary: Vocabulary, maxent: MaxEnt) -> None:
    broadcast_model = texts.sparkSession.sparkContext.broadcast((vocabulary, maxent))

    def compute_weighted_updates(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_vocabulary, initial_model = broadcast_model.value
        local_model = copy.deepcopy(initial_model)
        for chunk in text_chunks(batches):
            local_model.learn(*local_vocabulary.read(chunk)[2:])
        usage_counts = (local_model.uses - initial_model.uses).astype(np.float32)[
            :, None
        ]
        local_model.weights -= initial_model.weights
        local_model.weights *= usage_counts
        return np.hstack([local_model.weights, usage_counts])

    num_rows, num_cols = maxent.weights.shape
    sums = sum_partition_tables(
        texts, compute_weighted_updates, (num_rows, num_cols + 1)
    )
    broadcast_model.unpersist()
    maxent.weights += sums[:, :-1] / np.maximum(sums[:, -1:], 1)
    maxent.uses += sums[:, -1].astype(np.int64)
