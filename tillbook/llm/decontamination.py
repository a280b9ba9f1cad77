"""Detects benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. Document seeds
are joined to benchmark item seeds. Each hit gives a candidate alignment between a document and an item,
which is verified by comparing the surrounding words.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import evaluate_once
from tillbook.llm.arrays import combine_hashes, make_list_array, concat_ranges
from tillbook.llm.bloom import build_bloom_filter, probe_bloom_filter
from tillbook.llm.documents import (
    DOCUMENT_KEY,
    doc_id,
    join_to_documents,
    text_bytes,
    version,
)
from tillbook.llm.tasks import Columns, map_texts, materialise
from tillbook.llm.words import NON_ALPHANUMERIC, split_words

# Tile size in words. Seeds that start in the same tile share one excerpt.
_TILE_WORDS = 64
_EXCERPT_SCHEMA = "doc_id long, version long, first_word long, words array<long>, seeds array<struct<seed: long, word: long>>"


@dataclass(frozen=True)
class SeedScheme:
    """Defines an overlap as `window` aligned words with at most `substitutions` mismatches.

    The masks must be lossless: for any mismatch positions, some mask must fit in the window with all its 1s on
    matching words. Seeding is therefore only an optimisation and never changes the results.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = ("10010111", "1110001001", "1100010000101")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.mask_offsets()
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap whose words {mismatches} are replaced"
                )

    def mask_offsets(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return one row per alignment at which a document overlaps an item in `benchmark` (`item_id`, `text`).

    The columns are `doc_id`, `version`, `item_id`, the overlap's `first_word` and `last_word` in the document,
    and `item_word`, the item position aligned with `first_word`. Words are alphanumeric runs with ASCII letters
    lowercased. Positions outside either text count as mismatches, so by default ten consecutive matching words
    are an overlap. Shorter items need a scheme with a smaller window.

    The corpus is scanned once and full texts are not shuffled: a Bloom filter of the benchmark seeds (at most
    64 MiB) keeps only the excerpts around likely hits.

    Null and empty texts on either side never match, and long texts are not truncated. Null ids are reported
    normally, duplicate rows are reported once, and extra columns are ignored. If either input is empty, so is the result.
    """
    items = benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct()
    item_excerpts = materialise(_extract_excerpts(items, scheme))
    doc_excerpts = materialise(
        _extract_excerpts(
            documents,
            scheme,
            build_bloom_filter(item_excerpts, F.explode("seeds.seed")),
        )
    )

    def explode_seeds(excerpts: DataFrame, side: str) -> DataFrame:
        return excerpts.select("excerpt", F.inline("seeds")).toDF(
            side, "seed", f"{side}_at"
        )

    def select_words(excerpts: DataFrame, side: str) -> DataFrame:
        return excerpts.select(
            "excerpt", F.struct(*DOCUMENT_KEY, "first_word", "words")
        ).toDF(side, f"{side}_text")

    hits = explode_seeds(doc_excerpts, "doc").join(
        explode_seeds(item_excerpts, "item"), "seed"
    )
    alignments = hits.select(
        "doc", "item", (F.col("item_at") - F.col("doc_at")).alias("shift")
    ).distinct()
    candidates = alignments.join(select_words(doc_excerpts, "doc"), "doc").join(
        select_words(item_excerpts, "item"), "item"
    )
    return (
        _verified(candidates, scheme)
        .groupBy(*DOCUMENT_KEY, "item_id", "shift")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
        .select(
            *DOCUMENT_KEY,
            "item_id",
            "first_word",
            "last_word",
            (F.col("first_word") + F.col("shift")).alias("item_word"),
        )
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, `first_item_id` and `longest_overlap` (in words) per input row.

    Edge cases are handled as in `find_overlaps`. Uncontaminated rows have a null `first_item_id` and zero counts.
    """
    summaries = (
        find_overlaps(documents, benchmark, scheme)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min("item_id").alias("first_item_id"),
            F.max(F.col("last_word") - F.col("first_word") + 1).alias(
                "longest_overlap"
            ),
        )
    )
    flags = join_to_documents(documents, summaries, "left").select(
        F.col("own_id").alias("doc_id"),
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "first_item_id",
        "longest_overlap",
    )
    return flags.fillna(0, ["n_items", "longest_overlap"])


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Drop the documents matched by `find_overlaps`, leaving the remaining rows and their columns unchanged."""
    contaminated = materialise(
        find_overlaps(documents, benchmark, scheme).select(*DOCUMENT_KEY).distinct()
    )
    return join_to_documents(documents, contaminated, "left_anti").select("document.*")


def _extract_excerpts(
    documents: DataFrame, scheme: SeedScheme, seed_filter: np.ndarray | None = None
) -> DataFrame:
    """Extract the tiles that contain a candidate seed, with enough context for any window covering that seed."""
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(seed_filter)

    def extract_from_chunk(chunk: pa.RecordBatch) -> Columns:
        words = split_words(chunk["text"].to_pylist(), NON_ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        positions, seeds = _spaced_seeds(
            hashes, words.bounds, scheme, broadcast_filter.value
        )
        text_idx = np.searchsorted(words.bounds, positions, side="right") - 1
        word_idx = positions - words.bounds[text_idx]
        tile_starts, first_seed, seed_counts = np.unique(
            positions - word_idx % _TILE_WORDS, return_index=True, return_counts=True
        )
        text_idx = text_idx[first_seed]
        starts = np.maximum(tile_starts - scheme.window, words.bounds[text_idx])
        lengths = (
            np.minimum(
                tile_starts + _TILE_WORDS + scheme.window, words.bounds[text_idx + 1]
            )
            - starts
        )
        seed_structs = pa.StructArray.from_arrays(
            [seeds.view(np.int64), word_idx], ["seed", "word"]
        )
        return {
            **{name: chunk[name].take(text_idx) for name in DOCUMENT_KEY},
            "first_word": starts - words.bounds[text_idx],
            "words": make_list_array(
                hashes[concat_ranges(starts, lengths)].view(np.int64), lengths
            ),
            "seeds": make_list_array(seed_structs, seed_counts),
        }

    excerpts = map_texts(
        documents.select(doc_id(), version(), text_bytes()),
        extract_from_chunk,
        _EXCERPT_SCHEMA,
        1 << 18,
    )
    return excerpts.withColumn(
        "excerpt", F.xxhash64(F.col("doc_id").isNull(), *DOCUMENT_KEY, "first_word")
    )


def _spaced_seeds(
    hashes: np.ndarray,
    bounds: np.ndarray,
    scheme: SeedScheme,
    seed_filter: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions (ascending) and hashes of seeds that pass the filter and do not cross a text boundary."""
    all_positions, all_seeds = [], []
    for mask_idx, offsets in enumerate(scheme.mask_offsets()):
        count = max(len(hashes) - offsets[-1], 0)
        seeds = combine_hashes(
            *(hashes[offset : offset + count] for offset in offsets),
            np.uint64(mask_idx),
        )
        positions = (
            np.arange(count)
            if seed_filter is None
            else probe_bloom_filter(seeds, seed_filter)
        )
        positions = positions[
            positions + offsets[-1]
            < bounds[np.searchsorted(bounds, positions, side="right")]
        ]
        all_positions.append(positions)
        all_seeds.append(seeds[positions])
    order = np.argsort(np.concatenate(all_positions), kind="stable")
    return np.concatenate(all_positions)[order], np.concatenate(all_seeds)[order]


def _verified(candidates: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Keep alignments with enough matching words in one window, and return each overlap's first and last position."""
    min_matches = scheme.window - scheme.substitutions
    doc = F.col("doc_text")
    item = F.col("item_text")
    matches = F.col("equal")
    dense_spans = F.col("dense")
    item_offset = (doc["first_word"] + F.col("shift") - item["first_word"]).cast("int")

    def position_if_match(word: Column, idx: Column) -> Column:
        return F.when(
            word == F.get(item["words"], idx + item_offset), doc["first_word"] + idx
        )

    match_positions = F.array_compact(F.transform(doc["words"], position_if_match))
    spans = F.transform(
        matches,
        lambda position, idx: F.struct(
            position.alias("first"), F.get(matches, idx + min_matches - 1).alias("last")
        ),
    )
    within_window = F.filter(
        spans, lambda span: span["last"] - span["first"] < scheme.window
    )
    key_cols = [*DOCUMENT_KEY, "item_id", "shift"]
    return (
        candidates.withColumns(
            {**{name: doc[name] for name in DOCUMENT_KEY}, "item_id": item["doc_id"]}
        )
        .select(*key_cols, evaluate_once(equal=match_positions))
        .select(*key_cols, evaluate_once(dense=within_window))
        .filter(F.size(dense_spans) > 0)
        .select(
            *key_cols,
            F.array_min(dense_spans["first"]).alias("first_word"),
            F.array_max(dense_spans["last"]).alias("last_word"),
        )
    )
