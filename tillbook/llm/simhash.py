"""Groups near-duplicate documents by the Hamming distance of their 64-bit SimHash fingerprints.

Fingerprints that differ in at most `d` bits match in at least `8 - d` of their eight byte positions. An
inverted index from (position, byte) to fingerprints counts the matching bytes of each pair, and the Hamming
distance is computed only for candidate pairs that reach that minimum.

A global index would have just 2,048 posting lists, each growing with the corpus. The index is therefore
sharded by the values of anchor bytes, chosen so that every near-duplicate pair shares at least one shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from tillbook.llm.components import find_component_roots
from tillbook.llm.documents import (
    DOCUMENT_KEY,
    corpus_order,
    doc_id,
    join_to_documents,
    text_bytes,
    version,
)
from tillbook.llm.tasks import Columns, map_partitions, map_texts, materialise
from tillbook.llm.words import split_words
from tillbook.operators.joins import union_tables

HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_PAIRS_PER_STEP = 1 << 19


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id`, `version` and a 64-bit `fingerprint` (signed long) for each input row, without a shuffle.

    Shingles are sequences of `shingle_words` words, ASCII-lowercased and joined by single spaces. A shorter
    text is a single shingle. A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    """
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Columns:
        simhashes = _compute_simhashes(chunk["text"].to_pylist(), shingle_words)
        return {
            **{name: chunk[name] for name in DOCUMENT_KEY},
            "fingerprint": simhashes,
        }

    texts = documents.select(doc_id(), version(), text_bytes())
    return map_texts(
        texts, fingerprint_chunk, "doc_id long, version long, fingerprint long"
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_shard_size: int = 256
) -> DataFrame:
    """Return all distinct pairs `a` < `b` of `fingerprint` values within Hamming distance `max_distance`.

    Shards larger than `max_shard_size`, such as those skewed by many near-duplicates, are split repeatedly
    until they fit. Their unmasked bits are divided into `max_distance + 1` bands, and a near-duplicate pair
    must match on at least one. The size limit therefore affects how work is distributed, but not the result.
    """
    if not 0 <= max_distance < 8 or max_shard_size < 1 << max_distance:
        raise ValueError(
            "the distance must be below 8, and shards must hold at least 2 ** distance fingerprints"
        )
    anchors = _build_anchor_masks(max_distance)
    deduplicated = fingerprints.select("fingerprint").distinct()
    members = deduplicated.withColumn("anchor", F.explode(F.lit(anchors))).withColumn(
        "mask", F.col("anchor")
    )

    bounded_shards = []
    while True:
        members = members.withColumn(
            "shard", F.xxhash64("anchor", "mask", F.expr("fingerprint & mask"))
        )
        shard_sizes = materialise(members.groupBy("shard").count().filter("count > 1"))
        joined = materialise(members.join(shard_sizes, "shard"))
        oversized = F.col("count") > max_shard_size
        bounded_shards.append(joined.filter(~oversized))
        if shard_sizes.filter(oversized).isEmpty():
            break
        members = joined.filter(oversized).select(
            "fingerprint", "anchor", _expand_masks(max_distance + 1).alias("mask")
        )
        members = members.distinct()

    shards = (
        union_tables(bounded_shards)
        .groupBy("anchor", "shard")
        .agg(F.collect_set("fingerprint").alias("members"))
    )
    search = partial(_search_shards, anchors=anchors, max_distance=max_distance)
    return map_partitions(shards, search, "a long, b long").distinct()


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `version`, `fingerprint`, `component_id` and `is_first` for each input row.

    A group is a connected component of near-duplicate pairs. `component_id` is its smallest `doc_id`, and
    `is_first` marks that document, with ties broken by text hash. Exact duplicates share a fingerprint, so
    they are searched only once.

    Null, empty and blank texts have fingerprint 0 and are grouped as usual. Long texts are not truncated.
    Null ids sort last, duplicate rows get identical results, and other columns are ignored. Empty input
    produces empty output.
    """
    fingerprints = materialise(compute_fingerprints(documents, shingle_words))
    first_docs = materialise(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*corpus_order())).alias("first")
        )
    )
    roots = find_component_roots(
        find_near_duplicate_pairs(first_docs, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = first_docs.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    canonical_docs = materialise(
        components.groupBy("root").agg(F.min("first").alias("leader"))
    )
    canonical_lookup = materialise(
        components.join(canonical_docs, "root").select("fingerprint", "leader")
    )
    return fingerprints.join(canonical_lookup, "fingerprint").select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader") == F.struct(*corpus_order())).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the first document of each group from `near_duplicate_groups`, with all columns unchanged.

    If several rows share that document's id and text, keep the one whose JSON representation sorts first.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    duplicate_keys = materialise(
        groups.groupBy(*DOCUMENT_KEY, "is_first")
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    result = join_to_documents(documents, duplicate_keys, "left_anti").select(
        "document"
    )
    tied_keys = duplicate_keys.filter("is_first")
    if not tied_keys.isEmpty():
        ties = join_to_documents(documents, tied_keys, "inner").groupBy(*DOCUMENT_KEY)
        result = result.union(
            ties.agg(
                F.min_by("document", F.to_json("document")).alias("document")
            ).select("document")
        )
    return result.select("document.*")


def _compute_simhashes(texts: list[bytes], shingle_words: int) -> np.ndarray:
    words = split_words([b" ".join(text.split()) for text in texts], lower=True)
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    text_idx = segment_ids(n_shingles)
    first = concat_ranges(words.bounds[:-1], n_shingles)
    last = first + widths[text_idx] - 1
    spans = map(
        slice,
        words.starts[first].tolist(),
        (words.starts[last] + words.lengths[last]).tolist(),
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(words.data.__getitem__, spans),
            repeat(HASH_SEED),
        ),
        "<u8",
    )

    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _build_anchor_masks(max_distance: int) -> np.ndarray:
    """Build byte masks such that changing any `max_distance` bytes leaves one mask and one additional byte intact."""
    groups = np.array_split(np.arange(8), min(max_distance + 2, 8))
    group_subsets = combinations(groups, len(groups) - max_distance)
    anchor_positions = [
        np.concatenate(subset)[: 7 - max_distance] for subset in group_subsets
    ]
    masks = np.array(
        [np.isin(np.arange(8), positions) * 255 for positions in anchor_positions],
        np.uint8,
    )
    return np.unique(masks.view("<i8"))


def _expand_masks(n_bands: int) -> Column:
    """Explode `mask` into `n_bands` masks, each extended with one interleaved band of the unmasked bits."""
    unmasked_bits = "filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> bit & mask = 0)"
    band = f"filter({unmasked_bits}, (bit, rank) -> rank % {n_bands} = part)"
    return F.explode(
        F.expr(
            f"transform(sequence(0, {n_bands - 1}), part -> reduce({band}, mask, (x, y) -> x | y))"
        )
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], anchors: np.ndarray, max_distance: int
) -> Iterator[Columns]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        _, split_points = np.unique(
            lengths_to_offsets(sizes * sizes)[:-1] // _PAIRS_PER_STEP, return_index=True
        )
        for shard_idx in np.split(np.arange(len(sizes)), split_points)[1:]:
            fingerprints = batch["members"].take(shard_idx).flatten().to_numpy()
            anchor = np.repeat(batch["anchor"].to_numpy()[shard_idx], sizes[shard_idx])
            left, right = _find_candidate_pairs(
                fingerprints, anchor, segment_ids(sizes[shard_idx]), 8 - max_distance
            )
            diff_bits = fingerprints[left] ^ fingerprints[right]
            # To avoid duplicates, emit a pair that matches on several anchors only for the first one.
            first_anchor = anchors[np.argmax(diff_bits[:, None] & anchors == 0, axis=1)]
            is_match = (np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance) & (
                first_anchor == anchor[left]
            )
            a = fingerprints[left[is_match]]
            b = fingerprints[right[is_match]]
            yield {"a": np.minimum(a, b), "b": np.maximum(a, b)}


def _find_candidate_pairs(
    fingerprints: np.ndarray,
    anchor_masks: np.ndarray,
    shard_ids: np.ndarray,
    min_matches: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return same-shard index pairs with at least `min_matches` equal bytes, counting the unindexed anchor bytes."""
    is_indexed = anchor_masks.view(np.uint8).reshape(-1, 8) == 0
    row_idx, position = np.nonzero(is_indexed)
    keys = (
        shard_ids[row_idx] << 11
        | position << 8
        | fingerprints.view(np.uint8).reshape(-1, 8)[is_indexed]
    )
    order = np.argsort(keys, kind="stable")
    keys, row_idx = keys[order], row_idx[order]

    posting_starts = np.searchsorted(keys, keys)
    n_preceding = np.arange(len(keys)) - posting_starts
    pair_ids = (
        np.repeat(row_idx, n_preceding) * len(fingerprints)
        + row_idx[concat_ranges(posting_starts, n_preceding)]
    )
    pairs, match_counts = np.unique(pair_ids, return_counts=True)
    left, right = np.divmod(pairs, len(fingerprints))
    is_candidate = match_counts + 8 - is_indexed.sum(axis=1)[left] >= min_matches
    return left[is_candidate], right[is_candidate]
