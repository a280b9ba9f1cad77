"""Removes lines that are exact or near duplicates of an earlier line in the corpus.

Each line is treated as a token set and matched with an exact set-similarity join using prefix filtering: with
tokens in one global order, rarest first, two similar sets must share a token in their prefixes. Candidate pairs
are pruned by the length and positional filters of Xiao et al. (2008) and the bitmap filter of Sandes et al.
(2017), none of which produces false negatives. The remaining pairs are verified against the line texts.

One earlier match is enough to mark a duplicate, so the join runs in two passes. The first verifies only the best
candidate among a line's neighbours in each posting list, which resolves a near-duplicate cluster in linear time.
The second compares unresolved lines with all their candidates, tiling long posting lists across tasks to avoid skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from fractions import Fraction
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import evaluate_once
from tillbook.llm.arrays import (
    distinct,
    is_run_start,
    make_list_array,
    mix64,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from tillbook.llm.bloom import build_bloom_filter, probe_bloom_filter
from tillbook.llm.documents import (
    DOCUMENT_KEY,
    corpus_order,
    doc_id,
    join_to_documents,
    text_bytes,
    version,
)
from tillbook.llm.table_sums import sum_partition_tables
from tillbook.llm.tasks import (
    Columns,
    map_partitions,
    map_texts,
    materialise,
    text_chunks,
)
from tillbook.llm.words import ALPHANUMERIC_WORD, NON_ALPHANUMERIC, split_words

_SET_SCHEMA = (
    "doc_id long, version long, line int, digest long, size int, low_bits long, high_bits long, "
    "unshared int, prefix array<int>"
)
_SET_COLUMNS = ("digest", "size", "low_bits", "high_bits", "unshared", "prefix")
_POSTING_SCHEMA = (
    "token int, size int, line_id long, position int, low_bits long, high_bits long"
)
_BATCHES_PER_SCAN = 16


def remove_repeated_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    counter_bits: int = 22,
    neighbours: int = 64,
    tile_rows: int = 8192,
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence.

    Returns one row per input row: `document` (the row as a struct with deduplicated `text`), `n_lines` and
    `n_removed`.

    Lines are split on line feeds. Tokens are runs of letters and digits, with A to Z lowercased. A line is removed
    if its Jaccard similarity with any earlier line, retained or not, is at least `threshold`. Lines are ordered by
    `doc_id`, then by position in the text. Lines without tokens are always retained.

    Token frequencies are estimated with `2 ** counter_bits` hashed counters over the whole corpus, the first pass
    scans `neighbours` postings on either side, and second-pass tiles are about `tile_rows` by `tile_rows` lines.
    These three settings affect only performance.

    Null text stays null and has zero lines, empty text stays empty, and long texts and lines are not truncated.
    Null ids sort last, and rows that share an id are ordered by text hash. Rows with the same id and text count as
    one document and get identical results. Other columns pass through, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if tile_rows < 1:
        raise ValueError("a tile must hold at least one line")
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    token_sets = materialise(_distinct_token_sets(documents, similarity, counter_bits))
    unmatched = token_sets.join(
        _find_near_duplicate_lines(
            documents, token_sets, similarity, neighbours, tile_rows
        ),
        "line_id",
        "left_anti",
    )
    retained_lines = materialise(
        unmatched.groupBy(*DOCUMENT_KEY).agg(F.collect_list("line").alias("kept"))
    )

    def filter_lines(lines: Column) -> Column:
        unique_idx = F.coalesce("kept", F.array())
        other_idx = F.array_except(F.transform(lines, lambda _, i: i), unique_idx)
        indices = F.sort_array(
            F.concat(
                unique_idx,
                F.filter(other_idx, lambda i: ~lines[i].rlike(ALPHANUMERIC_WORD)),
            )
        )
        return F.struct(
            F.size(lines).alias("before"),
            F.transform(indices, lambda i: lines[i]).alias("after"),
        )

    filtered = join_to_documents(documents, retained_lines, "left").select(
        "document", evaluate_once(lines=_apply_to_lines(filter_lines))
    )
    n_lines = F.col("lines.before")
    output_lines = F.col("lines.after")
    has_text = F.col("document.text").isNotNull()
    return filtered.select(
        F.col("document")
        .withField("text", F.array_join(output_lines, "\n"))
        .alias("document"),
        F.when(has_text, n_lines).otherwise(0).cast("long").alias("n_lines"),
        F.when(has_text, n_lines - F.size(output_lines))
        .otherwise(0)
        .cast("long")
        .alias("n_removed"),
    )


def _apply_to_lines(func: Callable[[Column], Column]) -> Column:
    """Apply `func` to the document's array of lines, splitting the text once however often the array is used."""
    return F.transform(
        F.array(F.split(F.col("document.text").cast("string"), "\n")), func
    )[0]


def _distinct_token_sets(
    documents: DataFrame, similarity: Fraction, counter_bits: int
) -> DataFrame:
    """Return each distinct token set with its first occurrence and a `line_id` that increases in corpus order."""
    texts = documents.select(doc_id(), version(), text_bytes())
    sketch_bc = documents.sparkSession.sparkContext.broadcast(
        _build_frequency_sketch(texts.select("text"), 1 << counter_bits)
    )
    lines = map_texts(
        texts,
        lambda chunk: _build_token_sets(chunk, sketch_bc.value, similarity),
        _SET_SCHEMA,
    )
    first_occurrences = lines.groupBy(*_SET_COLUMNS).agg(
        F.min(F.struct(*corpus_order(), "line")).alias("first")
    )
    flattened = first_occurrences.select(
        "first.doc_id", "first.version", "first.line", *_SET_COLUMNS
    ).drop("digest")
    ordered = flattened.orderBy(F.asc_nulls_last("doc_id"), "version", "line")
    return ordered.withColumn("line_id", F.monotonically_increasing_id())


def _build_frequency_sketch(texts: DataFrame, n_counters: int) -> np.ndarray:
    """Return a one-byte, log-scaled token count per hash bucket. A value of 0 means at most one occurrence."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(n_counters, np.int64)
        for chunk in text_chunks(batches):
            hashes = split_words(
                chunk["text"].to_pylist(), NON_ALPHANUMERIC, lower=True
            ).hashes()
            np.add.at(counts, hashes.view(np.int64) & (n_counters - 1), 1)
        return counts[:, None]

    totals = sum_partition_tables(texts, count_tokens, (n_counters, 1)).ravel()
    return np.minimum(5 * np.log2(np.maximum(totals, 1)), 255).astype(np.uint8)


def _split_lines(chunk: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return all lines in a chunk, with each line's text index and its line number within that text."""
    texts = [text.split(b"\n") for text in chunk["text"].to_pylist()]
    counts = np.fromiter(map(len, texts), np.int64)
    return (
        list(chain.from_iterable(texts)),
        segment_ids(counts),
        concat_ranges(0, counts),
    )


def _build_token_sets(
    chunk: pa.RecordBatch, sketch: np.ndarray, similarity: Fraction
) -> Columns:
    """Build a digest, a 128-bit parity bitmap and a prefix (excluding singleton tokens) for each line with tokens."""
    lines, text_idx, line_numbers = _split_lines(chunk)
    words = split_words(lines, NON_ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    unique_idx, inverse = distinct(hashes)

    # A token's sort key is its frequency byte followed by 56 hash bits, so ascending keys give the global order.
    hashes = hashes[unique_idx]
    sort_keys = sketch[hashes & (len(sketch) - 1)].astype(np.uint64) << 56 | hashes & (
        (1 << 56) - 1
    )
    sort_keys, rank = np.unique(sort_keys, return_inverse=True)
    entries = np.sort(words.text_numbers() << 32 | rank[inverse])
    entries = entries[is_run_start(entries)]
    tokens = sort_keys[entries & 0xFFFFFFFF]
    starts = np.flatnonzero(is_run_start(entries >> 32))
    line_idx = entries[starts] >> 32
    bounds = np.append(starts, len(entries))

    size = np.diff(bounds)
    n_singletons = segment_sums(tokens >> 56 == 0, bounds)
    prefix_len = np.maximum(size - _min_overlap(size, similarity) + 1 - n_singletons, 0)
    bit = np.uint64(1) << (tokens >> 48 & 63)
    is_high = tokens >> 54 & 1
    return {
        **{name: chunk[name].take(text_idx[line_idx]) for name in DOCUMENT_KEY},
        "line": line_numbers[line_idx],
        "digest": segment_sums(mix64(tokens), bounds).view(np.int64),
        "size": size,
        "low_bits": np.bitwise_xor.reduceat(bit * (1 - is_high), starts).view(np.int64),
        "high_bits": np.bitwise_xor.reduceat(bit * is_high, starts).view(np.int64),
        "unshared": n_singletons,
        "prefix": make_list_array(
            tokens[concat_ranges(starts + n_singletons, prefix_len)].astype(np.int32),
            prefix_len,
        ),
    }


def _min_overlap(size: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Return the minimum number of shared tokens a set of this size needs to reach the similarity threshold."""
    return -(-size * similarity.numerator // similarity.denominator)


def _passes_filters(
    left: Mapping, right: Mapping, hamming_distance, similarity: Fraction
):
    """Check whether two postings of the same token could match. Accepts NumPy arrays or Spark columns.

    Each term tests an upper bound on the overlap. The positional filter, which implies the length filter, counts
    the tokens from the shared token onward. The bitmap filter discounts one token per differing bitmap bit.
    """
    total_size = left["size"] + right["size"]
    scale = similarity.numerator + similarity.denominator
    required = total_size * similarity.numerator
    return (
        ((left["size"] - left["position"]) * scale >= required)
        & ((right["size"] - right["position"]) * scale >= required)
        & ((total_size - hamming_distance) * scale >= required * 2)
    )


def _find_near_duplicate_lines(
    documents: DataFrame,
    token_sets: DataFrame,
    similarity: Fraction,
    neighbours: int,
    tile_rows: int,
) -> DataFrame:
    """Return the `line_id` of every token set that is a near duplicate of an earlier one."""
    prefix_tokens = token_sets.select(
        "*", F.posexplode("prefix").alias("rank", "token")
    )
    position = (F.col("unshared") + F.col("rank")).alias("position")
    postings = prefix_tokens.select(
        "token", "size", "line_id", position, "low_bits", "high_bits"
    )

    # Unlike hash partitioning, range partitioning spreads a frequent token's posting list across tasks. Packing
    # token and size into one key lets Spark use radix sort instead of comparing rows.
    keyed = postings.withColumn(
        "key", F.shiftleft(F.col("token").cast("long"), 32) + F.col("size")
    )
    sorted_postings = (
        keyed.drop("token", "size")
        .repartitionByRange("key", "line_id")
        .sortWithinPartitions("key")
    )
    scan = partial(_scan_neighbours, similarity=similarity, neighbours=neighbours)
    scanned = materialise(
        map_partitions(
            sorted_postings,
            scan,
            f"{_POSTING_SCHEMA}, earlier_id long, has_more boolean",
        )
    )
    duplicates = _verified(
        scanned.filter(F.col("earlier_id").isNotNull()),
        documents,
        token_sets,
        similarity,
    )

    overflow = scanned.filter("has_more").select(*postings.columns)
    unresolved = materialise(overflow.join(duplicates, "line_id", "left_anti"))
    later, earlier = F.col("later"), F.col("earlier")
    hamming_distance = sum(
        F.bit_count(later[half].bitwiseXOR(earlier[half]))
        for half in ("low_bits", "high_bits")
    )
    candidates = (
        _tiled_join(unresolved, postings, overflow, tile_rows)
        .filter(
            (earlier["line_id"] < later["line_id"])
            & _passes_filters(later, earlier, hamming_distance, similarity)
        )
        .select(
            later["line_id"].alias("line_id"), earlier["line_id"].alias("earlier_id")
        )
    )
    return duplicates.union(_verified(candidates, documents, token_sets, similarity))


def _tiled_join(
    unresolved: DataFrame, postings: DataFrame, overflow: DataFrame, tile_rows: int
) -> DataFrame:
    """Join unresolved postings (`later`) to their tokens' posting lists (`earlier`), salting to avoid hot keys.

    For each token, both sides are hashed into buckets of about `tile_rows` rows, and each pair of buckets gets its
    own join key. `overflow` holds the postings that the first pass flagged `has_more`. It covers nearly all of a
    long posting list, so it approximates the list's length without another scan.
    """

    def count_buckets(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("token").agg(
            F.ceil(F.count("*") / tile_rows).cast("int").alias(f"{side}_parts")
        )

    hot_tokens = count_buckets(overflow, "earlier").filter("earlier_parts > 1")
    bucket_counts = materialise(
        count_buckets(unresolved, "later")
        .join(hot_tokens, "token", "left")
        .fillna(1, ["earlier_parts"])
    )

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        posting = F.struct(
            F.col("size").cast("long").alias("size"),
            "line_id",
            "position",
            "low_bits",
            "high_bits",
        )
        return df.join(bucket_counts, "token").select(
            "token",
            F.pmod(F.hash("line_id"), F.col(f"{side}_parts")).alias(f"{side}_part"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)).alias(
                f"{other_side}_part"
            ),
            posting.alias(side),
        )

    join_keys = ["token", "later_part", "earlier_part"]
    return materialise(add_salt(unresolved, "later", "earlier")).join(
        add_salt(postings, "earlier", "later"), join_keys
    )


def _scan_neighbours(
    batches: Iterator[pa.RecordBatch], similarity: Fraction, neighbours: int
) -> Iterator[Columns]:
    """Scan sorted postings and yield those that may match an earlier line.

    `earlier_id` is the best candidate found, if any, and `has_more` indicates that other candidates may exist.
    """
    for group in batched(batches, _BATCHES_PER_SCAN):
        table = pa.Table.from_batches(group)
        keys = table["key"].to_numpy()
        row_idx = np.arange(len(table))
        line_rank = np.empty_like(row_idx)
        line_rank[np.argsort(table["line_id"].to_numpy())] = row_idx
        order = np.argsort(np.cumsum(is_run_start(keys)) << 32 | line_rank)
        postings = {name: table[name].to_numpy()[order] for name in table.column_names}
        token = keys >> 32
        size = keys & 0xFFFFFFFF
        line_id = postings["line_id"]
        postings |= {"token": token, "size": size}

        # The length filter selects a range of each posting list. The first and last lists may continue in another task.
        base_key = token << 32
        max_size = np.minimum(
            size * similarity.denominator // similarity.numerator, 0xFFFFFFFF
        )
        n_preceding = row_idx - np.searchsorted(
            keys, base_key + _min_overlap(size, similarity)
        )
        n_following = (
            np.searchsorted(keys, base_key + max_size, side="right") - 1 - row_idx
        )
        is_truncated = (
            (np.maximum(n_preceding, n_following) > neighbours)
            | (token == token[0])
            | (token == token[-1])
        )

        n_candidates = np.zeros(len(row_idx), np.int64)
        best_score = np.full(len(row_idx), np.iinfo(np.int64).max)
        filter_columns = np.column_stack(
            [postings[name] for name in ("size", "position", "low_bits", "high_bits")]
        )
        active = row_idx
        for lag in range(1, min(neighbours, n_preceding.max()) + 1):
            active = active[n_preceding[active] >= lag]
            left, right = (
                filter_columns.take(active, axis=0).T,
                filter_columns.take(active - lag, axis=0).T,
            )
            hamming_distance = sum(
                np.bitwise_count((left[half] ^ right[half]).view(np.uint64))
                for half in (2, 3)
            )
            sides = ({"size": side[0], "position": side[1]} for side in (left, right))
            passed = np.flatnonzero(
                _passes_filters(*sides, hamming_distance, similarity)
            )
            for later, earlier in (
                (active[passed], active[passed] - lag),
                (active[passed] - lag, active[passed]),
            ):
                in_order = line_id[earlier] < line_id[later]
                later = later[in_order]
                score = (
                    hamming_distance[passed][in_order].astype(np.int64) << 32
                    | earlier[in_order]
                )
                n_candidates[later] += 1
                best_score[later] = np.minimum(best_score[later], score)

        output_idx = np.flatnonzero(is_truncated | (n_candidates > 0))
        no_candidate = n_candidates[output_idx] == 0
        yield {
            **{name: values[output_idx] for name, values in postings.items()},
            "earlier_id": pa.array(
                line_id[np.where(no_candidate, 0, best_score[output_idx] & 0xFFFFFFFF)],
                mask=no_candidate,
            ),
            "has_more": (is_truncated | (n_candidates > 1))[output_idx],
        }


def _verified(
    candidates: DataFrame,
    documents: DataFrame,
    token_sets: DataFrame,
    similarity: Fraction,
) -> DataFrame:
    """Verify candidate pairs against their texts and return each `line_id` that is similar to its `earlier_id`."""
    pairs = materialise(candidates.select("line_id", "earlier_id").distinct())
    if pairs.isEmpty():
        return pairs.select("line_id")
    line_ids = pairs.select(
        F.explode(F.array("line_id", "earlier_id")).alias("line_id")
    )
    lines = _fetch_line_texts(
        documents, token_sets.join(line_ids.distinct(), "line_id", "left_semi")
    )
    text_pairs = pairs.join(lines, "line_id").join(
        lines.toDF("earlier_id", "earlier_text"), "earlier_id"
    )

    def filter_by_jaccard(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"].to_pylist() + chunk["earlier_text"].to_pylist()
        words = split_words(texts, NON_ALPHANUMERIC, lower=True)
        side, pair_idx = np.divmod(words.text_numbers(), len(chunk))
        entries = np.sort(pair_idx << 33 | distinct(words.hashes())[1] << 1 | side)
        total_size = np.bincount(
            entries[is_run_start(entries)] >> 33, minlength=len(chunk)
        )
        union_size = np.bincount(
            entries[is_run_start(entries >> 1)] >> 33, minlength=len(chunk)
        )
        return {
            "line_id": chunk["line_id"].filter(
                total_size - union_size >= _min_overlap(union_size, similarity)
            )
        }

    return materialise(
        map_texts(text_pairs, filter_by_jaccard, "line_id long").distinct()
    )


def _fetch_line_texts(documents: DataFrame, token_sets: DataFrame) -> DataFrame:
    """Look up the `text` of each `line_id`. A Bloom filter drops nearly all other lines before the shuffle."""
    line_keys = materialise(token_sets.select("version", "line", "line_id"))
    bloom_key = F.col("version").bitwiseXOR(F.col("line").cast("long"))
    bloom_bc = documents.sparkSession.sparkContext.broadcast(
        build_bloom_filter(line_keys, bloom_key)
    )

    def prefilter_lines(chunk: pa.RecordBatch) -> Columns:
        lines, text_idx, line_numbers = _split_lines(chunk)
        versions = chunk["version"].to_numpy()[text_idx]
        hits = probe_bloom_filter(
            (versions ^ line_numbers).view(np.uint64), bloom_bc.value
        )
        return {
            "version": versions[hits],
            "line": line_numbers[hits],
            "text": [lines[i] for i in hits],
        }

    candidates = map_texts(
        documents.select(version(), text_bytes()),
        prefilter_lines,
        "version long, line int, text binary",
    )
    return materialise(
        candidates.distinct()
        .join(line_keys, ["version", "line"])
        .select("line_id", "text")
    )
