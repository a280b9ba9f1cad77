"""Packs documents into training sequences by concatenating their token ids and splitting into fixed-size windows.

The first pass tokenises each partition and counts its tokens. A prefix sum over those counts gives every run of
documents its global offset, so the second pass can split windows locally within each partition. Only windows
that cross a run boundary are shuffled to merge their fragments.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, make_list_array
from tillbook.llm.tasks import Columns, map_partitions, materialise
from tillbook.llm.tokenizing import (
    Encoder,
    compute_shard_offsets,
    encode_token_runs,
    with_global_offsets,
)

ID_BYTES = 4
_WINDOWS_PER_RUN = 128
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_FRAGMENT_SCHEMA = (
    "sequence_id long, offset long, n_tokens long, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
)


def pack_sequences(
    documents: DataFrame, encoder: Encoder, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: a zero-based `sequence_id`, `n_tokens`, `ids` and document spans in `pieces`.

    `ids` are little-endian unsigned 32-bit integers. Only the last sequence can be short; it is padded to
    `length` unless its size is a power of two. Each piece maps `length` tokens of `doc_id`, beginning at token
    `start`, to `offset` in the sequence. `doc_tokens` is the document's total token count.

    Documents are packed in ascending `doc_id` order, so the result does not depend on input partitioning. Null ids
    sort last, rows that share an id are ordered by text hash, and duplicate rows are not removed. Null or empty
    text produces only the end token, and long texts span multiple sequences. Other columns are ignored, and
    empty input gives empty output.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    runs = materialise(
        encode_token_runs(
            documents, encoder, _WINDOWS_PER_RUN * length, np.ndarray.tobytes
        )
    )
    runs_with_offsets = with_global_offsets(runs, compute_shard_offsets(runs))

    def build_fragments(whole: bool) -> DataFrame:
        return map_partitions(
            runs_with_offsets,
            partial(_split_into_windows, length=length, whole=whole),
            _FRAGMENT_SCHEMA,
        )

    return (
        build_fragments(whole=True)
        .drop("offset")
        .unionByName(_merge_fragments(build_fragments(whole=False), length, pad_id))
    )


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pieces` into one row per document span, with its slice of `ids` and that slice's CRC-32."""

    def with_ids(piece: Column) -> Column:
        return piece.withField(
            "ids",
            F.substring(
                "ids", piece["offset"] * ID_BYTES + 1, piece["length"] * ID_BYTES
            ),
        )

    pieces = sequences.select("sequence_id", F.inline(F.transform("pieces", with_ids)))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _split_into_windows(
    batches: Iterator[pa.RecordBatch], length: int, whole: bool
) -> Iterator[Columns]:
    """Yield each run's complete windows if `whole` is true, otherwise its partial windows."""
    for batch in batches:
        for start, doc_ids, doc_tokens, payload in zip(
            *batch.select(["start", "doc_ids", "doc_tokens", "payload"])
        ):
            doc_lengths = doc_tokens.values.to_numpy()
            doc_bounds = start.as_py() + lengths_to_offsets(doc_lengths)
            run_start, run_end = doc_bounds[0], doc_bounds[-1]
            ids = np.frombuffer(
                payload.as_buffer(),
                f"<u{payload.as_buffer().size // (run_end - run_start)}",
            )

            window_bounds = np.union1d(
                np.arange(run_start + -run_start % length, run_end, length),
                [run_start, run_end],
            )
            is_selected = (np.diff(window_bounds) == length) == whole
            starts, ends = (
                window_bounds[:-1][is_selected],
                window_bounds[1:][is_selected],
            )

            splits = np.union1d(doc_bounds, window_bounds)
            window_idx = np.searchsorted(window_bounds, splits[:-1], side="right") - 1
            piece_starts = splits[:-1][is_selected[window_idx]]
            piece_lengths = np.diff(splits)[is_selected[window_idx]]
            doc_idx = np.searchsorted(doc_bounds, piece_starts, side="right") - 1
            doc_fields = [
                doc_ids.values.take(doc_idx),
                piece_starts - doc_bounds[doc_idx],
                piece_lengths,
                doc_lengths[doc_idx],
            ]
            pieces = pa.StructArray.from_arrays(
                [*doc_fields, piece_starts % length], _PIECE_FIELDS
            )
            yield {
                "sequence_id": starts // length,
                "offset": starts % length,
                "n_tokens": ends - starts,
                "ids": [
                    ids[a:b].astype("<u4").tobytes()
                    for a, b in zip(starts - run_start, ends - run_start)
                ],
                "pieces": make_list_array(pieces, np.bincount(window_idx)[is_selected]),
            }


def _merge_fragments(fragments: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Concatenate each window's fragments (at most `length` per window) and pad the final window if needed."""
    windows = fragments.groupBy("sequence_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("offset", "ids", "pieces"))).alias(
            "parts"
        ),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(length - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length)
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return windows.select(
        "sequence_id",
        "n_tokens",
        F.concat(ids, padding).alias("ids"),
        F.flatten("parts.pieces").alias("pieces"),
    )
