"""Writes a corpus as compressed token ids, and reads it back.

A token directory contains two Parquet tables. Each row of `blocks` holds one range-coded block with the ids and
lengths of its documents, so blocks can be written, validated and decoded in parallel. `shards` stores the
offset of each shard in the global token stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.range_coder import CorruptBlock, decode_block, encode_block
from tillbook.llm.tasks import Columns, map_partitions
from tillbook.llm.tokenizing import (
    RUN_SCHEMA,
    Encoder,
    compute_shard_offsets,
    encode_token_runs,
    with_global_offsets,
)


def write_token_files(
    documents: DataFrame, encoder: Encoder, path: str, block_tokens: int = 2_000_000
) -> None:
    """Encode all texts in ascending `doc_id` order and write them to `path`, which must not already exist.

    A block is flushed once it reaches `block_tokens` tokens. Documents are never split, so a long text produces
    a large block. `shards` is written last, and the directory cannot be read without it.

    Null and empty texts encode to just the end-of-text token. Null ids sort last, rows with the same id are
    ordered by text hash, and duplicate rows are preserved. Other columns are ignored. Empty input produces a
    directory that reads back as an empty DataFrame.
    """
    encode_token_runs(documents, encoder, block_tokens, encode_block).write.parquet(
        f"{path}/blocks", compression="none"
    )
    compute_shard_offsets(_read_blocks(documents.sparkSession, path)).coalesce(
        1
    ).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global offset), `n_tokens` and `ids` (little-endian uint32).

    Reading a corrupt block fails the job with `CorruptBlock`.
    """
    blocks = with_global_offsets(
        _read_blocks(spark, path), spark.read.parquet(f"{path}/shards")
    )
    projected = blocks.select("start", "doc_ids", "doc_tokens", "payload")
    return map_partitions(
        projected, _decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUN_SCHEMA).parquet(f"{path}/blocks")


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for start, doc_ids, doc_tokens, payload in zip(*batch):
            ids = decode_block(payload.as_py())
            offsets = lengths_to_offsets(doc_tokens.values.to_numpy())
            if len(ids) != offsets[-1]:
                raise CorruptBlock(
                    f"the block at {start} does not hold the ids of its documents"
                )
            buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
            yield {
                "doc_id": doc_ids.values,
                "start": start.as_py() + offsets[:-1],
                "n_tokens": doc_tokens.values,
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(offsets) - 1, buffers
                ),
            }
