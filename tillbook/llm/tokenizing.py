"""Tokenizes a corpus into a single stream of token ids in `doc_id` order, and computes offsets into that stream."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    lengths_to_offsets,
    distinct,
    concat_ranges,
    segment_sums,
)
from tillbook.llm.documents import corpus_order, doc_id, text_bytes, version
from tillbook.llm.tasks import Columns, map_partitions, text_chunks
from tillbook.llm.words import TokenizedTexts, split_words

RUN_SCHEMA = "shard int, shard_offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, payload binary"

_CACHE_BITS = 22
_CACHED_IDS = 1 << 24
_LATIN, _STOPS = range(0x250), ".,;:!?"
_PROBE = "  It's\tCafé au\nlait, 42 times!\r\n( see\v~\fabove ) "


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes text like the `tokenizers` library without special tokens, then appends `end_id` to each text.

    Tokenizers that discard whitespace encode each word independently. For these, words are looked up in a
    fixed-size cache and only cache misses go to the library, which is many times faster on natural text.
    """

    def __init__(self, path: str, end_id: int):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id

    @cached_property
    def vocabulary_size(self) -> int:
        return max(self.end_id, *self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        if self._cache:
            words = split_words(texts)
            ids, tokens_per_word = self._cache.ids_of(words)
            lengths = segment_sums(tokens_per_word, words.bounds)
        else:
            ids, lengths = self._encode_each(texts)
        return np.insert(ids, np.cumsum(lengths), self.end_id), lengths + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _id_type(self) -> np.dtype:
        return np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")

    @cached_property
    def _cache(self) -> _WordCache | None:
        """The word cache, or None if words cannot be encoded independently.

        Caching is also disabled if an added token could span words or occur inside a plain alphabetic word.
        """
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            len(token.split()) != 1 or token.strip(_STOPS).isalpha()
            for token in added_tokens
        ):
            return None
        text_ids, _ = self._encode_each([_PROBE.encode()])
        per_word_ids, _ = self._encode_each(_PROBE.encode().split())
        return (
            _WordCache(self._encode_words, self._id_type)
            if np.array_equal(text_ids, per_word_ids)
            else None
        )

    def _encode_each(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return self._flattened([encoding.ids for encoding in encodings])

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode like `_encode_each`, with a fast path for plain letters and an optional trailing punctuation mark.

        The fast path skips the expensive normalisation and pre-tokenization steps.
        """
        letter_map, punctuation_ids = self._plain_characters
        is_plain = frozenset(letter_map).issuperset
        translation_table = str.maketrans(letter_map)
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            suffix_ids = punctuation_ids.get(word[-1], [])
            stem = word[:-1] if suffix_ids else word
            if is_plain(stem):
                return [
                    token.id for token in tokenize(stem.translate(translation_table))
                ] + suffix_ids
            return self._tokenizer.encode(word, add_special_tokens=False).ids

        return self._flattened(
            [encode_word(word.decode(errors="replace")) for word in words]
        )

    @cached_property
    def _plain_characters(self) -> tuple[dict[str, str], dict[str, list[int]]]:
        """Probe the tokenizer for the normalised in-word form of Latin letters and the ids of split-off punctuation."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return (
                [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]
                if pre_tokenizer
                else []
            )

        candidates = {
            char: "".join(pre_tokenize(char))
            for char in map(chr, _LATIN)
            if char.isalpha()
        }
        letter_map = {
            c: norm
            for c, norm in candidates.items()
            if pre_tokenize(f"a{c}{c}a") == [f"a{norm}{norm}a"]
        }
        punctuation = [
            mark
            for mark in _STOPS
            if pre_tokenize(f"a{mark}") == ["a", *pre_tokenize(mark)]
        ]
        return letter_map, {
            mark: self._tokenizer.encode(mark, add_special_tokens=False).ids
            for mark in punctuation
        }

    def _flattened(self, ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return np.fromiter(chain.from_iterable(ids), self._id_type), np.fromiter(
            map(len, ids), np.int64
        )


class _WordCache:
    """A direct-mapped cache from word hash to token ids. It stores the ids in a pool and resets when that is full."""

    def __init__(
        self,
        encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
        id_type: np.dtype,
    ):
        self.encode = encode
        # Each entry holds a word's hash, followed by its pool offset and token count packed into 32 bits each.
        self.entries = np.zeros((1 << _CACHE_BITS, 2), np.int64)
        self.pool = np.empty(_CACHED_IDS, id_type)
        self.used = 0

    def ids_of(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        if self.used >= _CACHED_IDS:
            self.entries[:], self.used = 0, 0
        hashes = words.hashes().view(np.int64)
        slots = hashes & (len(self.entries) - 1)
        cached_hashes, spans = self.entries.take(slots, axis=0).T
        misses = np.flatnonzero(cached_hashes != hashes)
        unique_idx, inverse = distinct(hashes[misses])
        unique_misses = misses[unique_idx]
        new_spans = self._pooled(*self.encode(words.spelled(unique_misses)))
        self.entries[slots[unique_misses]] = np.column_stack(
            [hashes[unique_misses], new_spans]
        )
        spans[misses] = new_spans[inverse]
        lengths = spans & 0xFFFFFFFF
        return self.pool.take(concat_ranges(spans >> 32, lengths)), lengths

    def _pooled(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        start, self.used = self.used, self.used + len(ids)
        if self.used > len(self.pool):
            self.pool = np.resize(self.pool, self.used)
        self.pool[start : self.used] = ids
        return (start + lengths_to_offsets(lengths)[:-1]) << 32 | lengths


def encode_token_runs(
    documents: DataFrame,
    encoder: Encoder,
    tokens_per_run: int,
    serialise: Callable[[np.ndarray], bytes],
) -> DataFrame:
    """Encode the corpus as runs of consecutive whole documents, flushing each run once it reaches `tokens_per_run`.

    Documents are range-partitioned into shards and sorted by id. Run offsets are relative to the shard. To get
    global offsets, materialise the runs, then call `compute_shard_offsets` and `with_global_offsets`.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def encode_chunk_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        group, n_tokens = [], 0
        for chunk in text_chunks(batches, min(tokens_per_run, 1 << 19)):
            ids, lengths = broadcast_encoder.value.encode(chunk["text"].to_pylist())
            group.append((chunk["doc_id"], lengths, ids))
            n_tokens += len(ids)
            if n_tokens >= tokens_per_run:
                yield group
                group, n_tokens = [], 0
        if group:
            yield group

    def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for group in encode_chunk_groups(batches):
            doc_ids, lengths, id_chunks = zip(*group)
            ids = np.concatenate(id_chunks)
            yield {
                "shard": [TaskContext.get().partitionId()],
                "shard_offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": [pa.concat_arrays(doc_ids).to_pylist()],
                "doc_tokens": [np.concatenate(lengths)],
                "payload": [serialise(ids)],
            }
            offset += len(ids)

    texts = documents.select(doc_id(), version(), text_bytes())
    sorted_texts = texts.repartitionByRange(*corpus_order()).sortWithinPartitions(
        *corpus_order()
    )
    return map_partitions(sorted_texts, build_runs, RUN_SCHEMA)


def compute_shard_offsets(runs: DataFrame) -> DataFrame:
    """Return the global token offset of each `shard`, as an exclusive prefix sum of per-shard token counts."""
    totals = (
        runs.groupBy("shard")
        .agg(F.sum("n_tokens").alias("total"))
        .toArrow()
        .sort_by("shard")
    )
    offsets = lengths_to_offsets(totals["total"].to_numpy())[:-1]
    return runs.sparkSession.createDataFrame(
        pa.table({"shard": totals["shard"], "shard_start": offsets})
    )


def with_global_offsets(runs: DataFrame, shard_offsets: DataFrame) -> DataFrame:
    """Add a `start` column with each run's offset in the global token stream."""
    joined = runs.join(F.broadcast(shard_offsets), "shard")
    return joined.withColumn("start", F.col("shard_start") + F.col("shard_offset"))
