"""Counts greedy WordPiece tokens in linear time, without constructing the tokens.

Longest-match-first tokenization normally backtracks after every token. Here the vocabulary is a trie in which each
node stores a failure link and the number of tokens emitted by following it, so no backtracking is needed.
This is the LinMaxMatch algorithm of Song et al., "Fast WordPiece Tokenization" (2021), keeping only counts.
"""

from __future__ import annotations

import base64
import string
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import lengths_to_offsets, distinct, segment_sums
from tillbook.llm.documents import doc_id, text_bytes
from tillbook.llm.tasks import Columns, map_texts
from tillbook.llm.words import WHITESPACE, split_words

_PUNCTUATION = string.punctuation.encode()
_SEPARATORS = WHITESPACE + _PUNCTUATION
# The dead state for words that cannot be tokenized, and the trie roots for word-initial and continuation pieces.
_DEAD, _FIRST, _LATER = range(3)
# Below this many active words, a scalar loop is faster than vectorised operations.
_SMALL_BATCH_WORDS = 16


class WordPieceAutomaton:
    """A trie with failure links over a WordPiece vocabulary of word-initial and continuation pieces.

    Nodes are numbered in breadth-first order, so a node's children are contiguous. Its edges are stored as a
    256-bit bitmap, and the child for a byte is located by a popcount of the bits below that byte.
    """

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ):
        pieces = {
            bytes([root]) + piece
            for root, group in ((_FIRST, initial_pieces), (_LATER, continuation_pieces))
            for piece in group
            if piece and piece.translate(None, _SEPARATORS) == piece
        }
        prefixes = {piece[:end] for piece in pieces for end in range(2, len(piece) + 1)}
        paths = [bytes([root]) for root in (_DEAD, _FIRST, _LATER)] + sorted(
            prefixes, key=lambda p: (len(p), p)
        )
        nodes = {path: node for node, path in enumerate(paths)}

        edges = [0] * (4 * len(paths))
        links = [_DEAD] * len(paths)
        pops = [0] * len(paths)
        for node, path in enumerate(paths[3:], start=3):
            parent, last_byte = nodes[path[:-1]], path[-1:]
            edges[4 * parent + (last_byte[0] >> 6)] |= 1 << (last_byte[0] & 63)
            if path in pieces:
                links[node], pops[node] = _LATER, 1
                continue
            fallback, n_pops = links[parent], pops[parent]
            while fallback != _DEAD and paths[fallback] + last_byte not in nodes:
                fallback, n_pops = links[fallback], n_pops + pops[fallback]
            if fallback != _DEAD:
                links[node], pops[node] = nodes[paths[fallback] + last_byte], n_pops

        self.edges = np.array(edges, np.uint64)
        self.links = np.array(links)
        self.pops = np.array(pops)
        self.first_child = 3 + lengths_to_offsets(np.bitwise_count(self.edges))

    @classmethod
    def from_wordpiece_file(cls, path: str) -> WordPieceAutomaton:
        """Load a vocabulary with one piece per line, where a `##` prefix marks continuation pieces."""
        pieces = Path(path).read_bytes().splitlines()
        return cls(
            (p for p in pieces if not p.startswith(b"##")),
            (p[2:] for p in pieces if p.startswith(b"##")),
        )

    @classmethod
    def from_rank_file(cls, path: str) -> WordPieceAutomaton:
        """Load a byte-level `.tiktoken` vocabulary. Space-prefixed pieces and single bytes can start a word."""
        pieces = [
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
        ]
        return cls(
            (p.removeprefix(b" ") for p in pieces if p.startswith(b" ") or len(p) == 1),
            pieces,
        )

    def piece_counts(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the number of pieces in each word `data[start:end]`, or 0 if the word cannot be tokenized.

        Words are processed in lockstep, and each must be followed by a separator. Separators have no trie
        edge, so they emit the final pieces through failure links like any other mismatch.
        """
        byte_values = np.frombuffer(data, np.uint8)
        counts = np.zeros(len(starts), np.int64)
        word_idx, pos = np.arange(len(starts)), starts
        node, count = np.full(len(starts), _FIRST), counts.copy()
        while len(word_idx) >= _SMALL_BATCH_WORDS:
            byte = byte_values[pos]
            bitmap_idx = 4 * node + (byte >> 6)
            prefix_bits = self.edges[bitmap_idx] << (63 - (byte & 63))
            matched = prefix_bits >= 1 << 63
            count += self.pops[node] * ~matched
            node = np.where(
                matched,
                self.first_child[bitmap_idx] + np.bitwise_count(prefix_bits) - 1,
                self.links[node],
            )
            pos = pos + matched
            complete = (node == _LATER) & (pos == ends)
            counts[word_idx[complete]] = count[complete]
            active = np.flatnonzero(~complete & (node != _DEAD))
            word_idx, pos, ends, node, count = (
                word_idx[active],
                pos[active],
                ends[active],
                node[active],
                count[active],
            )
        for idx, *state in zip(
            *(values.tolist() for values in (word_idx, pos, ends, node, count))
        ):
            counts[idx] = self._finished(data, *state)
        return counts

    def _finished(self, data: bytes, pos: int, end: int, node: int, count: int) -> int:
        edges, first_child, links, pops = map(
            memoryview, (self.edges, self.first_child, self.links, self.pops)
        )
        while node != _DEAD:
            if node == _LATER and pos == end:
                return count
            bitmap_idx = 4 * node + (data[pos] >> 6)
            bit = 1 << (data[pos] & 63)
            if edges[bitmap_idx] & bit:
                node = (
                    first_child[bitmap_idx]
                    + (edges[bitmap_idx] & (bit - 1)).bit_count()
                )
                pos = pos + 1
            else:
                node, count = links[node], count + pops[node]
        return 0


def count_tokens(
    documents: DataFrame, automaton: WordPieceAutomaton, lowercase: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each input row, without a shuffle.

    Text is split on ASCII whitespace and punctuation, and each punctuation mark counts as one token. A word
    that cannot be tokenized counts as one unknown token. Set `lowercase` to lowercase ASCII letters for an
    uncased vocabulary.

    Null and empty texts have zero counts, and there is no limit on text or word length. Null ids and duplicate
    rows are preserved, and other columns are ignored. Empty input produces empty output.
    """
    broadcast_automaton = documents.sparkSession.sparkContext.broadcast(automaton)

    def count_chunk_tokens(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"].to_pylist()
        words = split_words(texts, _SEPARATORS, lowercase)
        unique_idx, inverse = distinct(words.hashes())
        starts = words.starts[unique_idx]
        counts = broadcast_automaton.value.piece_counts(
            words.data, starts, starts + words.lengths[unique_idx]
        )[inverse]
        punctuation_counts = [
            len(text) - len(text.translate(None, _PUNCTUATION)) for text in texts
        ]
        return {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_tokens": segment_sums(np.maximum(counts, 1), words.bounds)
            + punctuation_counts,
            "n_unknown": segment_sums(counts == 0, words.bounds),
        }

    texts = documents.select(doc_id(), text_bytes())
    return map_texts(
        texts,
        count_chunk_tokens,
        "doc_id long, n_words long, n_tokens long, n_unknown long",
    )
