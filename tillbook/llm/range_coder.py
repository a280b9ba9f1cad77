"""Block codec for token files: a range coder driven by an adaptive mix of order-0, -1 and -2 predictions.

Token ids are mapped to symbols (their ranks in the block's alphabet) and split into contiguous lanes. Each lane
has its own coder, and all lanes share one adaptive model that starts empty, so each step encodes one symbol per
lane in a few vectorised operations. All results are exact integers, so blocks are portable across machines.

Layout, little-endian: the magic `TRC1`; the numbers of ids, lanes and alphabet bytes, and the CRC-32 of the
ids; the alphabet bitmap, one bit per id; each lane's count of 32-bit words; the encoded words; and the CRC-32 of
all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets

MAX_VOCABULARY = 1 << 19

_MAGIC = b"TRC1"
_HEADER = struct.Struct("<4sIIII")
_CHECKSUM = struct.Struct("<I")
_IDS_PER_LANE = 512
_MAX_LANES = 4096
_WEIGHT_BITS = 8
_MAX_SHARE_BITS = 20
_ORDER2_BITS = 16
# The model updates on every step during warm-up, and periodically after that.
_FIRST_STEPS, _LEARNING_PERIOD = 32, 5
# Bounds on a coder's range. Below the lower bound, the coder renormalises by shifting one 32-bit word.
_WIDEST, _NARROWEST = (1 << 63) - 1, 1 << 31


class CorruptBlock(ValueError):
    """Raised when a block's bytes or decoded ids fail checksum validation."""


class _ContextModel:
    """Adaptive context-mixing model with symbol frequencies out of `2 ** bits`.

    Symbol x has frequency `weight0 * share[x] + bonus1 * (x == guess1) + bonus2 * (x == guess2)`.

    Order 0 is each symbol's relative frequency in the block so far. Orders 1 and 2 each store one predicted symbol
    per context, with a confidence from 0 to 3. Mixing weights track each order's hit rate per pair of confidences.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self.share_bits = min(max(n_symbols.bit_length() + 5, 12), _MAX_SHARE_BITS)
        self.bits = self.share_bits + _WEIGHT_BITS
        self.counts = np.zeros(n_symbols, np.int64)
        self.outcomes = np.ones(64, np.int64)
        # Hashed order-2 contexts come first in the table, then the order-1 contexts.
        self.table = np.zeros((1 << _ORDER2_BITS) + n_symbols, np.int32)
        self.contexts = np.full((2, n_lanes), [[1 << _ORDER2_BITS], [0]])
        self.steps = 0
        self._refresh_shares()
        self._refresh_weights()
        self._predict()

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each symbol, the cumulative frequency of all smaller symbols and its own frequency."""
        cum_freq, freq = self.weight0 * self.shares.take(symbols, axis=0).T
        cum_bonus = self.bonuses * (self.guesses < symbols)
        bonus = self.bonuses * (self.guesses == symbols)
        return cum_freq + cum_bonus[0] + cum_bonus[1], freq + bonus[0] + bonus[1]

    def symbol_at(self, target: np.ndarray) -> np.ndarray:
        """Find the symbol whose interval contains `target`: subtract the prediction bonuses, then look up order 0."""
        if self.share_owners is None:
            self.share_owners = np.repeat(
                np.arange(len(self.shares), dtype=np.int32), self.shares[:, 1]
            )
        offsets = target - self.weight0 * self.share_starts.take(self.guesses)
        is_order1_first = self.guesses[0] <= self.guesses[1]
        offsets[0] -= self.bonuses[1] * ~is_order1_first
        offsets[1] -= self.bonuses[0] * is_order1_first
        cum_bonus = np.minimum(np.maximum(offsets, 0), self.bonuses)
        return self.share_owners.take(
            ((target - cum_bonus[0] - cum_bonus[1]) / self.weight0).astype(np.int64)
        )

    def advance(self, symbols: np.ndarray) -> None:
        self.steps += 1
        if self.steps <= _FIRST_STEPS or self.steps % _LEARNING_PERIOD == 0:
            self._learn(symbols)
        if self.steps.bit_count() == 1:
            self._refresh_shares()
        self.contexts[1] = (self.contexts[0] * 0x9E37 + symbols) & (
            (1 << _ORDER2_BITS) - 1
        )
        self.contexts[0] = symbols + (1 << _ORDER2_BITS)
        self._predict()

    def _learn(self, symbols: np.ndarray) -> None:
        """Increment confidence on a hit and decrement it on a miss, replacing predictions that fall below zero."""
        hits = (self.guesses == symbols).astype(np.int32)
        confidences = np.minimum(self.confidences + 2 * hits - 1, 3)
        entries = np.where(
            confidences < 0, symbols << 2, self.guesses << 2 | confidences
        )
        self.table.put(self.contexts, entries)
        self.outcomes += np.bincount(
            self.state << 2 | hits[0] << 1 | hits[1], minlength=64
        )
        np.add.at(self.counts, symbols, 1)
        self._refresh_weights()

    def _predict(self) -> None:
        entries = self.table.take(self.contexts)
        self.guesses, self.confidences = entries >> 2, entries & 3
        self.state = self.confidences[0] << 2 | self.confidences[1]
        weights = self.weights.take(self.state, axis=1)
        self.weight0, self.bonuses = (1 << _WEIGHT_BITS) - weights[0] - weights[
            1
        ], weights << self.share_bits

    def _refresh_shares(self) -> None:
        smoothed = 8 * self.counts + 1
        remaining_mass = (1 << self.share_bits) - len(self.counts)
        freqs = 1 + smoothed * remaining_mass // smoothed.sum()
        self.share_starts = lengths_to_offsets(freqs)[:-1].astype(np.int32)
        self.shares, self.share_owners = (
            np.column_stack([self.share_starts, freqs.astype(np.int32)]),
            None,
        )

    def _refresh_weights(self) -> None:
        neither, order1_only, order2_only, both = self.outcomes.reshape(16, 4).T
        scaled_hits = np.array([order1_only, order2_only + both]) * (
            (1 << _WEIGHT_BITS) - 1
        )
        self.weights = (
            scaled_hits // (neither + order1_only + order2_only + both)
        ).astype(np.int32)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress ids from 0 to `MAX_VOCABULARY - 1` into an independently decodable block."""
    if ids.max(initial=0) >= MAX_VOCABULARY or ids.min(initial=0) < 0:
        raise ValueError(f"ids must lie between 0 and {MAX_VOCABULARY - 1}")
    n_lanes = min(max(len(ids) // _IDS_PER_LANE, 1), _MAX_LANES)
    ids_by_step = np.ascontiguousarray(
        np.pad(ids, (0, -len(ids) % n_lanes)).reshape(n_lanes, -1).T
    )
    in_alphabet = np.zeros(int(ids.max(initial=0)) // 32 * 32 + 32, bool)
    in_alphabet[0] = in_alphabet[ids] = True
    ranks = np.cumsum(in_alphabet, dtype=np.int32) - 1

    model = _ContextModel(int(in_alphabet.sum()), n_lanes)
    range_size = np.full(n_lanes, _WIDEST)
    low = np.zeros(n_lanes, np.int64)
    # Row k holds the `low` each lane accumulated while word k + 1 was its last word. Carries are propagated at the end.
    partial_sums = np.zeros((len(ids_by_step) + 1) * n_lanes, np.int64)
    cursor = np.arange(n_lanes)
    for symbols in map(ranks.take, ids_by_step):
        cum_freq, freq = model.interval(symbols)
        scale = range_size >> model.bits
        low += scale * cum_freq
        range_size = scale * freq
        renorm_lanes = np.flatnonzero(range_size < _NARROWEST)
        positions = cursor[renorm_lanes]
        partial_sums[positions], low[renorm_lanes], cursor[renorm_lanes] = (
            low[renorm_lanes],
            0,
            positions + n_lanes,
        )
        range_size[renorm_lanes] <<= 32
        model.advance(symbols)
    partial_sums[cursor] = low

    word_counts = (cursor // n_lanes + 2).astype("<u4")
    header = _HEADER.pack(
        _MAGIC, len(ids), n_lanes, len(in_alphabet) // 8, zlib.crc32(ids.astype("<u4"))
    )
    body = b"".join(
        [
            header,
            np.packbits(in_alphabet),
            word_counts,
            _propagate_carries(partial_sums.reshape(-1, n_lanes), word_counts),
        ]
    )
    return body + _CHECKSUM.pack(zlib.crc32(body))


def _propagate_carries(partial_sums: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Combine each lane's overlapping partial sums into one integer of 32-bit words, most significant first."""
    words = np.zeros((word_counts.max(), len(word_counts)), "<u4")
    carry = np.zeros(len(word_counts), np.uint64)
    for row in range(len(words) - 1, 0, -1):
        carry += partial_sums[row - 1].view(np.uint64)
        words[row] = carry & 0xFFFFFFFF
        carry >>= 32
    words[0] = carry
    return words.T[np.arange(len(words)) < word_counts[:, None]]


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into unsigned 32-bit ids. Raises `CorruptBlock` if validation fails."""
    body = memoryview(block)[: -_CHECKSUM.size]
    if (
        len(body) < _HEADER.size
        or body[:4] != _MAGIC
        or block[len(body) :] != _CHECKSUM.pack(zlib.crc32(body))
    ):
        raise CorruptBlock("the block's bytes do not match their checksum")
    _, n_ids, n_lanes, alphabet_bytes, checksum = _HEADER.unpack_from(body)
    alphabet = np.flatnonzero(
        np.unpackbits(np.frombuffer(body, np.uint8, alphabet_bytes, _HEADER.size))
    ).astype("<u4")
    word_counts, words = np.split(
        np.frombuffer(body, "<u4", offset=_HEADER.size + alphabet_bytes), [n_lanes]
    )

    model = _ContextModel(len(alphabet), n_lanes)
    cursor = lengths_to_offsets(word_counts)[:-1] + 1
    range_size = np.full(n_lanes, _WIDEST)
    code = words[cursor - 1].astype(np.int64) << 32 | words[cursor]
    ids_by_step = np.empty((-(-n_ids // n_lanes), n_lanes), "<u4")
    for step_ids in ids_by_step:
        scale = range_size >> model.bits
        symbols = model.symbol_at(_fast_floor_divide(code, scale))
        cum_freq, freq = model.interval(symbols)
        code -= scale * cum_freq
        range_size = scale * freq
        renorm_lanes = np.flatnonzero(range_size < _NARROWEST)
        cursor[renorm_lanes] = positions = cursor[renorm_lanes] + 1
        code[renorm_lanes] = code[renorm_lanes] << 32 | words.take(positions)
        range_size[renorm_lanes] <<= 32
        step_ids[:] = alphabet.take(symbols)
        model.advance(symbols)

    ids = ids_by_step.T.ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlock("the decoded ids do not match their checksum")
    return ids


def _fast_floor_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    """Compute `dividend // divisor` without slow 64-bit integer division.

    The floating-point estimate is never too small, so a downward correction gives the exact result.
    """
    estimate = (dividend / divisor + 1e-6).astype(np.int64)
    return (estimate + ((dividend - estimate * divisor) >> 63)).astype(np.int32)
