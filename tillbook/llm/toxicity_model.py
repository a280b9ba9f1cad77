"""Feature extraction for the toxicity network, and training from document-level labels.

Each word is encoded as its own hash plus a bag of hashed character n-grams, so an unseen inflection of a known
insult is still detected. Both have a learned embedding and an evidence score: the log ratio of their frequencies
in toxic and clean text, which lets the network find a document's few discriminative words from few labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    distinct,
    mix64,
    segment_ids,
    concat_ranges,
)
from tillbook.llm.recurrent import (
    Adam,
    ForwardPass,
    Parameters,
    init_parameters,
    sigmoid,
)
from tillbook.llm.words import NON_ALPHANUMERIC, TokenizedTexts, split_words

WINDOW, STRIDE = 48, 36

# A word's n-grams are its prefixes in this range of byte lengths, plus all later substrings of a fixed length.
_SHORTEST_PREFIX = 3
_LONGEST_PREFIX = 7
_INNER_GRAM = 5
_EMBEDDING_ROWS = 1 << 16
_EMBEDDING = 6
_HIDDEN = 12
_CHANNELS = 2 * _EMBEDDING + 3
_WINDOWS_PER_PASS = 256
_FOLDS, _PSEUDO_COUNT = 8, 3
_ROUNDS = 3
_STEPS_PER_ROUND = 100
_WINDOWS_PER_CLASS = 24
_RATE, _EMBEDDING_RATE = 0.02, 1.0
_CROPPED_SHARE, _HIDDEN_WORD_SHARE = 0.25, 0.3
# Assumed fraction of clean windows with a toxic label. Modelling this noise avoids overfitting to them.
_LABEL_NOISE = 0.08


class WindowedTexts:
    """Texts encoded as sliding windows of word IDs, with each distinct word mapped to indices into `features`."""

    def __init__(self, texts: Sequence[bytes]):
        words = split_words(texts, NON_ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        vocab_indices, self.sequence = distinct(hashes)
        self.word_counts = words.counts

        ngrams, self.gram_counts = _hash_char_ngrams(words, vocab_indices)
        self.gram_starts = lengths_to_offsets(self.gram_counts)[:-1]
        self.features, feature_ids = np.unique(
            np.concatenate([hashes[vocab_indices], ngrams]), return_inverse=True
        )
        self.word_features, self.gram_features = np.split(
            feature_ids, [len(vocab_indices)]
        )

        self.window_counts = np.minimum(
            words.counts, 1 - (-np.maximum(words.counts - WINDOW, 0) // STRIDE)
        )
        self.window_text = segment_ids(self.window_counts)
        self.window_offsets = STRIDE * concat_ranges(0, self.window_counts)
        self.window_starts = words.bounds[self.window_text] + self.window_offsets
        self._text_ends = words.bounds[self.window_text + 1]

    def windows(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return word IDs indexed by (step, window), and a mask that is false for padding."""
        positions = self.window_starts[indices] + np.arange(WINDOW)[:, None]
        return (
            self.sequence.take(positions, mode="clip"),
            positions < self._text_ends[indices],
        )

    def embedding_rows(self, words: np.ndarray) -> list[np.ndarray]:
        """Return the embedding row indices of the given words and of all their n-grams."""
        grams = self.gram_features[
            concat_ranges(self.gram_starts[words], self.gram_counts[words])
        ]
        return [
            self.features.view(np.int64)[ids] & (_EMBEDDING_ROWS - 1)
            for ids in (self.word_features[words], grams)
        ]

    def evidence(self, feature_evidence: np.ndarray) -> np.ndarray:
        """Return each distinct word's evidence score and the maximum score among its n-grams."""
        ngram_evidence = np.maximum.reduceat(
            feature_evidence[self.gram_features], self.gram_starts
        )
        return np.column_stack([feature_evidence[self.word_features], ngram_evidence])

    def worst_windows(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window of each text that has words. Ties go to the first."""
        first_windows = lengths_to_offsets(self.window_counts)[:-1][
            self.window_counts > 0
        ]
        return np.lexsort((-scores, self.window_text))[first_windows]


@dataclass
class ToxicityModel:
    """Sorted feature hashes, their `evidence`, `embeddings` indexed by (word/n-gram, channel, row), and the network."""

    features: np.ndarray
    evidence: np.ndarray
    embeddings: np.ndarray
    network: Parameters

    def score(self, texts: Sequence[bytes]) -> dict[str, np.ndarray]:
        """Return each text's `score`, `worst_word` (the word offset of its most toxic window) and `n_windows`.

        That window's odds are divided by sqrt(`n_windows`), because each window adds a chance of a false positive.
        """
        corpus = WindowedTexts(texts)
        indices = np.searchsorted(self.features, corpus.features).clip(
            max=len(self.features) - 1
        )
        evidence = corpus.evidence(
            self.evidence[indices] * (self.features[indices] == corpus.features)
        )
        logits = self.window_logits(
            corpus, evidence[None], np.zeros(len(texts), np.int64)
        )
        top_windows = corpus.worst_windows(logits)
        has_words = corpus.window_counts > 0
        scores = np.zeros(len(texts))
        top_offsets = np.zeros(len(texts), np.int64)
        scores[has_words] = sigmoid(
            logits[top_windows] - 0.5 * np.log(corpus.window_counts[has_words])
        )
        top_offsets[has_words] = corpus.window_offsets[top_windows]
        return {
            "score": scores,
            "worst_word": top_offsets,
            "n_windows": corpus.window_counts,
        }

    def window_logits(
        self, corpus: WindowedTexts, evidence: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        """Compute each window's logit, using the word evidence for its text's fold."""
        vectors = self.embedded(corpus, np.arange(len(corpus.word_features)))
        logits = np.empty(len(corpus.window_text), np.float32)
        for start in range(0, len(logits), _WINDOWS_PER_PASS):
            batch = slice(start, start + _WINDOWS_PER_PASS)
            words, mask = corpus.windows(batch)
            inputs = _build_input_channels(
                vectors.take(words, axis=0),
                evidence,
                folds[corpus.window_text[batch]],
                words,
            )
            logits[batch] = ForwardPass(self.network, inputs, mask).logits
        return logits

    def embedded(self, corpus: WindowedTexts, words: np.ndarray) -> np.ndarray:
        """Return each word's embedding concatenated with the mean of its n-gram embeddings."""
        counts, (word_rows, gram_rows) = corpus.gram_counts[
            words
        ], corpus.embedding_rows(words)
        sums = np.add.reduceat(
            self.embeddings[1].take(gram_rows, axis=1),
            lengths_to_offsets(counts)[:-1],
            axis=1,
        )
        word_embeddings = self.embeddings[0].take(word_rows, axis=1)
        return np.vstack([word_embeddings, sums / counts.astype(np.float32)]).T.copy()


def fit(texts: Sequence[bytes], is_toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Train on labelled texts. If either class has no words, return a model that flags nothing.

    A label only indicates whether any window is toxic (multiple-instance learning), so each round trains on every
    text's top window: ranked by evidence in the first round, then by the network's logits. Evidence is computed
    out of fold, so the network learns how well it generalises to unseen text.
    """
    rng = np.random.default_rng(seed)
    corpus = WindowedTexts(texts)
    folds = np.arange(len(texts)) % _FOLDS
    model = ToxicityModel(
        np.zeros(1, np.uint64),
        np.zeros(1, np.float32),
        np.zeros((2, _EMBEDDING, _EMBEDDING_ROWS), np.float32),
        init_parameters(_CHANNELS, _HIDDEN, rng),
    )
    labels = is_toxic[corpus.window_counts > 0]
    if labels.all() or not labels.any():
        model.network["output"][:], model.network["bias"][:] = 0, -10
        return model

    counts = _count_distinct_contexts(corpus, is_toxic, folds)
    log_ratios = _feature_log_ratios(corpus, counts.sum(axis=0))
    if len(informative_ids := np.flatnonzero(log_ratios)):
        model.features, model.evidence = (
            corpus.features[informative_ids],
            log_ratios[informative_ids],
        )
    evidence = np.array(
        [
            corpus.evidence(_feature_log_ratios(corpus, counts.sum(axis=0) - fold))
            for fold in counts
        ]
    )
    word_scores = evidence.max(axis=2)[
        np.repeat(folds, corpus.word_counts), corpus.sequence
    ]
    initial_scores = np.maximum.reduceat(word_scores, corpus.window_starts)

    optimiser = Adam(model.network)
    for round_id in range(_ROUNDS):
        top_windows = corpus.worst_windows(
            model.window_logits(corpus, evidence, folds) if round_id else initial_scores
        )
        for _ in range(_STEPS_PER_ROUND):
            batch = np.concatenate(
                [
                    rng.choice(top_windows[labels == label], _WINDOWS_PER_CLASS)
                    for label in (0, 1)
                ]
            )
            (words, mask), text_ids = corpus.windows(batch), corpus.window_text[batch]
            vectors = model.embedded(corpus, words.ravel()).reshape(*words.shape, -1)
            inputs = _build_input_channels(vectors, evidence, folds[text_ids], words)
            mask = _random_crop_windows(mask, inputs, rng)
            channel_mask = _channel_dropout_mask(len(batch), rng)

            forward = ForwardPass(
                model.network, inputs * channel_mask, mask, keep_gates=True
            )
            gradients, input_gradients = forward.gradients(
                _loss_gradient(forward.logits, is_toxic[text_ids])
            )
            lr_decay = 1 - optimiser.steps / (_ROUNDS * _STEPS_PER_ROUND)
            optimiser.descend(gradients, _RATE * lr_decay)
            updates = (
                -_EMBEDDING_RATE * lr_decay * (input_gradients * channel_mask)[mask].T
            )
            _update_embeddings(model, corpus, words[mask], updates)
    return model


def _loss_gradient(logits: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean cross-entropy, corrected for clean windows that have a toxic label."""
    probabilities = sigmoid(logits)
    soft_targets = (
        is_toxic * probabilities / (probabilities + _LABEL_NOISE * (1 - probabilities))
    )
    return (probabilities - soft_targets) / len(logits)


def _hash_char_ngrams(
    words: TokenizedTexts, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-gram hashes of the selected words, and the n-gram count per word."""
    starts = words.starts[indices]
    lengths = words.lengths[indices]
    prefix_counts = (
        lengths.clip(_SHORTEST_PREFIX, _LONGEST_PREFIX) - _SHORTEST_PREFIX + 1
    )
    counts = prefix_counts + np.maximum(lengths - _INNER_GRAM, 0)
    offset = concat_ranges(1 - prefix_counts, counts)
    size = np.where(
        offset > 0,
        _INNER_GRAM,
        np.repeat(np.minimum(lengths, _LONGEST_PREFIX), counts) + offset,
    )
    return (
        mix64(
            words.packed(np.repeat(starts, counts) + np.maximum(offset, 0), size) << 1
            | (offset > 0)
        ),
        counts,
    )


def _build_input_channels(
    vectors: np.ndarray, evidence: np.ndarray, folds: np.ndarray, words: np.ndarray
) -> np.ndarray:
    word_evidence = evidence.reshape(-1, 2).take(
        folds * evidence.shape[1] + words, axis=0
    )
    return np.concatenate(
        [vectors, word_evidence, np.ones((*words.shape, 1), np.float32)], axis=2
    )


def _random_crop_windows(
    mask: np.ndarray, inputs: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly crop some windows around their highest-evidence word, so the model also handles short texts."""
    centres = (inputs[:, :, 2 * _EMBEDDING :].sum(axis=2) * mask).argmax(axis=0)
    radius = np.where(
        rng.random(len(centres)) < _CROPPED_SHARE,
        rng.geometric(0.3, len(centres)),
        WINDOW,
    )
    return mask & (np.abs(np.arange(WINDOW)[:, None] - centres) < radius)


def _channel_dropout_mask(window_count: int, rng: np.random.Generator) -> np.ndarray:
    """Drop the word-level channels in random windows, so the model can score unseen words from n-grams alone."""
    mask = np.ones((window_count, _CHANNELS), np.float32)
    mask[:, [*range(_EMBEDDING), 2 * _EMBEDDING]] = (
        rng.random((window_count, 1)) >= _HIDDEN_WORD_SHARE
    )
    return mask


def _count_distinct_contexts(
    corpus: WindowedTexts, is_toxic: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Count distinct trigram contexts by (fold, label, word), so duplicated text is counted once."""
    sequence = corpus.sequence.view(np.uint64)
    _, indices = np.unique(
        combine_hashes(np.roll(sequence, 1), sequence, np.roll(sequence, -1)),
        return_index=True,
    )
    group_ids = np.repeat(2 * folds + is_toxic, corpus.word_counts)[indices]
    vocab_size = len(corpus.word_features)
    counts = np.bincount(
        group_ids * vocab_size + corpus.sequence[indices],
        minlength=2 * _FOLDS * vocab_size,
    )
    return counts.astype(np.int32).reshape(_FOLDS, 2, vocab_size)


def _feature_log_ratios(corpus: WindowedTexts, counts: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed log ratio of toxic to clean frequency, floored at 0."""
    totals = np.maximum(counts.sum(axis=1), 1)
    smoothed = []
    for word_counts in counts * (totals.min() / totals)[:, None]:
        sums = np.bincount(
            corpus.gram_features,
            np.repeat(word_counts, corpus.gram_counts),
            len(corpus.features),
        )
        sums[corpus.word_features] = word_counts
        smoothed.append(sums.astype(np.float32) + _PSEUDO_COUNT)
    return np.log(np.maximum(smoothed[1] / smoothed[0], 1))


def _update_embeddings(
    model: ToxicityModel, corpus: WindowedTexts, words: np.ndarray, updates: np.ndarray
) -> None:
    counts = corpus.gram_counts[words]
    word_rows, gram_rows = corpus.embedding_rows(words)
    for channel in range(_EMBEDDING):
        np.add.at(model.embeddings[0, channel], word_rows, updates[channel])
        gram_updates = updates[_EMBEDDING + channel] / counts.astype(np.float32)
        np.add.at(
            model.embeddings[1, channel], gram_rows, np.repeat(gram_updates, counts)
        )
