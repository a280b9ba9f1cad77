import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_text,
    split_on_whitespace,
)
from tillbook.llm.language_model import score_documents, train_language_model
from tillbook.llm.maxent import MaxEnt


def tokens(text):
    return [*split_on_whitespace(ascii_lower(text)), None]


@pytest.mark.parametrize("head_size", [5, 1 << 20])
def test_counts_and_baseline_scores_match_brute_force_for_any_broadcast_size(
    spark, as_if_large, head_size
):
    training_rows = EDGE_CASE_ROWS[:10] + [(20, generate_text(20, 3000).title())]
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    model = train_language_model(documents(spark, training_rows), head_size=head_size)
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokens(text)]
        return (
            repr(doc_id),
            len(token_counts),
            sum(n > 0 for n in token_counts),
            sum(math.log10((n + 0.5) / smoothed_total) for n in token_counts),
        )

    rows = score_documents(documents(spark, EDGE_CASE_ROWS), model).collect()
    actual = sorted(
        (repr(row.doc_id), row.n_tokens, row.n_known, row.base_score) for row in rows
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=1e-10))
        for row in sorted(build_expected_row(*row) for row in EDGE_CASE_ROWS)
    ]
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in rows)


def test_next_symbol_probabilities_sum_to_one_after_training():
    rng = np.random.default_rng(1)
    model = MaxEnt.untrained(rng.random((4, 4)) + 0.1, rows=256)
    model.learn(
        np.concatenate([rng.integers(0, 16, 5000), np.zeros(20_000, np.int64)]),
        np.array([5000, 20_000]),
    )
    for history in ([0, 0], [3, 9]):
        continuations = np.array([[*history, symbol] for symbol in range(16)]).ravel()
        log_probs = model.log10_probabilities(continuations, np.full(16, 3))
        assert (10 ** log_probs[2::3]).sum() == pytest.approx(1, abs=1e-5)


def test_predicts_holdout_text_from_skip_gram_context(spark):
    rng = random.Random(1)

    def generate_skip_gram_text():
        return " ".join(
            f"open{n} filler{rng.randrange(30)} close{n}"
            for n in rng.choices(range(30), k=100)
        )

    model = train_language_model(
        documents(spark, [(n, generate_skip_gram_text()) for n in range(400)])
    )
    holdout_text = generate_skip_gram_text()
    shuffled_text = " ".join(rng.sample(holdout_text.split(), 300))
    holdout_row, shuffled_row = sorted(
        score_documents(
            documents(spark, [(1, holdout_text), (2, shuffled_text)]), model
        ).collect()
    )
    assert holdout_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < shuffled_row.base_score < holdout_row.score
    # Two of every three words are uniform over 30 values, so the perplexity lower bound is 30 ** (2 / 3), about 9.7.
    assert 9.6 < holdout_row.perplexity < 13


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).count() == 0
    row = score_documents(documents(spark, [(1, "all new")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert -math.inf < row.score < 0
