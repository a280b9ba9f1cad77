import random

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df, collect_sorted
from tillbook.llm import toxicity
from tillbook.llm.recurrent import ForwardPass, init_parameters
from tillbook.llm.toxicity_model import STRIDE, WINDOW, WindowedTexts

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed, suffixes=("ak", "ed", "ish", "o")):
    """Generate text with three synthetic toxic words inserted at random positions."""
    rng = random.Random(seed)
    words = generate_text(seed, 40 + seed % 100).split()
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["grumb", "snarf"]) + rng.choice(suffixes),
        )
    return " ".join(words)


TRAINING_ROWS = [
    (n, generate_text(n, 40 + n % 100) if n % 4 else generate_toxic_text(n))
    for n in range(300)
]
TRAINING_LABELS = [(n, int(n % 4 == 0)) for n in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (1, None), (4, 0), (8, 1), (9999, 1)]
    return toxicity.train_toxicity_model(
        documents(spark, TRAINING_ROWS * 2),
        make_df(spark, TRAINING_LABELS + edge_case_labels, LABEL_SCHEMA),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    parameters = {
        name: values.astype(np.float64)
        for name, values in init_parameters(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    weights = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    gradients, input_gradients = ForwardPass(
        parameters, inputs, mask, keep_gates=True
    ).gradients(weights)
    baseline = ForwardPass(parameters, inputs, mask).logits @ weights
    for values, gradient in [
        (inputs, input_gradients),
        *((parameters[name], gradients[name]) for name in parameters),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            numerical_gradient = (
                ForwardPass(parameters, inputs, mask).logits @ weights - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-5)


def test_windows_overlap_and_cover_every_word():
    sizes = [0, 1, WINDOW, WINDOW + 1, WINDOW + STRIDE, WINDOW + STRIDE + 1]
    windowed_texts = WindowedTexts(
        [" ".join(f"w{size}x{n}" for n in range(size)).encode() for size in sizes]
    )
    words, mask = windowed_texts.windows(slice(None))
    assert windowed_texts.window_counts.tolist() == [0, 1, 1, 2, 2, 3]
    assert len(set(words[mask])) == sum(sizes) < mask.sum()


def test_classifies_holdout_texts_with_unseen_inflections(spark, model):
    rows = [
        (n, generate_text(n, 100) if n % 2 else generate_toxic_text(n, ["ing", "ers"]))
        for n in range(1000, 1100)
    ]
    scores = toxicity.score_toxicity(documents(spark, rows), model).collect()
    assert sum((row.score >= 0.5) == (row.doc_id % 2 == 0) for row in scores) >= 98


def test_detects_toxicity_at_end_of_long_text(spark, model):
    row = toxicity.score_toxicity(
        documents(spark, [(1, f"{generate_text(1, 50_000)} {generate_toxic_text(4)}")]),
        model,
    ).first()
    assert row.score >= 0.5 and row.worst_word > 50_000 - WINDOW


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    scores = toxicity.score_toxicity(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert [row[1:] for row in scores if row.doc_id in (1, 2, 3)] == [(0.0, 0, 0)] * 3
    filtered_df = toxicity.drop_toxic(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (4, generate_toxic_text(4)),
                (None, generate_toxic_text(8)),
            ],
        ),
        model,
    )
    assert collect_sorted(filtered_df) == collect_sorted(
        documents(spark, EDGE_CASE_ROWS)
    )
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: (texts, toxic.tolist()))
    labels_df = make_df(spark, TRAINING_LABELS, LABEL_SCHEMA)
    single_partition, multi_partition = (
        toxicity.train_toxicity_model(documents(spark, TRAINING_ROWS, n), labels_df, 10)
        for n in (1, 5)
    )
    assert (
        single_partition == multi_partition
        and single_partition[1] == [False] * 10 + [True] * 10
    )
    texts, _ = toxicity.train_toxicity_model(
        documents(spark, TRAINING_ROWS), labels_df, bytes_per_class=3000
    )
    assert 3000 < sum(map(len, texts)) <= 6000


@pytest.mark.parametrize("verdicts", [[], [(0, 1)], [(1, 0)]])
def test_flags_nothing_when_a_label_class_is_missing(spark, verdicts):
    docs_df = documents(spark, TRAINING_ROWS[:8])
    assert (
        toxicity.drop_toxic(
            docs_df,
            toxicity.train_toxicity_model(
                docs_df, make_df(spark, verdicts, LABEL_SCHEMA)
            ),
        ).count()
        == 8
    )
