"""Tests that models produce the same scores after a save/load round trip."""

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import documents, generate_text
from tests.llm.test_toxicity import (
    LABEL_SCHEMA,
    TRAINING_ROWS,
    TRAINING_LABELS,
    generate_toxic_text,
)
from tests.support import make_df, collect_sorted
from tillbook.llm import language_model, toxicity

UNSEEN_ROWS = [(1, None), (2, generate_text(5000, 120)), (3, generate_toxic_text(5001))]


def test_toxicity_model_round_trips_and_rejects_overwrite(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    unseen_df = documents(spark, UNSEEN_ROWS)
    model = toxicity.train_toxicity_model(
        documents(spark, TRAINING_ROWS[:60]),
        make_df(spark, TRAINING_LABELS, LABEL_SCHEMA),
    )
    toxicity.save_toxicity_model(spark, model, model_dir)
    loaded = toxicity.load_toxicity_model(spark, model_dir)
    assert collect_sorted(toxicity.score_toxicity(unseen_df, loaded)) == collect_sorted(
        toxicity.score_toxicity(unseen_df, model)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        toxicity.save_toxicity_model(spark, model, model_dir)


def test_language_model_round_trips_when_vocabulary_exceeds_head_size(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    unseen_df = documents(spark, UNSEEN_ROWS)
    model = language_model.train_language_model(
        documents(spark, TRAINING_ROWS), classes=4, weight_bits=8, head_size=32
    )
    language_model.save_language_model(spark, model, model_dir)
    loaded = language_model.load_language_model(spark, model_dir)
    expected, actual = (
        collect_sorted(language_model.score_documents(unseen_df, lm))
        for lm in (model, loaded)
    )
    assert actual == [pytest.approx(row, rel=1e-12) for row in expected]
