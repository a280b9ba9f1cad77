"""Scores documents for toxicity by running a recurrent network over overlapping windows of the full text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import evaluate_once
from tillbook.llm.documents import DOCUMENT_KEY, doc_id, text_bytes, version
from tillbook.llm.model_files import load_arrays, save_arrays
from tillbook.llm.tasks import materialise, text_chunks
from tillbook.llm.toxicity_model import ToxicityModel, fit
from tillbook.session import ship_library_to_workers

THRESHOLD = 0.5


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2000,
    bytes_per_class: int = 5_000_000,
) -> ToxicityModel:
    """Train the model on a bounded sample of labelled documents. `labels` has `doc_id` and `toxic` (0 or 1).

    For each class, distinct untruncated texts are sampled in hash order, up to `rows_per_class` and
    `bytes_per_class`, so the sample and the model do not depend on partitioning. Text is the only model input.

    Labels with a null value or no matching document are ignored, and a text with conflicting labels is treated
    as toxic. The model flags nothing unless both classes have at least one text containing words.
    """
    texts = documents.select(doc_id(), version(), text_bytes())
    valid_labels = labels.select(doc_id(), F.col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = texts.select(*DOCUMENT_KEY, F.length("text").alias("bytes")).filter(
        F.col("bytes").between(1, bytes_per_class)
    )
    labelled = sizes.join(doc_labels, "doc_id").groupBy("version", "bytes")
    labelled = materialise(
        labelled.agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
    )

    def sample_class(is_toxic: bool) -> pa.Table:
        candidates = (
            labelled.filter(F.col("toxic") == is_toxic)
            .orderBy("version")
            .limit(rows_per_class)
            .toArrow()
        )
        return candidates.filter(
            np.cumsum(candidates["bytes"].to_numpy()) <= bytes_per_class
        )

    sample_keys = documents.sparkSession.createDataFrame(
        pa.concat_tables([sample_class(False), sample_class(True)])
    )
    sample_df = (
        texts.join(F.broadcast(sample_keys), list(DOCUMENT_KEY))
        .select("toxic", "version", "text")
        .distinct()
    )
    sample = sample_df.toArrow().sort_by(
        [("toxic", "ascending"), ("version", "ascending")]
    )
    return fit(sample["text"].to_pylist(), sample["toxic"].to_numpy())


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Save the model to `folder`, which must not already exist, for scoring unlabelled corpora later."""
    inputs = {
        "features": model.features,
        "evidence": model.evidence,
        "embeddings": model.embeddings,
    }
    save_arrays(spark, folder, inputs=inputs, network=model.network)


def load_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load a saved model. It produces exactly the same scores as the original."""
    arrays = load_arrays(spark, folder)
    return ToxicityModel(**arrays["inputs"], network=arrays["network"])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `worst_word` and `n_windows` for each input row, without a shuffle.

    The score is based on the most toxic window, which starts at word index `worst_word`. Ties go to the
    earliest window.

    Texts that are null, empty or contain no words have no windows and score 0. Long texts are not truncated.
    Null ids and duplicate rows are preserved, and other columns are ignored. Empty input produces empty output.
    """
    scored = documents.select(
        doc_id(),
        evaluate_once(rating=_toxicity_score_column(documents.sparkSession, model)),
    )
    return scored.select("doc_id", "rating.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose `score_toxicity` score is below `threshold`, with all columns unchanged. Does not shuffle."""
    return documents.filter(
        _toxicity_score_column(documents.sparkSession, model)["score"] < threshold
    )


def _toxicity_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    ship_library_to_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("score double, worst_word long, n_windows long")
    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = text_chunks([pa.record_batch({"text": texts})])
        scores = (
            broadcast_model.value.score(chunk["text"].to_pylist()) for chunk in chunks
        )
        return pa.concat_arrays(
            [pa.record_batch(columns).to_struct_array() for columns in scores]
        )

    return score_texts(text_bytes())
