"""Jobs that run each operator with production settings on a data folder's full `documents` table.

The jobs return compact reports. Call the operators directly for the texts, spans and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs.common import resolve_output_folder
from tillbook.llm.decontamination import flag_contaminated
from tillbook.llm.documents import in_fold, read_corpus_table
from tillbook.llm.language_model import score_documents, train_language_model
from tillbook.llm.licenses import LICENSE_NAMES, scan_licenses
from tillbook.llm.line_dedup import remove_repeated_lines
from tillbook.llm.packing import pack_sequences, sequence_pieces
from tillbook.llm.quality import MINIMAL_POLICY, apply_policy, compute_quality_metrics
from tillbook.llm.simhash import near_duplicate_groups
from tillbook.llm.tasks import materialise
from tillbook.llm.token_counts import WordPieceAutomaton, count_tokens
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokenizing import Encoder, get_tokenizer_path
from tillbook.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from tillbook.llm.toxicity_model import ToxicityModel

TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_END_ID, TOKEN_FILE_END_ID = 2, 1
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that share 80% of their tokens with an earlier line in the corpus."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select("document.*", "n_lines", "n_removed")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise quality metrics and evaluate each document against the minimal and standard policies."""
    metrics = materialise(compute_quality_metrics(read_corpus_table(spark, data_dir)))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = (~MINIMAL_POLICY.keeps()).alias("base_failed")
    reasons = F.array_join("reasons", ",").alias("reasons")
    return apply_policy(metrics).select(
        "doc_id",
        *metric_cols,
        base_failed,
        "kept",
        "failed_bits",
        reasons,
        "policy_version",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing 3 substitutions in a 13-word window."""
    return flag_contaminated(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels, and the count and positions of exact licence name matches."""
    license_names = [notice.wording for notice in LICENSE_NAMES]
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    return scanned.withColumn(
        "named", F.filter("spans", lambda span: span["wording"].isin(license_names))
    ).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.word").alias("first_word"),
        F.array_max("named.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("named.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using greedy WordPiece matching."""
    automaton = WordPieceAutomaton.from_rank_file(get_tokenizer_path(PIECE_VOCABULARY))
    return count_tokens(read_corpus_table(spark, data_dir), automaton)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language model with one of five folds held out, then score all documents."""
    documents = read_corpus_table(spark, data_dir)
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model = train_language_model(documents.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each document segment."""
    return sequence_pieces(
        pack_sequences(read_corpus_table(spark, data_dir), make_packing_encoder())
    ).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model with the labels of one of five folds held out, then score all documents."""
    documents = read_corpus_table(spark, data_dir)
    return score_toxicity(
        documents, train_toxicity_with_holdout(documents, data_dir)
    ).select(
        "doc_id",
        in_fold(TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "worst_word",
        "n_windows",
    )


def token_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write range-coded token files, then read them back and report each document's offset and checksum."""
    folder = f"{resolve_output_folder(spark, output_dir)}/tokens"
    write_token_files(
        read_corpus_table(spark, data_dir),
        Encoder(get_tokenizer_path(TOKENIZER), TOKEN_FILE_END_ID),
        folder,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, linking pairs within Hamming distance 2."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def make_packing_encoder() -> Encoder:
    return Encoder(get_tokenizer_path(TOKENIZER), PACKING_END_ID)


def train_toxicity_with_holdout(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the data folder's labels, excluding the test fold."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity_model(documents, labels.filter(~in_fold(TOXICITY_TEST_FOLD)))
