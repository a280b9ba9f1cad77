"""Tests for the corpus jobs, run with production settings on generated documents."""

import zlib

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tillbook import cli
from tillbook.llm import jobs, jobs_sql
from tillbook.llm.tokenizing import get_tokenizer_path
from tillbook.sources.inputs import table_path


def table(data_dir, name="documents"):
    return pd.read_parquet(table_path(data_dir, name))


def sort_by_doc_id(df):
    return df.sort_values("doc_id", ignore_index=True)


def assert_matches_reference_sql(actual, query, **tables):
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df)
        expected = connection.sql(query).df()
    pd.testing.assert_frame_equal(
        sort_by_doc_id(actual[expected.columns].astype(expected.dtypes)),
        sort_by_doc_id(expected),
        rtol=1e-10,
    )


def test_quality_metrics_match_sql_and_verdicts_match_labels(spark, medium_data):
    verdicts = jobs.quality_verdicts(spark, medium_data).toPandas()
    assert_matches_reference_sql(
        verdicts, jobs_sql.QUALITY_MEASUREMENTS, documents=table(medium_data)
    )
    assert not verdicts.kept[verdicts.base_failed].any()
    pass_rate = (
        verdicts[~verdicts.base_failed]
        .merge(table(medium_data, "labels"))
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rate[0] < 0.1 and pass_rate[1] > 0.99


def test_license_names_match_sql_and_are_subset_of_labels(spark, medium_data):
    report = jobs.license_report(spark, medium_data).toPandas()
    assert_matches_reference_sql(
        report, jobs_sql.LICENSE_NAME_PLACES, documents=table(medium_data)
    )
    name_matches = report[report.n_base > 0]
    assert len(name_matches) and all(
        {*row.base_labels.split(",")} <= {*row.labels.split(",")}
        for row in name_matches.itertuples()
    )


def test_baseline_scores_match_sql_and_model_beats_baseline_on_holdout(
    spark, medium_data
):
    scores = jobs.language_model_scores(spark, medium_data).toPandas()
    documents = table(medium_data)
    holdout_docs = documents[
        [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in documents.doc_id]
    ]
    assert_matches_reference_sql(
        scores, jobs_sql.UNIGRAM_SCORES, documents=documents, held_out=holdout_docs
    )
    holdout_scores = scores[scores.held_out]
    assert set(holdout_scores.doc_id) == set(holdout_docs.doc_id)
    assert (holdout_scores.score > holdout_scores.base_score).mean() > 0.9


def test_toxic_documents_score_higher_than_clean_on_holdout(spark, medium_data):
    scores = jobs.toxicity_scores(spark, medium_data).toPandas()
    holdout_scores = scores[scores.held_out].merge(table(medium_data, "labels"))
    toxic, clean = (
        holdout_scores.score[holdout_scores.toxic == label].to_numpy()
        for label in (1, 0)
    )
    assert (
        len(scores) == len(table(medium_data)) and (toxic[:, None] > clean).mean() > 0.9
    )


def test_token_files_and_packed_pieces_match_reference_tokenizer(spark, small_data):
    documents = sort_by_doc_id(table(small_data))
    encodings = Tokenizer.from_file(get_tokenizer_path(jobs.TOKENIZER)).encode_batch(
        documents.text, False, False
    )
    checksums = [
        zlib.crc32(pd.Series([*encoding.ids, 1], dtype="<u4").to_numpy())
        for encoding in encodings
    ]
    audit = sort_by_doc_id(jobs.token_file_audit(spark, small_data).toPandas())
    assert audit.ids_crc32.tolist() == checksums
    assert (audit.start == audit.n_tokens.cumsum() - audit.n_tokens).all()
    pieces = jobs.packed_pieces(spark, small_data).toPandas()
    assert pieces.groupby("doc_id").length.sum().tolist() == audit.n_tokens.tolist()


@pytest.mark.parametrize(
    "job",
    [
        jobs.deduplicated_lines,
        jobs.benchmark_contamination,
        jobs.token_counts,
        jobs.simhash_groups,
    ],
)
def test_one_row_per_document(spark, small_data, job):
    assert sorted(job(spark, small_data).toPandas().doc_id) == sorted(
        table(small_data).doc_id
    )


def test_cli_help_lists_all_ten_jobs():
    help_text = cli.build_parser([jobs]).format_help()
    assert sum(name in help_text for name in cli.discover_jobs([jobs])) == 10
