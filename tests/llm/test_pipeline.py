"""Tests for the corpus pipeline, using injected test documents and edge-case rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
)
from tests.llm.test_toxicity import (
    LABEL_SCHEMA,
    TRAINING_ROWS,
    TRAINING_LABELS,
    generate_toxic_text,
)
from tests.support import Stop, make_arrow_table, list_scratch_names
from tillbook.llm.tasks import materialise
from tillbook.sources import folders
from tillbook.sources.inputs import table_path

PASSAGE = generate_text(9001, 60)
ITEM = generate_text(9002, 30)
ARTICLE = generate_text(9003, 3000)
ID_OFFSET = 10_000
INJECTED_ROWS = [
    (21, generate_toxic_text(9004)),
    (22, f"{generate_text(9005, 80)}\n{PASSAGE}"),
    (23, f"{PASSAGE} more\n{generate_text(9006, 80)}"),
    (24, ARTICLE),
    # This copy has different line breaks, so line deduplication misses it but SimHash detects it.
    (25, ARTICLE.replace(" ka ", " ka\n")),
    (26, f"{generate_text(9007, 80)} {ITEM} {generate_text(9008, 20)}"),
]


def write_data_folder(data_dir, rows, labels, items):
    tables = {
        "documents": (rows, DOCUMENT_SCHEMA),
        "labels": (labels, LABEL_SCHEMA),
        "benchmark": (items, BENCHMARK_SCHEMA),
    }
    for name, table in tables.items():
        pq.write_table(make_arrow_table(*table), table_path(data_dir, name))
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        [],
        [(doc_id + ID_OFFSET, toxic) for doc_id, toxic in TRAINING_LABELS],
        [(1, ITEM)],
    )
    rows = (
        EDGE_CASE_ROWS
        + INJECTED_ROWS
        + [(doc_id + ID_OFFSET, text) for doc_id, text in TRAINING_ROWS]
    )
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))

    def collect_non_training_ids(df):
        return {
            row.doc_id
            for row in df.filter(F.col("doc_id") < ID_OFFSET).select("doc_id").collect()
        }

    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialise(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        removed_ids.append(
            collect_non_training_ids(docs) - collect_non_training_ids(output_df)
        )
        docs = output_df
    assert removed_ids == [{21}, {5}, {2, 3, 25}, {26}]
    assert docs.filter("doc_id = 23").first().text == generate_text(9006, 80)
    assert docs.filter("doc_id = 4").count() == 2
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    assert (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).filter("start = 0").count()
        == docs.count()
    )


@pytest.mark.parametrize(
    ("rows", "packed"), [([], []), ([(1, PASSAGE), (2, PASSAGE), (3, None)], [1, 3])]
)
def test_runs_end_to_end_with_empty_labels_and_benchmark(spark, tmp_path, rows, packed):
    pieces_df = corpus_pipeline.run(spark, write_data_folder(tmp_path, rows, [], []))
    assert [piece.doc_id for piece in pieces_df.orderBy("offset").collect()] == packed


def test_resumes_after_failure_and_recomputes_when_inputs_change(
    spark, tmp_path, monkeypatch
):
    executed_stages, stages_to_fail = [], ["second"]

    def make_filter_stage(name, doc_id):
        def stage(spark, docs, sf_dir):
            executed_stages.append(name)
            if name in stages_to_fail:
                raise Stop(stages_to_fail.pop())
            return docs.filter(F.col("doc_id") != doc_id)

        return name, stage

    def run_and_collect_ids():
        executed_stages.clear()
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, data_dir, str(tmp_path / "out")
            ).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage("first", 1), make_filter_stage("second", 2)],
    )
    data_dir = write_data_folder(tmp_path, [(n, PASSAGE) for n in range(4)], [], [])
    with pytest.raises(Stop):
        run_and_collect_ids()
    assert (run_and_collect_ids(), executed_stages) == ([0, 3], ["second"])
    assert (run_and_collect_ids(), executed_stages) == ([0, 3], [])
    write_data_folder(tmp_path, [(n, PASSAGE) for n in range(5)], [], [])
    assert (run_and_collect_ids(), executed_stages) == ([0, 3, 4], ["first", "second"])


def test_deletes_scratch_tables_between_stages(spark, tmp_path, monkeypatch):
    scratch_files = []

    def stage(spark, docs, sf_dir):
        assert not any(folders.exists(spark, file) for file in scratch_files)
        materialised_df = materialise(docs)
        scratch_files.extend(materialised_df.inputFiles())
        return materialised_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", stage), ("second", stage)]
    )
    scratch_before = list_scratch_names(spark)
    output_df = corpus_pipeline.run(
        spark,
        write_data_folder(tmp_path, [(1, PASSAGE)], [], []),
        str(tmp_path / "out"),
    )
    assert scratch_files and list_scratch_names(spark) == scratch_before
    assert output_df.first().text == PASSAGE
