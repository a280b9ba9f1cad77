import csv

import pytest

from tests.odd_shop import EDGE_CASE_TABLES, BASE_TABLES, document
from tests.support import collect_sorted, write_tables
from tillbook import cli
from tillbook.jobs.findings import findings_export
from tillbook.schema import STORE_TABLES


def run(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args(map(str, args)))


def test_job_parameters_are_exposed_as_cli_options(spark, tmp_path, capsys):
    assert (
        run(
            spark,
            "customers_by_initial",
            write_tables(tmp_path, **BASE_TABLES),
            "--letter",
            "c",
        )
        == 0
    )
    assert "Chen" in capsys.readouterr().out
    assert (
        run(spark, "customer_name_search", tmp_path, "--patterns", "be%", "_mir") == 0
    )
    assert {"Bela", "amir"} <= set(capsys.readouterr().out.split("|"))
    with pytest.raises(SystemExit):
        run(spark, "order_totals", tmp_path, "--letter", "c")


def test_check_text_files_fails_when_a_figure_is_missing(spark, tmp_path):
    (tmp_path / "text.txt").write_text("No figures at all.")
    (tmp_path / "findings.json").write_text(document())
    assert (
        run(
            spark, "check_text_files", tmp_path / "text.txt", tmp_path / "findings.json"
        )
        == 1
    )


def test_both_saved_text_checks_fail_when_any_text_is_invalid(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **EDGE_CASE_TABLES)
    assert run(spark, "saved_narrative_check", data_dir, "--output-dir", tmp_path) == 1
    assert run(spark, "check_saved_texts", tmp_path / "model_texts", data_dir) == 1

    write_tables(
        tmp_path / "good",
        **EDGE_CASE_TABLES | {"model_replies": EDGE_CASE_TABLES["model_replies"][:1]},
    )
    assert (
        run(spark, "saved_narrative_check", tmp_path / "good", "--output-dir", tmp_path)
        == 0
    )
    assert run(spark, "check_saved_texts", tmp_path / "model_texts", data_dir) == 0


def test_csv_and_parquet_inputs_produce_same_findings(spark, tmp_path):
    for spec in STORE_TABLES:
        (tmp_path / "csv" / spec.name).mkdir(parents=True)
        with open(tmp_path / "csv" / spec.name / "all.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                row[::-1] for row in [spec.columns, *BASE_TABLES[f"shop_{spec.name}"]]
            )
    output_dir = tmp_path / "out"
    for run_name in ("first", "second"):
        run(
            spark,
            "analyse_csv_folders",
            tmp_path / "csv",
            "--output-dir",
            output_dir,
            "--save",
            tmp_path / run_name,
        )

    expected = findings_export(
        spark, write_tables(tmp_path / "parquet", **BASE_TABLES)
    ).first()
    assert collect_sorted(spark.read.parquet(str(tmp_path / "second"))) == [
        (8, 7, 1, *expected)
    ]
    hypothesis_df = spark.read.parquet(str(output_dir / "analysis" / "cod_hypothesis"))
    assert collect_sorted(hypothesis_df) == [(66.7, "CARD", 50.0, "Confirmed")]
    assert len(list(output_dir.rglob("_SUCCESS"))) == 14
