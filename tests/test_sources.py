"""Tests for file format round trips and parity with Python's own parsers. All malformed input is synthetic."""

import csv
import json
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.odd_shop import FINDINGS_DOCUMENT, document
from tests.support import Stop, make_df, list_scratch_names, collect_sorted
from tillbook.concurrency import run_concurrently
from tillbook.schema import CUSTOMERS, PRODUCTS
from tillbook.sources import csv_files, findings_json, folders, text_files


def test_quoted_csv_fields_round_trip(spark, tmp_path, settings):
    rng = random.Random(1)
    rows = [
        (f"P{n}", "x" + "".join(rng.choices('a ,"\\é\t', k=rng.randrange(9))), "Bath")
        for n in range(3_000)
    ]
    rows.append(("long", '"' * 200_000, "Bath"))
    (tmp_path / "in").mkdir()
    for name, quoting in (
        ("minimal.csv", csv.QUOTE_MINIMAL),
        ("all.csv", csv.QUOTE_ALL),
    ):
        with open(
            tmp_path / "in" / name, "w", newline="", encoding="utf-8-sig"
        ) as file:
            csv.writer(file, quoting=quoting).writerows(
                [("product_id", "product_name", "category"), *rows]
            )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "32k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    accepted_df, rejected_df = csv_files.read_folder(
        spark, str(tmp_path / "in"), PRODUCTS, str(tmp_path / "out")
    )

    assert rejected_df.isEmpty()
    sorted_df = accepted_df.orderBy("line_id").select(
        "file_name", "product_id", "product_name", "category"
    )
    assert list(map(tuple, sorted_df.collect())) == [
        (name, *row) for name in ("all.csv", "minimal.csv") for row in rows
    ]


def test_rejected_lines_are_kept_with_their_file_and_reason(spark, tmp_path):
    folder = tmp_path / "in box" / "50% + more"
    folder.mkdir(parents=True)
    lines = [
        "signup_date,name",
        "2024-02-29,NULL",
        "",
        "2023-02-29,A",
        'x,"B',
        "x,C,D",
        "signup_date,name",
    ]
    (folder / "a.csv").write_text("\n".join(lines))

    accepted_df, rejected_df = csv_files.read_folder(
        spark, str(folder.parent), CUSTOMERS, str(tmp_path / "out")
    )

    assert collect_sorted(accepted_df.drop("line_id")) == [
        ("50% + more/a.csv", None, None, None, None, date(2024, 2, 29), None)
    ]
    assert dict(rejected_df.select("line", "reason").collect()) == {
        "2023-02-29,A": "signup_date not_date",
        'x,"B': "broken_quoting",
        "x,C,D": "field_count",
        "signup_date,name": "signup_date not_date",
    }


def segment(**overrides):
    return document(
        highest_risk_segment=FINDINGS_DOCUMENT["highest_risk_segment"] | overrides
    )


def test_documents_are_classified_by_syntax_and_field_types(spark):
    valid_json = document()
    cases = {
        "complete": [
            f" \r\n{valid_json}\t",
            document(misfit="an extra field of any name"),
            document(cleaned_total_revenue_inr=10**30),
            '{"raw_total_revenue_inr": 1, ' + valid_json[1:],
            valid_json.replace('{"UPI": 7', '{"COD": null, "UPI": 7'),
            segment(payment_method=""),
        ],
        "incomplete": [
            "{}",
            valid_json.replace("raw_total", "RAW_TOTAL"),
            valid_json.replace("20000.05", "1e999"),
            *(
                document(raw_total_revenue_inr=value)
                for value in ("1", "NaN", "Infinity", "", True, None, [1], {})
            ),
            *(
                document(return_rate_by_payment=rates)
                for rates in ({}, {"cod": 1}, [], "", 5, None)
            ),
            *(
                document(return_rate_by_payment={"UPI": rate, "COD": 1})
                for rate in (None, "2", [2], {"a": 2})
            ),
            *(
                segment(payment_method=value)
                for value in (5, True, None, ["COD"], {"a": "COD"})
            ),
            *(segment(city_tier=value) for value in (2.5, "2", 2**31)),
            *(
                document(true_peak_month={"month": m, "revenue_inr": 1})
                for m in ("2022-13", "2022-05-01", 202205)
            ),
            *(
                document(true_peak_month=value)
                for value in ("2022-05", [FINDINGS_DOCUMENT["true_peak_month"]])
            ),
        ],
        "corrupt": [
            *(None, "", " ", "null", "5", '"{}"', f"[{valid_json}]"),
            *(
                valid_json + suffix
                for suffix in (
                    "}",
                    " x",
                    valid_json,
                    ",",
                    ', "seal": 1}',
                    ', "more": {}',
                )
            ),
            *(valid_json[:length] for length in range(1, len(valid_json), 7)),
            *(
                valid_json.replace("100", number)
                for number in ("NaN", "0100", "+100", "100.", ".5", "1 0")
            ),
            valid_json.replace('"', "'"),
            valid_json.replace("UPI", "U\nPI"),
            valid_json[:-1] + ",}",
            valid_json[:-1] + ', "extra": "\\q"}',
            valid_json[:-1] + ', "extra": [tru]}',
        ],
    }
    rows = [(status, text) for status, texts in cases.items() for text in texts]
    parsed = findings_json.parse_documents(
        make_df(spark, rows, "expected string, findings_json string")
    ).collect()
    assert [
        (row.findings_json, row.status) for row in parsed if row.status != row.expected
    ] == []
    assert all((row.delta is None) == (row.status != "complete") for row in parsed)


def test_corrupt_status_matches_python_json_parser_on_fuzzed_documents(spark):
    def make_fuzzed_document():
        text = document(remarks=[{"a": [1.5e3, None, True, "x\\y"]}])
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ \n0-.eux'])
                + text[pos + rng.choice([0, 1, 1, 9]) :]
            )
        return text

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = random.Random(4)
    documents = make_df(
        spark,
        [(make_fuzzed_document(),) for _ in range(20_000)],
        "findings_json string",
    ).repartition(8)
    parsed = (
        findings_json.parse_documents(documents)
        .select("findings_json", "status")
        .collect()
    )
    assert [
        (text, status)
        for text, status in parsed
        if (status != "corrupt") != is_json_object(text)
    ] == []


def test_findings_round_trip(spark, tmp_path):
    documents = make_df(
        spark, [(7, document())], "report_id long, findings_json string"
    )
    findings = findings_json.get_complete_findings(documents)
    assert (
        findings_json.write_findings(
            findings, str(tmp_path / "lines"), ["report_id"]
        ).collect()
        == findings.collect()
    )

    (tmp_path / "indented.json").write_text(json.dumps(FINDINGS_DOCUMENT, indent=2))
    indented_df = findings_json.read_findings(
        spark, str(tmp_path / "indented.json"), indented=True
    )
    assert indented_df.collect() == findings.drop("report_id").collect()


def test_arbitrary_text_round_trips_across_file_splits(spark, tmp_path, settings):
    rng = random.Random(2)
    alphabet = "es\n\r\x1e\x1b\x00 \N{ZERO WIDTH NO-BREAK SPACE}\N{GRINNING FACE}"
    rows = [
        (n, "a\n\x1e" if n % 2 else None, "".join(rng.choices(alphabet, k=n % 60)))
        for n in range(2_000)
    ]
    texts = make_df(spark, rows, "id long, label string, narrative string").coalesce(1)
    settings({"spark.sql.files.maxPartitionBytes": "16k"})
    assert collect_sorted(
        text_files.write_texts(texts, str(tmp_path / "texts"))
    ) == collect_sorted(texts)


def test_publish_overwrites_only_previously_published_folders(spark, tmp_path):
    for size in (1, 2):
        assert (
            folders.publish(spark.range(size), str(tmp_path / "ours")).count() == size
        )

    spark.range(5).write.parquet(str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError):
        folders.publish(spark.range(1), str(tmp_path / "theirs"))
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == 5


def test_scratch_space_uses_configured_checkpoint_dir(spark, tmp_path, settings):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({folders.CHECKPOINT_SETTING: str(tmp_path)})
    assert all(
        str(tmp_path) in path for path in folders.spooled(spark.range(3)).inputFiles()
    )


def test_scratch_context_deletes_only_its_own_folders(spark):
    def create_folder():
        return folders.create_scratch_folder(spark)

    def list_remaining():
        return [
            name
            for name, folder in created_folders.items()
            if folders.exists(spark, folder)
        ]

    created_folders = {"before": create_folder()}
    with ThreadPoolExecutor(1) as other_job, folders.freeing_scratch(spark):
        created_folders["other job"] = other_job.submit(create_folder).result()
        created_folders["outer"] = create_folder()
        with folders.freeing_scratch(spark):
            created_folders["inner"], created_folders["beside it"] = run_concurrently(
                spark, create_folder, create_folder
            )
        assert list_remaining() == ["before", "other job", "outer"]
    created_folders["after"] = create_folder()
    assert list_remaining() == ["before", "other job", "after"]


def test_scratch_context_cleans_up_on_failure_and_keeps_output(spark, tmp_path):
    scratch_before = list_scratch_names(spark)
    with pytest.raises(Stop), folders.freeing_scratch(spark):
        published_df = folders.publish(
            folders.spooled(spark.range(3)), str(tmp_path / "out")
        )
        raise Stop
    assert list_scratch_names(spark) == scratch_before and published_df.count() == 3
