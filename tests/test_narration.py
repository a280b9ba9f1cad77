"""Tests for narrative generation and validation. The model, its replies and its API key are fakes."""

import io
import json
import re
import urllib.error
import urllib.request

import pytest

from tests.odd_shop import (
    FINDINGS_DOCUMENT,
    FULL_NARRATIVE,
    MODEL_REPLIES,
    EDGE_CASE_TABLES,
    document,
)
from tests.support import make_df, collect_sorted, write_tables
from tillbook.jobs import narration, narrator
from tillbook.narration import figures, hosted_model, replies, templates
from tillbook.sources.findings_json import get_complete_findings
from tillbook.sources.inputs import read_table


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.mark.parametrize("column", ["narrative", "prompt"])
def test_generated_texts_contain_exactly_the_required_figures(
    spark, small_data, column
):
    findings = get_complete_findings(read_table(spark, small_data, "findings_docs"))
    rendered_df = (
        templates.with_narrative(findings)
        if column == "narrative"
        else templates.with_prompt(findings)
    )
    texts = rendered_df.selectExpr(
        "report_id AS reply_id", "report_id", f"{column} AS narrative"
    )
    assert collect_sorted(
        figures.check_reply_figures(texts, findings).select("passed_strict").distinct()
    ) == [(True,)]
    assert collect_sorted(
        figures.find_unsupported_numbers(texts, findings)
        .select("unsupported_count")
        .distinct()
    ) == [(0,)]


def test_template_has_three_sections_and_mentions_false_peak_only_when_present(
    spark, data_dir
):
    narratives = narration.offline_narratives(spark, data_dir).withColumnRenamed(
        "report_id", "reply_id"
    )
    assert all(row.sections_ok for row in replies.check_format(narratives).collect())
    texts = dict(narratives.select("reply_id", "narrative").collect())
    assert "7.0% for CARD and 7.0% for UPI" in texts[1]
    assert "INR 30,000.50" in texts[1] and "INR 30,000.50" not in texts[2]


def test_prompt_lists_seven_facts(spark, data_dir):
    for row in narration.narrative_prompts(spark, data_dir).collect():
        assert sum(line.startswith("- ") for line in row.prompt.split("\n")) == 7


def test_product_narratives_omit_missing_values(spark, data_dir):
    products = narration.narratives_by_product(spark, data_dir).collect()
    assert min(row.figures_expected for row in products) < 6
    assert not any(
        re.search(r"(?i)null|none|nan| [,.]|  ", row.narrative) for row in products
    )


def test_long_numbers_are_compared_at_full_precision(spark):
    findings = get_complete_findings(
        make_df(spark, [(1, document())], "report_id long, findings_json string")
    )
    text = "0031.500, 31.50000000000000000001, 0.0, " + "9" * 400
    texts = make_df(
        spark, [(1, 1, text)], "reply_id long, report_id long, narrative string"
    )
    assert collect_sorted(figures.find_unsupported_numbers(texts, findings)) == [
        (1, 1, 4, 2, "31.50000000000000000001")
    ]


def test_texts_are_saved_by_route_despite_failed_checks_and_overwritten_on_rerun(
    spark, data_dir, tmp_path
):
    saved = {
        row.report_id: row
        for row in narration.narration_run(spark, data_dir, str(tmp_path)).collect()
    }
    assert (saved[1].narrative, saved[1].all_passed) == (MODEL_REPLIES[2][3], False)
    assert sorted(path.name for path in (tmp_path / "narratives").glob("route=*")) == [
        "route=offline",
        "route=online",
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "findings_docs"))
    assert collect_sorted(quarantined_df.select("report_id", "reason")) == [
        (4, "incomplete"),
        (5, "corrupt"),
        (6, "corrupt"),
    ]

    narration.narration_run(
        spark,
        write_tables(tmp_path / "in", **EDGE_CASE_TABLES | {"model_replies": []}),
        str(tmp_path),
    )
    assert [path.name for path in (tmp_path / "narratives").glob("route=*")] == [
        "route=offline"
    ]


def test_manually_saved_files_are_validated_against_one_document(spark, tmp_path):
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts" / "good.txt").write_text(FULL_NARRATIVE, encoding="utf-8")
    (tmp_path / "texts" / "bad.txt").write_text(
        FULL_NARRATIVE.replace("May", "June"), encoding="utf-8"
    )
    (tmp_path / "findings.json").write_text(json.dumps(FINDINGS_DOCUMENT, indent=2))

    results, failed_count = narrator.check_text_files(
        spark, str(tmp_path / "texts"), str(tmp_path / "findings.json")
    )
    assert failed_count == 1
    assert (
        dict(results.select("file_name", "results").collect())["bad.txt"]
        == "PASS,PASS,PASS,PASS,FAIL,PASS"
    )
    with pytest.raises(ValueError):
        narrator.check_text_files(
            spark, str(tmp_path / "texts"), str(tmp_path / "texts" / "bad.txt")
        )


def test_failed_calls_are_recorded_and_rerun_retries_only_failures(
    spark, data_dir, tmp_path
):
    def flaky_model(instruction, prompt):
        if "123,456,789,012.25" in prompt:
            raise TimeoutError("too slow")
        return ("first", 11) if "May 2022" in prompt else ("", 3)

    def run_with_model(model):
        answers = narration.online_narratives(spark, data_dir, str(tmp_path), model)
        return {row.report_id: tuple(row)[1:] for row in answers.collect()}

    assert hosted_model.URL_SETTING in run_with_model(None)[1][-1]
    first_run = run_with_model(flaky_model)
    assert first_run[1] == ("success", "first", 11, None)
    assert first_run[2] == ("error", None, 3, "the model returned no text")
    assert first_run[3] == ("error", None, None, "TimeoutError: too slow")
    assert first_run[5] == ("error", None, None, "the findings are corrupt")
    second_run = run_with_model(lambda instruction, prompt: ("second", None))
    assert [second_run[report_id][1] for report_id in range(1, 7)] == [
        "first",
        "second",
        "second",
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("fault", "asked"), [("hangs", 3), ("hangs now and then", 20), ("refuses", 20)]
)
def test_circuit_breaker_opens_only_on_consecutive_timeouts(spark, fault, asked):
    calls = []

    def model(instruction, prompt):
        calls.append(prompt)
        if fault == "refuses":
            raise urllib.error.HTTPError(
                "https://model.invalid/chat", 400, "made up", None, None
            )
        if fault == "hangs" or len(calls) % 3:
            raise TimeoutError("too slow")
        return "text", 1

    prompts = make_df(
        spark,
        [(n, "do", "this") for n in range(20)],
        "report_id long, instruction string, prompt string",
    )
    answers = hosted_model.ask_model(
        prompts, model, tasks=1, calls_per_task=1, patience=3
    ).collect()
    assert sorted(row.report_id for row in answers) == list(range(20))
    assert [row.status for row in answers if "not asked" in (row.message or "")] == [
        "error"
    ] * (20 - asked)


def test_client_retries_transient_errors_but_not_auth_errors(monkeypatch):
    statuses, requests = [503, 429, 200, 401], []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if (status := statuses.pop(0)) != 200:
            raise urllib.error.HTTPError(
                request.full_url, status, "made up", None, None
            )
        return io.StringIO(
            json.dumps(
                {
                    "choices": [{"message": {"content": "text"}}],
                    "usage": {"total_tokens": 9},
                }
            )
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv(hosted_model.KEY_VARIABLE, "made-up-key")
    model = hosted_model.ChatModel(
        "https://model.invalid/chat", "small", first_pause_seconds=0
    )

    assert model("instruction", "prompt") == ("text", 9)
    assert requests[0].get_header("Authorization") == "Bearer made-up-key"
    assert [
        message["content"] for message in json.loads(requests[0].data)["messages"]
    ] == ["instruction", "prompt"]
    with pytest.raises(urllib.error.HTTPError):
        model("instruction", "prompt")
    assert len(requests) == 4
