"""End-to-end tests for the narrator and its validation-only commands. The model and its answers are fakes."""

import pytest

from tests.odd_shop import FULL_NARRATIVE, EDGE_CASE_TABLES, BASE_TABLES, document
from tests.support import Stop, make_df, collect_sorted, write_tables
from tillbook.jobs import narration, narrator
from tillbook.narration import answer_log
from tillbook.sources.text_files import write_texts


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shop"), **EDGE_CASE_TABLES | BASE_TABLES
    )


def test_saves_narrative_for_each_complete_document_and_reuses_logged_answers(
    spark, data_dir, tmp_path
):
    output = str(tmp_path)
    offline_df = narrator.findings_to_narratives(spark, data_dir, output)
    assert collect_sorted(offline_df.drop("narrative")) == [
        ("city", "Northport", "skipped", None, None, None),
        ("city", "Southvale", "offline", None, "8900,66.7,66.7,400,February,500", 6),
        ("delivered", "1", "online", 2, "1234567.8,31.5,40,100,May,20000.05", 1),
        ("delivered", "2", "offline", None, "1234567.8,0,40,100,December,-9.5", 6),
        ("delivered", "3", "online", 6, "123456789012.25,31.5,40,100,May,20000.05", 0),
        *(("delivered", key, "skipped", None, None, None) for key in "456"),
        ("shop", "all", "offline", None, "8953.27,66.7,66.7,400,February,505.03", 6),
    ]
    assert spark.read.parquet(f"{output}/quarantine/findings").count() == 4
    assert (
        narrator.check_saved_texts(
            spark, f"{output}/narratives", output, data_dir
        ).failed_texts
        == 2
    )
    assert (
        narrator.check_saved_texts(
            spark, f"{output}/narratives/route=offline", output, data_dir
        ).failed_texts
        == 0
    )

    def city_only_model(instruction, prompt):
        return ("first", 1) if "8,900.00" in prompt else 1 / 0

    narrator.narrate_findings(spark, output, output, city_only_model)
    online_df = narrator.narrate_findings(
        spark, output, output, lambda instruction, prompt: ("second", 1)
    )
    assert collect_sorted(online_df.select("source", "route", "narrative")) == [
        ("city", "online", "first"),
        ("city", "skipped", None),
        ("shop", "online", "second"),
    ]
    assert [path.name for path in (tmp_path / "narratives").glob("route=*")] == [
        "route=online"
    ]


def test_logged_chunks_persist_after_failure_and_changed_prompts_are_resent(
    spark, tmp_path, monkeypatch
):
    def get_answers(text, instruction="narrate"):
        rows = [(n, instruction, str(n)) for n in range(12)]
        prompts = make_df(spark, rows, "id int, instruction string, prompt string")
        answers = answer_log.get_or_generate_answers(
            prompts, lambda *_: (text, 1), str(tmp_path), tasks=2, prompts_per_task=3
        )
        return [row.narrative for row in answers.collect()]

    def succeed_once(*args):
        monkeypatch.setattr(answer_log, "ask_model", fail_once)
        return original_ask_model(*args)

    def fail_once(*args):
        monkeypatch.undo()
        raise Stop

    original_ask_model = answer_log.ask_model
    monkeypatch.setattr(answer_log, "ask_model", succeed_once)
    with pytest.raises(Stop):
        get_answers("before")
    resumed_answers = get_answers("after")
    assert len(resumed_answers) == 12 and set(resumed_answers) == {"before", "after"}
    assert get_answers("anew", "summarise") == ["anew"] * 12


def test_narration_run_output_is_validated_per_text(spark, data_dir, tmp_path):
    narration.narration_run(spark, data_dir, str(tmp_path))
    results, failed_count = narrator.check_saved_texts(
        spark, str(tmp_path / "narratives"), data_dir
    )
    assert collect_sorted(results.select("document_key", "all_passed")) == [
        ("1", False),
        ("2", True),
        ("3", False),
    ]
    assert failed_count == 2


def test_text_fails_validation_without_its_own_figures_or_matching_findings(
    spark, data_dir, tmp_path
):
    texts = make_df(
        spark,
        [(1, FULL_NARRATIVE), (1, "No figures."), (5, FULL_NARRATIVE)],
        "report_id long, narrative string",
    )
    write_texts(texts.coalesce(1), str(tmp_path / "texts"))
    assert (
        narrator.check_saved_texts(
            spark, str(tmp_path / "texts"), data_dir
        ).failed_texts
        == 2
    )

    (tmp_path / "one.json").write_text(document())
    with pytest.raises(ValueError, match="many saved texts"):
        narrator.check_text_files(
            spark, str(tmp_path / "texts"), str(tmp_path / "one.json")
        )
    (tmp_path / "two.json").write_text(f"{document()}\n{document()}\n")
    with pytest.raises(ValueError, match="exactly one"):
        narrator.check_text_files(
            spark, str(tmp_path / "one.json"), str(tmp_path / "two.json")
        )
