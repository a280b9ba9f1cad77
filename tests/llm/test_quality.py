from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    generate_text,
    split_on_whitespace,
)
from tests.support import collect_sorted
from tillbook.llm import quality

# Synthetic low-quality texts, keyed by the rule each is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": " ".join([generate_text(2, 30)] * 2),
    "odd_word_length": generate_text(3, 80).replace(" ", "xxxxxxxxxx "),
    "many_symbols": generate_text(4, 80).replace(" ", "# "),
    "shouting": generate_text(5, 80).upper(),
    "many_exclamations": generate_text(6, 80).replace(" ", "! "),
    "stuttering": " ".join(f"{word} {word}" for word in generate_text(7, 40).split()),
}


def reference_metrics(text):
    words = split_on_whitespace(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(LOW_QUALITY_TEXTS.values()),
        (20, "a a a a"),
        (21, "a b a"),
        (22, "a b a"),
    ]
    metrics_df = quality.compute_quality_metrics(documents(spark, rows))
    actual_df = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert collect_sorted(actual_df) == sorted_tuples(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_low_quality_texts_fail_only_expected_rule_and_clean_text_passes(spark):
    metrics_df = quality.compute_quality_metrics(
        documents(
            spark,
            list(enumerate([*LOW_QUALITY_TEXTS.values(), generate_text(8, 50), None])),
        )
    )
    verdicts = quality.apply_policy(metrics_df).orderBy("doc_id").collect()
    assert [row.reasons for row in verdicts] == [
        *([rule] for rule in LOW_QUALITY_TEXTS),
        [],
        ["too_short"],
    ]
    assert [row.kept for row in verdicts] == [not row.reasons for row in verdicts]


def test_applies_new_policy_without_recomputing_metrics(spark):
    bullets = "\n".join(f"- {generate_text(seed, 12)}..." for seed in range(6))
    metrics_df = quality.compute_quality_metrics(
        documents(spark, [(1, bullets)])
    ).select("doc_id", "failed_bits")
    assert quality.apply_policy(metrics_df).first().kept
    assert quality.apply_policy(metrics_df, quality.STRICT_POLICY).first().reasons == [
        "mostly_bullets",
        "cut_off_lines",
    ]


def test_ablations_recover_only_documents_that_pass_all_other_rules(spark):
    texts = [
        generate_text(1, 60),
        generate_text(2, 60).upper(),
        generate_text(3, 10).upper(),
        generate_text(4, 20),
        generate_text(5, 30),
    ]
    ablations_df = quality.rule_ablations(
        quality.compute_quality_metrics(documents(spark, list(enumerate(texts))))
    )
    stats_by_case = {row[:2]: row[2:] for row in ablations_df.collect()}
    assert stats_by_case[1, "too_short"] == (2, 3, 3, 60)
    assert stats_by_case[2, "too_short"] == (1, 3, 2, 50)
    assert stats_by_case[2, "shouting"] == (1, 2, 1, 60)
    assert (1, "shouting") not in stats_by_case


def test_handles_empty_input(spark):
    metrics_df = quality.compute_quality_metrics(documents(spark, []))
    assert (
        quality.apply_policy(metrics_df).count()
        == quality.rule_ablations(metrics_df).count()
        == 0
    )
