import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    split_alphanumeric,
    documents,
    sorted_tuples,
    collect_in_corpus_order,
    generate_text,
)
from tests.support import collect_sorted
from tillbook.llm.line_dedup import _tiled_join, remove_repeated_lines


def brute_force_dedup(rows, threshold):
    seen = set()
    results = {}
    min_jaccard = Fraction(str(threshold))
    for doc_id, text in dict.fromkeys(rows):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            tokens = frozenset(split_alphanumeric(line))
            overlaps = (
                (len(tokens & seen_tokens), len(tokens) + len(seen_tokens))
                for seen_tokens in seen
            )
            if not tokens or all(
                n_shared * min_jaccard.denominator
                < min_jaccard.numerator * (total - n_shared)
                for n_shared, total in overlaps
            ):
                retained_lines.append(line)
            seen.add(tokens)
        results[doc_id, text] = (
            doc_id,
            None if text is None else "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(docs, threshold=0.8, **options):
    deduped_df = remove_repeated_lines(docs, threshold, **options)
    actual = collect_sorted(
        deduped_df.select("document.doc_id", "document.text", "n_lines", "n_removed")
    )
    assert actual == sorted_tuples(
        brute_force_dedup(collect_in_corpus_order(docs), threshold)
    )
    return deduped_df


@pytest.mark.parametrize(
    ("threshold", "options"),
    [
        (0.8, {}),
        (0.8, {"neighbours": 1, "counter_bits": 3}),
        (0.8, {"neighbours": 1, "tile_rows": 3}),
        (0.55, {}),
        (1.0, {}),
    ],
)
def test_near_duplicate_line_removal_matches_brute_force(
    spark, as_if_large, threshold, options
):
    rng = random.Random(1)
    originals = [
        generate_text(n, size).split()
        for n, size in enumerate([1, 2, 4, 5, 9, 10, 10, 20, 45, 400, 900])
    ]

    def generate_edited_line():
        edit_rate = rng.choice([0, 0.03, 0.1, 0.2])
        original = rng.choice(originals)
        words = [
            (
                generate_text(rng.random(), rng.randrange(3))
                if rng.random() < edit_rate
                else w
            )
            for w in original
        ]
        return rng.choice([" ", ", "]).join(words)

    rows = [
        (rng.randrange(10**6), "\n".join(generate_edited_line() for _ in range(5)))
        for _ in range(120)
    ]
    assert_matches_brute_force(documents(spark, rows), threshold, **options)


def test_tiled_join_splits_skewed_key_and_emits_each_pair_once(spark, as_if_large):
    token = F.when(F.col("id") < 200, 0).otherwise(F.col("id")).alias("token")
    placeholder_cols = [
        F.lit(0).alias(name) for name in ("size", "position", "low_bits", "high_bits")
    ]
    postings_df = spark.range(600).select(
        token, F.col("id").alias("line_id"), *placeholder_cols
    )
    pairs_df = _tiled_join(
        postings_df.where("line_id % 2 = 0"),
        postings_df,
        postings_df.where("token = 0"),
        tile_rows=20,
    )
    pairs_df = pairs_df.select(
        "later.line_id",
        F.col("earlier.line_id").alias("other"),
        "token",
        "later_part",
        "earlier_part",
    )
    pairs_df = pairs_df.toPandas()
    assert (
        len(pairs_df)
        == len(pairs_df.drop_duplicates(["line_id", "other"]))
        == 100 * 200 + 200
    )
    assert (
        pairs_df.value_counts(["token", "later_part", "earlier_part"]).max()
        < 3 * 20 * 20
    )


def test_deduplicates_against_removed_lines_with_inclusive_threshold(spark):
    text = "a b c d\nE, D, C, B, A!\na b c d e f\na b c\n---\n---"
    row = remove_repeated_lines(documents(spark, [(1, text)])).first()
    assert (row.document.text, row.n_lines, row.n_removed) == (
        "a b c d\na b c\n---\n---",
        6,
        2,
    )


def test_handles_edge_cases_and_conflicting_column_names(spark):
    deduped_df = assert_matches_brute_force(documents(spark, EDGE_CASE_ROWS))
    assert deduped_df.first().document[2:] == tuple(
        f"own {name}" for name in CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "\n")]], ids=["no rows", "no tokens"]
)
def test_handles_input_without_tokens(spark, rows):
    assert_matches_brute_force(documents(spark, rows))
