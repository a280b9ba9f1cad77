import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_alphanumeric,
    documents,
    sorted_tuples,
    generate_text,
)
from tests.support import collect_sorted
from tillbook.llm.licenses import Notice, scan_licenses


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def corrupt_text(text, n_edits, rng):
    """Return a copy of `text` with up to `n_edits` synthetic typos."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "x", "é", " "])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_min_edit_distance_matches_brute_force(spark):
    notice = Notice("own", "free for all to use", 3)
    rng = random.Random(1)
    texts = [
        f"{generate_text(n, n % 3)} {corrupt_text(notice.wording, n % 7, rng)} {generate_text(-n, n % 2)}".strip()
        for n in range(400)
    ]
    for row in scan_licenses(
        documents(spark, list(enumerate(texts))), [notice]
    ).collect():
        words = split_alphanumeric(texts[row.doc_id])
        ngrams = (
            " ".join(words[start:end])
            for start in range(len(words))
            for end in range(start + 1, len(words) + 1)
        )
        min_distance = min(edit_distance(ngram, notice.wording) for ngram in ngrams)
        assert [span.edits for span in row.spans] == (
            [min_distance] if min_distance <= 3 else []
        ), texts[row.doc_id]


def test_span_offsets_refer_to_original_text(spark):
    # The misspellings are intentional, synthetic test data.
    text = "Été 😀: Released UNDER the\n  MIT Licence.\nAll rihgts reserved!"
    row = scan_licenses(documents(spark, [(1, text)])).first()
    assert [(s.label, s.edits, s.word, text[s.start : s.end]) for s in row.spans] == [
        ("mit", 1, 3, "UNDER the\n  MIT Licence"),
        ("proprietary", 2, 7, "All rihgts reserved"),
    ]
    assert (row.labels, row.score) == (["mit", "proprietary"], pytest.approx(20 / 21))


def test_matches_every_whole_word_occurrence_of_license_names(spark):
    texts = [
        "permit license",
        "mit licenses",
        "MIT-License mit_license",
        generate_text(1, 200_000) + " Apache License",
    ]
    rows = (
        scan_licenses(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.word for span in row.spans] for row in rows] == [
        [],
        [],
        [0, 2],
        [200_000],
    ]


def test_fuzzy_matching_does_not_confuse_similar_licenses(spark):
    texts = [
        "under the MPL license",
        "under the BSD license",
        "Licensed under CC BY-NC 4.0",
        "under CC BY-SA 4.0",
    ]
    rows = (
        scan_licenses(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in rows] == [[], [], ["cc-by-nc"], ["cc-by-sa"]]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_rows_without_notices(spark, rows):
    expected = [
        (doc_id, len(split_alphanumeric(text)), [], [], 0.0) for doc_id, text in rows
    ]
    assert collect_sorted(scan_licenses(documents(spark, rows))) == sorted_tuples(
        expected
    )


def test_rejects_notice_that_matches_any_text(spark):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [Notice("any", "ab", 2)])
