import random
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    split_alphanumeric,
    documents,
    sorted_tuples,
    generate_text,
)
from tests.support import make_df, collect_sorted
from tillbook.llm.decontamination import (
    SeedScheme,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)


def benchmark(spark, rows):
    return make_df(spark, rows, BENCHMARK_SCHEMA)


def brute_force_overlaps(text, item_words):
    """Yield overlap spans by comparing the document with the benchmark item at every alignment."""
    matches_by_offset = defaultdict(list)
    for doc_pos, word in enumerate(split_alphanumeric(text)):
        for item_pos, item_word in enumerate(item_words):
            if word == item_word:
                matches_by_offset[item_pos - doc_pos].append(doc_pos)
    for offset, positions in matches_by_offset.items():
        dense_windows = [
            (first, last)
            for first, last in zip(positions, positions[9:])
            if last - first < 13
        ]
        if dense_windows:
            yield dense_windows[0][0], dense_windows[-1][1], dense_windows[0][
                0
            ] + offset


def test_overlaps_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    items = [
        (n, generate_text(1000 + n, n_words))
        for n, n_words in enumerate([9, 10, 13, 14, 30, 200])
    ]
    rows = []
    for n in range(150):
        item_words = rng.choice(items)[1].split()
        passage = [
            word if rng.random() > n % 5 / 10 else "other"
            for word in item_words[rng.randrange(3) :]
        ]
        quoted = ", ".join(passage).replace("k", "K")
        rows.append(
            (
                n,
                f"{generate_text(n, rng.randrange(90))}\n{quoted}. {generate_text(-n, n % 4)}",
            )
        )

    actual_df = find_overlaps(documents(spark, rows), benchmark(spark, items)).drop(
        "version"
    )
    expected = [
        (doc_id, item_id, *span)
        for doc_id, text in rows
        for item_id, item in items
        for span in brute_force_overlaps(text, item.split())
    ]
    assert 40 < len(expected) < 120
    assert collect_sorted(actual_df) == sorted_tuples(expected)


def test_overlap_cannot_span_two_documents(spark):
    words = generate_text(1, 14).split()
    halves_df = documents(
        spark, [(1, " ".join(words[:7])), (2, " ".join(words[7:]))], partitions=1
    )
    assert (
        find_overlaps(halves_df, benchmark(spark, [(1, " ".join(words))])).count() == 0
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    items = [
        (1, None),
        (2, ""),
        (None, generate_text(1, 20)),
        (3, generate_text(2, 15)),
        (3, generate_text(2, 15)),
        (4, generate_text(1599, 100)),
    ]
    contaminated = {
        generate_text(1, 60): (True, 1, None, 20),
        generate_text(2, 70): (True, 1, 3, 15),
        EDGE_CASE_ROWS[10][1]: (True, 1, 4, 100),
    }
    docs = documents(spark, EDGE_CASE_ROWS)
    expected = [
        (doc_id, *contaminated.get(text, (False, 0, None, 0)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted(
        flag_contaminated(docs, benchmark(spark, items))
    ) == sorted_tuples(expected)

    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert clean_df.columns == docs.columns
    assert collect_sorted(clean_df) == [
        row for row in collect_sorted(docs) if row[1] not in contaminated
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, generate_text(1, 20))]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, [(1, generate_text(1, 20))])
        ).count()
        == 0
    )


def test_rejects_seed_masks_that_could_miss_an_overlap():
    SeedScheme(13, 1, ("111111",))
    with pytest.raises(ValueError):
        SeedScheme(13, 1, ("1111111",))
