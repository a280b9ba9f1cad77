import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    collect_in_corpus_order,
    ascii_lower,
    generate_text,
    split_on_whitespace,
)
from tests.support import make_df, collect_sorted
from tillbook.llm import simhash
from tillbook.llm.components import find_component_roots


def signed(value):
    return value - (value >> 63 << 64)


def fingerprint(text, width=3):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize("width", [1, 5])
def test_fingerprints_match_brute_force(spark, width):
    actual_df = simhash.compute_fingerprints(
        documents(spark, EDGE_CASE_ROWS), width
    ).drop("version")
    assert collect_sorted(actual_df) == sorted_tuples(
        (doc_id, signed(fingerprint(text, width))) for doc_id, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(0, 256), (2, 256), (2, 16), (3, 64), (7, 128)]
)
def test_near_duplicate_pairs_match_brute_force_for_any_shard_size(
    spark, as_if_large, distance, shard_size
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 4)) for n in range(600)
    ]
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    expected = [
        sorted([signed(a), signed(b)])
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    fingerprints_df = make_df(
        spark, [(signed(fp),) for fp in fingerprints] * 2, "fingerprint long"
    )
    assert collect_sorted(
        simhash.find_near_duplicate_pairs(fingerprints_df, distance, shard_size)
    ) == sorted_tuples(expected)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((150, n) for n in range(100, 200))]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    expected = [
        (node, min(component))
        for node, component in reference_components(range(400), edges).items()
        if node != min(component)
    ]
    assert collect_sorted(
        find_component_roots(make_df(spark, edges, "a long, b long"))
    ) == sorted_tuples(expected)


def test_clusters_and_deduplicated_rows_match_brute_force(spark):
    near_duplicate_rows = [
        (100 + n, f"{generate_text(50, 600)} {generate_text(51, n // 2)}")
        for n in range(40)
    ]
    docs = documents(spark, EDGE_CASE_ROWS + near_duplicate_rows)
    rows = [
        (doc_id, text, fingerprint(text))
        for doc_id, text in collect_in_corpus_order(docs)
    ]
    fingerprints = {row[2] for row in rows}
    components = reference_components(
        fingerprints,
        [(a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 2],
    )
    representatives = {
        fp: next(row for row in rows if row[2] in components[fp]) for fp in fingerprints
    }
    assert max(map(len, components.values())) > 3

    actual_df = simhash.near_duplicate_groups(docs).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert collect_sorted(actual_df) == sorted_tuples(
        (doc_id, signed(fp), representatives[fp][0]) for doc_id, _, fp in rows
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df.select("doc_id", "text")) == sorted_tuples(
        {row[:2] for row in representatives.values()}
    )


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
