import re
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from loadbay.llm.pigeonhole import (
    ProbePlan,
    unpack_bits,
    choose_part_count,
    optimise_thresholds,
    group_correlated_bits,
    find_spanning_edges,
)
from loadbay.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_components,
)
from tests.llm.corpus import EDGE_CASE_ROWS, read_stored_texts, split_words
from tests.support import assert_rows, data_folder, rows


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def signed(value):
    return value - 2**64 * (value >= 2**63)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def components(nodes, edges):
    component_of = {node: {node} for node in nodes}
    for left, right in edges:
        if component_of[left] is not component_of[right]:
            component_of[left] |= component_of[right]
            component_of.update(dict.fromkeys(component_of[right], component_of[left]))
    return component_of


def reference_components(fingerprints, distance=3):
    distinct = set(fingerprints)
    return components(
        distinct,
        [
            pair
            for pair in combinations(distinct, 2)
            if hamming_distance(*pair) <= distance
        ],
    )


def make_skewed_fingerprints():
    """Generate fingerprint chains with 1-5 bit flips per step, plus a dense cluster holding a third of all values."""
    rng, values = Random(0), set()
    for _ in range(100):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 22)
    values |= {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(1, 6)))
        for _ in range(300)
    }
    return sorted(map(signed, values | {0, 1, 2**63, 2**64 - 1}))


@pytest.mark.parametrize(
    ("distance", "parts", "tile"),
    [(3, None, 512), (3, 3, 8), (3, 2, 4), (0, None, 512), (5, 4, 16)],
)
def test_spanning_edges_yield_same_components_as_brute_force(
    frame, distance, parts, tile
):
    values = make_skewed_fingerprints()
    edges = rows(
        find_spanning_edges(
            frame([(value,) for value in values], "fingerprint bigint"),
            distance,
            parts,
            tile,
        )
    )
    assert components(values, edges) == reference_components(values, distance)


def test_dense_cluster_is_connected_without_emitting_all_pairs(frame):
    edges = rows(
        find_spanning_edges(
            frame([(value,) for value in range(2048)], "fingerprint bigint"), 3
        )
    )
    assert len(components(range(2048), edges)[0]) == 2048
    assert len(edges) < 2048 * (11 + 55 + 165) / 2 / 10


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    for query_costs, thresholds in zip(
        costs.transpose(2, 0, 1), optimise_thresholds(costs).T
    ):
        feasible = [
            choice
            for choice in product(range(-1, 4), repeat=3)
            if sum(choice) == 3 - 3 + 1
        ]
        assert tuple(thresholds) == min(
            feasible, key=lambda choice: query_costs[range(3), np.add(choice, 1)].sum()
        )


def test_part_count_decreases_only_when_bucket_cost_exceeds_probe_cost():
    assert [
        choose_part_count(count, 3)
        for count in (0, 2 * 10**6, 5 * 10**7, 5 * 10**8, 5 * 10**10)
    ] == [4, 4, 4, 3, 2]
    assert choose_part_count(10**6, 0) == 1


def test_correlated_bits_share_a_part_that_is_not_probed_for_frequent_values(frame):
    rng = Random(1)
    correlated_bits = list(range(0, 64, 4))
    mask = sum(1 << bit for bit in correlated_bits)
    values = np.array(
        [
            signed(rng.getrandbits(64) & ~mask | mask * rng.getrandbits(1))
            for _ in range(4000)
        ]
    )
    bits = unpack_bits(values).astype(float)
    assert (
        sorted(group_correlated_bits(bits.T @ bits / len(bits), 4)[0])
        == correlated_bits
    )
    plan = ProbePlan.fit(
        frame([(value,) for value in values.tolist()], "fingerprint bigint"), 3
    )
    assert {
        (row[0], *sorted(row[1:])) for row in optimise_thresholds(plan.costs(values)).T
    } == {(-1, 0, 0, 1)}


def test_corpus_components_match_brute_force(spark):
    hashes = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_stored_texts().items()
    }
    groups = reference_components(hashes.values())
    members = {
        key: [other for other, other_fp in hashes.items() if other_fp in groups[fp]]
        for key, fp in hashes.items()
    }
    expected = [
        (key, f"{fp:016x}", min(members[key]), len(members[key]))
        for key, fp in hashes.items()
    ]
    assert_rows(near_duplicate_components(spark, data_folder("sf0.01")), expected)


def test_edge_case_fingerprints_match_reference_and_dedup_keeps_one_row_per_component(
    odd_docs, no_docs
):
    expected = [
        (row[0], signed(reference_fingerprint(row[1]))) for row in EDGE_CASE_ROWS
    ]
    assert_rows(
        find_near_duplicates(odd_docs).select("doc_id", "fingerprint"), expected
    )
    representatives = [
        EDGE_CASE_ROWS[index] for index in (0, 4, 5, 6, 8, 9, 10, 12, 13, 14)
    ]
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text", "lang", "source", "n_chars"),
        representatives,
    )
    assert rows(drop_near_duplicates(no_docs)) == []
