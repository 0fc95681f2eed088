from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from loadbay.llm import jaccard_join
from loadbay.llm.jaccard_join import cluster_similar_documents, similar_text_components
from loadbay.llm.token_groups import probe_group
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    documents,
    random_prose,
    read_stored_texts,
)
from tests.support import assert_rows, data_folder, rows


def reference_join(records, shingle_words, threshold_percent):
    """Compare all pairs and yield each row's ID, shingle count, component ID, component size and link count."""
    shingle_sets = []
    for _, text, *_ in records:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            set(
                zip(
                    *[
                        words[offset:]
                        for offset in range(min(shingle_words, len(words)))
                    ]
                )
            )
        )
    components = [{i} for i in range(len(shingle_sets))]
    degrees = [0] * len(shingle_sets)
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees[left], degrees[right], merged = (
                degrees[left] + 1,
                degrees[right] + 1,
                components[left] | components[right],
            )
            for i in merged:
                components[i] = merged
    for (doc_id, *_), shingles, component, degree in zip(
        records, shingle_sets, components, degrees
    ):
        ids = [records[i][0] for i in component if records[i][0] is not None]
        yield doc_id, len(shingles), min(ids, default=None), len(component), degree


def edited(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"w{rng.randrange(40)}"
        ] * rng.randint(len(words) < 2, 1)
    return " ".join(words)


def make_near_duplicates():
    """Generate near-duplicate rows through successive small edits, so many pairs fall near any similarity threshold."""
    rng, texts = Random(0), []
    for seed in range(12):
        variants = [
            random_prose(seed, 4 + 6 * seed)
            + " the same footer under every text" * (seed % 2)
        ]
        for _ in range(30):
            variants.append(edited(rng.choice(variants), rng, rng.randint(0, 2)))
        texts += variants
    return make_document_rows(rng.sample(texts, len(texts)))


@pytest.mark.parametrize(
    ("shingle_words", "percent", "group_tokens"),
    [(4, 85, 1), (2, 80, 600), (1, 30, 3000)],
)
def test_components_match_brute_force_for_any_group_size(
    spark, shingle_words, percent, group_tokens
):
    clusters = cluster_similar_documents(
        documents(spark, make_near_duplicates()),
        shingle_words,
        percent,
        group_tokens=group_tokens,
    )
    assert_rows(
        clusters,
        [
            row[:-1]
            for row in reference_join(make_near_duplicates(), shingle_words, percent)
        ],
    )


def test_link_counts_match_brute_force(spark, any_size):
    clusters = cluster_similar_documents(
        documents(spark, make_near_duplicates()),
        3,
        70,
        count_links=True,
        group_tokens=400,
    )
    assert_rows(clusters, reference_join(make_near_duplicates(), 3, 70))


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words[:count]) for count in (17, 20, 23, 28)] + [
        "Ab  cd",
        "aB\ncd",
        "\xc9",
        "\xe9",
    ]
    clusters = cluster_similar_documents(
        documents(spark, make_document_rows(texts)), 1, 85
    ).select("doc_id", "component_id")
    assert_rows(clusters, enumerate([0, 0, 0, 3, 4, 4, 6, 7]))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    expected = list(reference_join(EDGE_CASE_ROWS, 5, 80))
    assert_rows(cluster_similar_documents(odd_docs), [row[:-1] for row in expected])
    assert_rows(cluster_similar_documents(odd_docs, count_links=True), expected)
    assert rows(cluster_similar_documents(no_docs)) == []


def test_large_near_duplicate_cluster_probes_few_groups(spark, monkeypatch):
    words = random_prose(1, 200).split()
    candidate_counts = []
    original_candidates = jaccard_join._candidates
    texts = [
        " ".join([*words[: i % 200], f"own{i}", *words[i % 200 + 1 :]])
        for i in range(3000)
    ]

    def spy_candidates(*args):
        candidates = original_candidates(*args)
        candidate_counts.append(candidates.count())
        return candidates

    monkeypatch.setattr(jaccard_join, "_candidates", spy_candidates)
    clusters = cluster_similar_documents(
        documents(spark, make_document_rows(texts)), 4, 85, group_tokens=8000
    )
    assert rows(clusters.select("component_id", "component_size").distinct()) == [
        (0, 3000)
    ]
    assert 0 < sum(candidate_counts) < 3000


def test_group_is_pruned_for_query_that_fails_overlap_bound():
    members = pa.array(
        [
            {"node": 1, "copies": 3, "tokens": [1, 2, 3, 4]},
            {"node": 2, "copies": 1, "tokens": [5, 6]},
        ]
    )
    query_tokens = {10: [1, 2, 3, 4, 9], 11: [1, 2, 5, 6], 12: [1, 2, 8, 9]}
    queries = pa.array(
        [{"node": node, "tokens": tokens} for node, tokens in query_tokens.items()]
    )
    actual = pa.table(probe_group(queries, np.arange(1, 7), members, 80))
    assert_rows(actual, [(10, 10, 3), (11, 11, 0), (10, 1, 0)])


def test_corpus_results_match_brute_force(spark):
    expected = [
        row[:-1] for row in reference_join(list(read_stored_texts().items()), 4, 85)
    ]
    assert_rows(similar_text_components(spark, data_folder("sf0.01")), expected)
