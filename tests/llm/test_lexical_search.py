import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from loadbay.llm.lexical_search import (
    Bm25,
    TopKHeaps,
    top_documents_per_item,
    merge_heaps,
    search,
)
from loadbay.llm.lexical_search_sql import TOP_DOCUMENTS_PER_ITEM
from loadbay.session import BROADCAST_BYTES
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    documents,
    random_prose,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows, data_folder, rows, settings

ITEM_SCHEMA = "item_id bigint, text string"


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def reference_search(records, items, top_k=20, k1=12, b=25):
    corpus = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text, *_ in records
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in corpus for term in term_freqs)
    total_terms = sum(tf.total() for _, tf in corpus)

    def score(term_freqs, query_terms):
        length_norm = 100 - b + b * term_freqs.total() * len(corpus) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(corpus) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in query_terms
            if term in term_freqs
        )

    for item_id, text in set(items):
        scored = [
            (doc_id, score(term_freqs, extract_terms(text)))
            for doc_id, term_freqs in corpus
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        yield from (
            (item_id, rank, *hit)
            for rank, hit in enumerate(scored[:top_k], 1)
            if hit[1] > 0
        )


def test_bm25_score_matches_manual_calculation(spark, frame):
    docs = documents(spark, make_document_rows(["Red red-fox", "hen", "?!"]))
    # Two documents contain four terms in total. The IDF of "red" is 1000 ln 2; the first document's length norm is 75 + 37.
    expected_score = 2 * 693 * (2 * 10**9 // (2000 + 12 * 112))
    assert rows(search(docs, frame([(7, "RED, red")], ITEM_SCHEMA))) == [
        (7, 1, 0, expected_score)
    ]


@pytest.mark.parametrize(("partitions", "broadcast_bytes"), [(1, 1 << 20), (13, 2048)])
def test_ranking_matches_reference_for_any_partitioning_and_broadcast_size(
    spark, frame, partitions, broadcast_bytes
):
    texts = [random_prose(seed, 3 + seed % 40) for seed in range(200)] + [
        random_prose(7, 10)
    ] * 100
    records = make_document_rows(Random(0).sample(texts, len(texts)))
    items = [(seed, random_prose(seed, 6)) for seed in range(10)]
    with settings(spark, {BROADCAST_BYTES.setting: broadcast_bytes}):
        hits = search(
            documents(spark, records).repartition(partitions),
            frame(items, ITEM_SCHEMA),
            5,
            Bm25(15, 75),
        )
    assert_rows(hits, reference_search(records, items, 5, 15, 75))


def test_handles_edge_cases_and_empty_inputs(spark, frame, odd_docs, no_docs):
    items = [
        (1, None),
        (2, ""),
        (3, "one TWO"),
        (3, "one TWO"),
        (3, "caf\xe9\xa0中文 \xc9 \xe9"),
    ]
    items += [
        (None, random_prose(1000, 30)),
        (4, random_prose(3000, 30)),
        (5, "unheard"),
    ]
    items += [(6, "x" * 200_000), (7, random_prose(5000, 50_000))]
    items_df = with_clashing_columns(frame(items, ITEM_SCHEMA))
    assert_rows(
        search(odd_docs, items_df, top=3), reference_search(EDGE_CASE_ROWS, items, 3)
    )
    for docs, queries in (
        (no_docs, items_df),
        (odd_docs, frame([], ITEM_SCHEMA)),
        (odd_docs, frame([(1, "?")], ITEM_SCHEMA)),
    ):
        hits = search(docs, queries)
        assert rows(hits) == [] and hits.columns == [
            "item_id",
            "rank",
            "doc_id",
            "score",
        ]


def test_heap_size_is_bounded_and_ties_keep_lowest_ids():
    heaps = TopKHeaps(items=2, top=3)
    for doc_ids in ([None, 9, 8, 7], [3, 50, 2], [None, 60]):
        heaps.offer(doc_ids, np.array([[5, 0]] * len(doc_ids)))
        assert [len(heap) for heap in heaps.heaps] == [3, 0]
    assert sorted(heaps.hits(0)["doc_id"].to_pylist()) == [2, 3, 7]


def test_merges_heaps_across_multiple_levels(frame):
    hits = [
        (heap % 2, 100 * heap + i, (heap * 7 + i) % 11, heap)
        for heap in range(30)
        for i in range(2)
    ]
    merged = merge_heaps(
        frame(hits, "item int, doc_id int, score int, heap int"),
        2,
        last_heap=29,
        at_once=3,
    )
    sorted_hits = sorted(hits, key=lambda hit: (-hit[2], hit[1]))
    top_hits = [
        [hit[:3] for hit in sorted_hits if hit[0] == item][:2] for item in (0, 1)
    ]
    assert_rows(
        merged,
        [
            (*hit, rank)
            for item_hits in top_hits
            for rank, hit in enumerate(item_hits, 1)
        ],
    )


def test_corpus_results_match_sql(spark):
    data_dir = data_folder("sf0.01")
    assert_matches_sql(
        top_documents_per_item(spark, data_dir), TOP_DOCUMENTS_PER_ITEM, data_dir
    )
