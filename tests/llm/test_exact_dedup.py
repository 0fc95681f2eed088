import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from loadbay.llm.exact_dedup import (
    exact_duplicate_groups,
    find_exact_duplicates,
    merge_runs,
)
from loadbay.llm.exact_dedup_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_rows, documents
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_folder,
    get_physical_plan,
    rows,
)


def reference_groups(records):
    groups = defaultdict(list)
    for doc_id, text, *_ in records:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        yield from ((doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids))


def make_duplicate_rows():
    rng = Random(0)
    texts = [
        "".join(rng.choices("aA \t\n\x0b\xa0", k=rng.randint(0, 5))) for _ in range(400)
    ] + ["hot"] * 200
    return make_document_rows(rng.sample(texts, len(texts)))


@pytest.mark.parametrize(("partitions", "levels_per_round"), [(1, 3), (11, 1), (19, 2)])
def test_groups_match_reference_for_any_merge_tree(spark, partitions, levels_per_round):
    docs = documents(spark, make_duplicate_rows()).repartition(partitions, "doc_id")
    assert_rows(
        find_exact_duplicates(docs, levels_per_round).drop("digest"),
        reference_groups(make_duplicate_rows()),
    )


def test_digest_collisions_do_not_merge_distinct_texts(spark):
    duplicates = find_exact_duplicates(
        documents(spark, make_duplicate_rows()),
        digest=lambda text: F.unhex(F.hex(F.crc32(text) % 3)),
    )
    assert_rows(duplicates.drop("digest"), reference_groups(make_duplicate_rows()))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, any_size):
    assert_rows(
        find_exact_duplicates(odd_docs).drop("digest"), reference_groups(EDGE_CASE_ROWS)
    )
    assert rows(find_exact_duplicates(no_docs)) == []


def test_corpus_results_match_sql(spark):
    assert_matches_sql(
        exact_duplicate_groups(spark, data_folder("sf0.01")),
        EXACT_DUPLICATE_GROUPS,
        data_folder("sf0.01"),
    )


def test_merge_uses_logarithmic_rounds_and_no_single_partition_shuffle(frame):
    entries = frame([(0, b"a", 1)], "rank int, digest binary, identifier bigint")
    plan = get_physical_plan(
        merge_runs(entries, ["digest"], last_rank=4095, levels_per_round=3)
    )
    assert len(re.findall(r"hashpartitioning\(rank#\d+, range#", plan)) == 4
    assert not re.search("SinglePartition|Python|Arrow", plan)
