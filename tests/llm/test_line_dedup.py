from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loadbay.llm.line_dedup import remove_duplicate_chunks, chunk_deduplicated_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    documents,
    random_paragraphs,
    read_stored_texts,
    with_clashing_columns,
)
from tests.support import assert_rows, data_folder, rows

RESULT_COLUMNS = ["doc_id", "text", "n_removed_chunks", "n_removed_lines"]


def reference_chunks(lines, window=2, radius=1):
    line_hashes = [xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = []
    for line_index in range(len(lines)):
        window_hash = 0
        for shift, line_hash in enumerate(
            line_hashes[max(0, line_index + 1 - window) : line_index + 1][::-1]
        ):
            window_hash ^= (line_hash << shift | line_hash >> 64 - shift) % 2**64
        rolling_hashes.append(window_hash - 2**64 * (window_hash >= 2**63))
    boundaries = [
        i + 1
        for i in range(radius, len(lines) - radius - 1)
        if min(rolling_hashes[i - radius : i])
        > rolling_hashes[i]
        <= min(rolling_hashes[i + 1 : i + 1 + radius])
    ]
    return [
        tuple(lines[start:end]) for start, end in pairwise([0, *boundaries, len(lines)])
    ]


def reference_deduplicate(texts, **chunking):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        retained, removed = [], []
        for chunk in reference_chunks(text.split("\n"), **chunking):
            (removed if chunk in seen and len(chunk) > 1 else retained).append(chunk)
            seen.add(chunk)
        yield doc_id, "\n".join(sum(retained, ())), len(removed), sum(map(len, removed))


def make_repetitive_texts():
    rng = Random(0)
    lines = ["a", "b", "", "c \xe9", "A", "a\r"]
    return ["\n".join(rng.choices(lines, k=rng.randint(1, 30))) for _ in range(150)]


@pytest.mark.parametrize("chunking", [{}, {"window": 3, "radius": 2}])
def test_results_match_sequential_reference(spark, any_size, chunking):
    texts = make_repetitive_texts()
    deduplicated = remove_duplicate_chunks(
        documents(spark, make_document_rows(texts)), **chunking
    )
    assert_rows(
        deduplicated.select(RESULT_COLUMNS),
        reference_deduplicate(dict(enumerate(texts)), **chunking),
    )


def test_corpus_results_match_sequential_reference(spark):
    assert_rows(
        chunk_deduplicated_texts(spark, data_folder("sf0.01")),
        reference_deduplicate(read_stored_texts()),
    )


def test_deduplicates_passage_at_any_offset_and_keeps_first_occurrence(spark):
    passage = random_paragraphs(50, 40, words=5)
    texts = [
        "\n".join(
            random_paragraphs(offset, offset)
            + passage
            + random_paragraphs(20 + offset, 2)
        )
        for offset in range(8)
    ]
    for doc_id, text in rows(
        remove_duplicate_chunks(documents(spark, make_document_rows(texts))).select(
            "doc_id", "text"
        )
    ):
        removed_lines = set(texts[doc_id].split("\n")) - set(text.split("\n"))
        assert removed_lines <= set(passage) and (
            len(removed_lines) >= 30 if doc_id else not removed_lines
        )


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    docs = documents(spark, make_document_rows(["a\nb", "c\nd", "c\nd", "a\nB"]))
    deduplicated = remove_duplicate_chunks(
        docs, line_hash=lambda line: F.length(line).cast("bigint")
    )
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(0, "a\nb"), (1, "c\nd"), (2, ""), (3, "a\nB")],
    )


def test_removes_chunks_from_every_duplicate_row_and_preserves_other_columns(
    spark, any_size
):
    original, duplicate = make_document_rows(["\n".join(random_paragraphs(1, 60))] * 2)
    deduplicated = remove_duplicate_chunks(
        with_clashing_columns(documents(spark, [original] + [duplicate] * 50))
    )
    assert_rows(
        deduplicated.select("doc_id", "text", F.size("_lane")),
        [(0, original[1], 1)] + [(1, "", 1)] * 50,
    )


def test_edge_cases_are_unchanged_except_null_id_duplicate(odd_docs, no_docs, any_size):
    duplicate_text = "\n".join(random_paragraphs(1, 6))
    deduplicated = remove_duplicate_chunks(odd_docs)
    expected = [
        (None, "", 6, 1) if row[:2] == (None, duplicate_text) else (*row[:2], 0, 1)
        for row in EDGE_CASE_ROWS
    ]
    assert_rows(
        deduplicated.select("doc_id", "text", "n_removed_lines", F.size("document")),
        expected,
    )
    assert rows(remove_duplicate_chunks(no_docs)) == []
