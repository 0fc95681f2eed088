import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadbay.llm import fill_in_middle as fim
from loadbay.llm.fill_in_middle_sql import FIM_TRANSFORMED_TEXTS
from loadbay.llm.roaring import (
    CONTAINER_CAPACITY,
    ArrayContainer,
    BitmapContainer,
    RoaringSet,
    RunContainer,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_rows, documents
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_folder,
    get_physical_plan,
    rows,
)

RESULT_COLUMNS = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
UNIT_PATTERNS = {
    fim.code_points: r"(?s).",
    fim.words: r"(?a)\S+\s*|\s+",
    fim.lines: r"[^\n]*\n|[^\n]+",
}


def reference_result(doc_id, text, units=fim.code_points, seed=1):
    text = text or ""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    segments = re.findall(UNIT_PATTERNS[units], text)
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(segments), "plain", None, None, text
    start, end = sorted(draw % (len(segments) + 1) for draw in draws[:2])
    prefix, middle, suffix = (
        "".join(part)
        for part in (segments[:start], segments[start:end], segments[end:])
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if draws[3] % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return (
        doc_id,
        len(segments),
        form,
        len(prefix),
        len(middle),
        f"{context}<M>{middle}",
    )


def assert_round_trip(transformed, sentinels=fim.SentinelTokens()):
    restored_text = fim.restore_text(F.col("output"), F.col("form"), sentinels)
    assert (
        transformed.filter(
            ~restored_text.eqNullSafe(F.coalesce("text", F.lit("")))
        ).count()
        == 0
    )


def test_rank_and_select_match_reference_for_all_container_types():
    rng = np.random.default_rng(0)
    chunk_masks = [
        rng.random(CONTAINER_CAPACITY) < density
        for density in (0.01, 0, 0.5, 1, 0.999, 0, 0.07)
    ] + [rng.random(30_001) < 0.5]
    mask = np.concatenate(chunk_masks)
    members = np.flatnonzero(mask)
    roaring = RoaringSet.of(mask)
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
        BitmapContainer,
    ]
    assert list(map(type, roaring.containers)) == expected_types
    assert (roaring.select(np.arange(len(members))) == members).all()
    assert (roaring.rank(members) == np.arange(len(members))).all()


@pytest.mark.parametrize("units", UNIT_PATTERNS)
def test_random_texts_match_reference_and_round_trip(spark, units):
    rng = Random(0)
    alphabet = ["a", " ", "\n", "\xe9", "中", "\U0001f600", "<", ">", "P", "<S", "M>"]
    records = make_document_rows(
        [
            "".join(rng.choices(alphabet, k=length))
            for length in [*range(12)] * 60 + [90_000] * 12
        ]
    )
    transformed = fim.fill_in_middle(
        documents(spark, records).repartition(2), seed=5, units=units
    )
    expected = [
        reference_result(doc_id, text, units, 5) for doc_id, text, *_ in records
    ]
    assert_rows(transformed.select(RESULT_COLUMNS), expected)
    assert {form for _, _, form, *_ in expected} == {"plain", "psm", "spm"}
    assert_round_trip(transformed)


def test_long_unicode_texts_split_on_code_point_boundaries(spark):
    records = make_document_rows(
        [
            chars * 150_000
            for chars in ("a", "\xe9", "a中", "\U0001f600", "plain words \xe9")
        ]
    )
    transformed = fim.fill_in_middle(documents(spark, records))
    assert_rows(
        transformed.select(RESULT_COLUMNS),
        [reference_result(doc_id, text) for doc_id, text, *_ in records],
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    docs = odd_docs.withColumns(
        dict.fromkeys(["n", "form", "output", "first_cut", "draws"], F.lit("extra"))
    )
    transformed = fim.fill_in_middle(docs)
    assert_rows(
        transformed.select(RESULT_COLUMNS),
        [reference_result(doc_id, text) for doc_id, text, *_ in EDGE_CASE_ROWS],
    )
    assert sorted(transformed.columns) == sorted({*docs.columns, *RESULT_COLUMNS})
    assert set(rows(transformed.select("first_cut", "draws"))) == {("extra", "extra")}
    assert_round_trip(transformed)
    assert "Exchange" not in get_physical_plan(transformed)
    assert rows(fim.fill_in_middle(no_docs).select(RESULT_COLUMNS)) == []


def test_accepts_custom_sentinels_and_rejects_overlapping_ones(spark):
    sentinels = fim.SentinelTokens("[before]", "[after]", "[gap]")
    docs = documents(spark, make_document_rows(["a <P> b [gap"] * 30 + ["a [gap] b"]))
    transformed = fim.fill_in_middle(docs, percent=100, markers=sentinels)
    assert rows(transformed.filter("form = 'plain'").select("doc_id")) == [(30,)]
    assert_round_trip(transformed, sentinels)
    for overlapping_tokens in (
        ("##", "<S>", "<M>"),
        ("<P>", "<P>", "<M>"),
        ("<P>", ">S", "<M>"),
        ("<P>", "P", "<M>"),
    ):
        with pytest.raises(ValueError, match="overlap"):
            fim.SentinelTokens(*overlapping_tokens)


def test_corpus_results_match_sql(spark):
    assert_matches_sql(
        fim.fim_transformed_texts(spark, data_folder("sf0.01")),
        FIM_TRANSFORMED_TEXTS,
        data_folder("sf0.01"),
    )
