import re
from collections import Counter

import numpy as np
import pytest

from loadbay.llm.mixing import (
    curriculum_mix,
    mix_sources,
    plan_mix,
    build_ramp_schedules,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, stored, split_words
from tests.support import assert_rows, data_folder, get_physical_plan, rows, settings

SCHEDULE_SCHEMA = "source string, weights array<double>"


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3.0 * source_sizes[source]
            del weights[source]


def assert_meets_targets(mixed, records):
    """Assert that each source's sampled word count is within half its longest document of the target.

    `mixed` has columns (doc_id, source, size, source_size, target, taken); `records` holds (doc_id, text, source) tuples.
    """
    source_sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for _, text, source in records:
        source_sizes[source] += len(split_words(text))
    targets = reference_targets(source_sizes)
    expected = [
        (doc_id, source, len(split_words(text)), source_sizes[source], targets[source])
        for doc_id, text, source in records
    ]
    assert_rows(mixed.drop_columns("taken"), expected)
    for _, source, size, _, _, word_count in rows(mixed):
        assert word_count in (0, size, 2 * size, 3 * size)
        sampled_words[source], max_doc_sizes[source] = sampled_words[
            source
        ] + word_count, max(max_doc_sizes[source], size)
    assert all(
        abs(sampled_words[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


def make_equal_size_documents(spark, **counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark,
        [
            (doc_id, "two words", "en", source, 9)
            for doc_id, source in enumerate(sources)
        ],
    )


def test_corpus_mix_meets_targets_and_is_deterministic(spark):
    mixed = curriculum_mix(spark, data_folder("sf0.01")).toArrow()
    records = [
        (row["doc_id"], row["text"], row["source"]) for row in stored("documents")
    ]
    assert_meets_targets(
        mixed.select(["doc_id", "source", "size", "source_size", "target", "taken"]),
        records,
    )
    assert rows(curriculum_mix(spark, data_folder("sf0.01"))) == rows(mixed)


def test_cumulative_source_counts_follow_schedules(spark, frame, any_size):
    schedules = {
        "fading": [4.0, 0.0],
        "late": [0.0, 0.0, 0.0, 6.0, 4.0],
        "steady": [2.0],
    }
    docs = make_equal_size_documents(spark, fading=300, late=100, steady=200)
    mixed = rows(
        mix_sources(
            docs, plan_mix(docs, frame(schedules.items(), SCHEDULE_SCHEMA))
        ).select("position", "source")
    )
    assert [position for position, _ in mixed] == sorted(
        position for position, _ in mixed
    )
    for source, weights in schedules.items():
        for progress in np.linspace(0.1, 1, 10):
            grid = np.linspace(0, progress, 2001)
            expected_count = 100 * np.trapezoid(
                np.interp(grid, np.linspace(0, 1, len(weights)), weights), grid
            )
            actual_count = sum(
                row_source == source and position < progress
                for position, row_source in mixed
            )
            assert actual_count == pytest.approx(expected_count, abs=0.51)


def test_excludes_sources_without_positive_weight_and_caps_epochs(spark, frame):
    docs = make_equal_size_documents(spark, a=2, b=50, c=50, d=50)
    schedules = frame(
        [("a", [1.0]), ("b", [None, -1.0]), ("c", None), ("gone", [9.0])],
        SCHEDULE_SCHEMA,
    )
    mixed = mix_sources(docs, plan_mix(docs, schedules))
    assert_rows(
        mixed.select("doc_id", "epoch"),
        [(doc_id, epoch) for doc_id in (0, 1) for epoch in range(3)],
    )


def test_texts_are_shuffled_once_for_join_and_once_for_sort(odd_docs, as_if_large):
    plan = get_physical_plan(
        mix_sources(odd_docs, plan_mix(odd_docs, build_ramp_schedules(odd_docs)))
    )
    # The first shuffle carries the texts in aggregation buffers, named `first` and `valueSet` in the physical plan.
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange\nInput .*\b(text|valueSet)#", plan, re.MULTILINE
            )
        )
        == 2
    )


@pytest.mark.parametrize(("ranges", "copies"), [(1, 1), (40, 1), (8, 5), (8, 60)])
def test_single_shuffle_routing_produces_planned_order(spark, ranges, copies):
    sources = ["large"] * 7 + ["small", "tiny", None]
    records = [
        (doc_id, "word " * (1 + doc_id % 7), "en", sources[doc_id % 10], 0)
        for doc_id in range(400)
    ]
    records += [(None, f"form {i % 2}", "en", "tiny", 0) for i in range(copies)]
    docs = documents(spark, records)
    plan = plan_mix(docs, build_ramp_schedules(docs), seed=11)
    planned_samples = rows(plan.selectExpr("doc_id", "source", "posexplode(positions)"))
    planned_samples.sort(
        key=lambda sample: (sample[3], sample[0] is None, sample[0] or 0)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(ranges)}):
        mixed = mix_sources(docs, plan)
        text_shuffles = re.findall(
            r"^\(\d+\) Exchange\nInput .*\b(text|valueSet)#",
            get_physical_plan(mixed),
            re.MULTILINE,
        )
        actual = rows(mixed)
    assert mixed.columns == [*docs.columns, "epoch", "position"]
    assert [(row[0], row[3], *row[5:]) for row in actual] == planned_samples
    assert {row[:5] for row in actual} <= set(records)
    assert len(text_shuffles) == (2 if copies == 60 else 1)


def test_edge_cases_meet_targets_and_empty_input_returns_no_rows(odd_docs, no_docs):
    plan = plan_mix(odd_docs, build_ramp_schedules(odd_docs))
    plan_stats = plan.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
    )
    assert_meets_targets(
        plan_stats.toArrow(), [(row[0], row[1], row[3]) for row in EDGE_CASE_ROWS]
    )
    mixed = mix_sources(odd_docs, plan)
    assert_rows(
        mixed.select("doc_id", "epoch", "position"),
        rows(plan.selectExpr("doc_id", "posexplode(positions)")),
    )
    assert set(
        rows(mixed.select("doc_id", "text", "lang", "source", "n_chars"))
    ) <= set(EDGE_CASE_ROWS)
    assert (
        rows(mix_sources(no_docs, plan_mix(no_docs, build_ramp_schedules(no_docs))))
        == []
    )
