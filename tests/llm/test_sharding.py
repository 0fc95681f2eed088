import zlib
from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest

from loadbay.llm.sharding import assign_shards, shard_placement, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, read_stored_texts
from tests.support import assert_rows, data_folder, rows


def reference_tree(points, n_leaves, root=None, first_shard=0):
    """Assign each (doc_id, size, x, y) point a shard and slot using a size-weighted k-d tree."""

    def axis_range(subset, axis):
        return max(point[axis] for point in subset) - min(
            point[axis] for point in subset
        )

    if n_leaves == 1 or not points:
        return [
            (point[0], first_shard, slot) for slot, point in enumerate(sorted(points))
        ]
    root, mid = root or points, n_leaves // 2
    axis = max(
        (2, 3), key=lambda axis: axis_range(points, axis) / axis_range(root, axis)
    )
    left = []
    right = []
    cumulative_size = 0
    total_size = sum(point[1] for point in points)
    for point in sorted(points, key=lambda point: (point[axis], point[0])):
        (
            left
            if cumulative_size + point[1] / 2 < total_size * (mid / n_leaves)
            else right
        ).append(point)
        cumulative_size += point[1]
    return reference_tree(left, mid, root, first_shard) + reference_tree(
        right, n_leaves - mid, root, first_shard + mid
    )


def assert_balanced(placement, shards):
    slots, sizes = defaultdict(list), Counter()
    for size, shard, slot in placement:
        slots[shard].append(slot)
        sizes[shard] += size
    assert set(slots) <= set(range(shards)) and all(
        sorted(ids) == list(range(len(ids))) for ids in slots.values()
    )
    assert all(
        abs(sizes[shard] - sizes.total() / shards) <= max(placement)[0]
        for shard in range(shards)
    )


def test_shard_assignment_matches_reference_kd_tree(frame, any_size):
    rng = Random(0)
    points = [
        (key, rng.randint(16, 400), rng.random() ** 3, rng.choice([1, 1, 5, 90]))
        for key in range(300)
    ]
    records = [(key, "x" * (size - 16), x, y) for key, size, x, y in points]
    docs = frame(records, "doc_id int, text string, x double, y int")
    assert_rows(
        assign_shards(docs, ["x", "y"], shards=7).select("doc_id", "shard", "slot"),
        reference_tree(points, 7),
    )


def test_shards_meet_target_size_with_duplicates_nulls_and_non_finite_values(frame):
    values = [
        (float("nan"), None),
        (float("inf"), date(2024, 1, 1)),
        (None, date(2020, 1, 1)),
        (1.0, None),
    ]
    docs = frame(
        [(1, "\xe9\xe9", *value) for value in values * 25],
        "doc_id int, text string, x double, day date",
    )
    shard_sizes = (
        assign_shards(docs, ["x", "day"], target_bytes=500).groupBy("shard").sum("size")
    )
    assert_rows(shard_sizes, [(shard, 500) for shard in range(4)])


def test_edge_case_rows_are_all_assigned_and_written_in_slot_order(
    spark, odd_docs, tmp_path
):
    placement = assign_shards(odd_docs, ["source", "n_chars", "a.b"], shards=3)
    assert_balanced(rows(placement.select("size", "shard", "slot")), 3)
    write_shards(odd_docs, placement, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(
        written.select("doc_id", "text", "lang", "source", "n_chars"), EDGE_CASE_ROWS
    )
    assert_rows(
        written.select("doc_id", "shard", "slot"),
        rows(placement.select("doc_id", "shard", "slot")),
    )
    file_positions = rows(
        written.select("_metadata.file_path", "_metadata.row_index", "shard", "slot")
    )
    assert sorted(file_positions) == sorted(file_positions, key=lambda row: row[2:])


def test_empty_input_has_no_shards_and_invalid_sizing_options_raise(no_docs):
    assert rows(assign_shards(no_docs, ["source"], target_bytes=10)) == []
    for options in {}, {"shards": 0}, {"shards": 2, "target_bytes": 10}:
        with pytest.raises(ValueError):
            assign_shards(no_docs, ["source"], **options)


def test_corpus_is_split_into_forty_balanced_shards(spark):
    placement = shard_placement(spark, data_folder("sf0.01")).toArrow()
    assert_balanced(rows(placement.select(["size", "shard", "slot"])), 40)
    encoded = {doc_id: text.encode() for doc_id, text in read_stored_texts().items()}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded.items()
    ]
    assert_rows(placement.drop_columns(["shard", "slot"]), expected)
