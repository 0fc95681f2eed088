"""Test histogram-based median splits against a reference that sorts the points at every node."""

from random import Random

import pytest
from pyspark.sql import functions as F

from loadbay.llm import kd_tree
from loadbay.llm.kd_tree import KdTree
from loadbay.llm.sharding import assign_shards
from loadbay.staging import stage
from tests.support import assert_rows, get_physical_plan, rows

POINT_SCHEMA = "weight int, coordinates array<double>, ties array<bigint>"


def reference_leaves(points, num_leaves, root_points=None, first_leaf=0):
    def axis_spread(subset, axis):
        values = [
            coordinates[axis] / 2
            for _, coordinates, _ in subset
            if coordinates[axis] is not None
        ]
        return max(values, default=0) - min(values, default=0)

    if num_leaves == 1 or not points:
        return [(tiebreakers[-1], first_leaf) for _, _, tiebreakers in points]
    root_points, left_leaves = root_points or points, num_leaves // 2
    axis = max(
        range(len(points[0][1])),
        key=lambda axis: axis_spread(points, axis)
        / (axis_spread(root_points, axis) or 1),
    )
    left = []
    right = []
    cumulative_weight = 0
    total_weight = sum(point[0] for point in points)
    for point in sorted(
        points,
        key=lambda point: (point[1][axis] is not None, point[1][axis] or 0, point[2]),
    ):
        (
            left
            if cumulative_weight + point[0] / 2
            < total_weight * (left_leaves / num_leaves)
            else right
        ).append(point)
        cumulative_weight += point[0]
    return reference_leaves(
        left, left_leaves, root_points, first_leaf
    ) + reference_leaves(
        right, num_leaves - left_leaves, root_points, first_leaf + left_leaves
    )


def assign_leaves(points, num_leaves):
    return (
        KdTree.fit(points, num_leaves)
        .with_leaves(points, "leaf")
        .select(F.element_at("ties", -1), "leaf")
    )


@pytest.mark.parametrize("bin_bits", [0, 16])
def test_splits_match_reference_with_nulls_outliers_and_ties(
    frame, monkeypatch, bin_bits
):
    monkeypatch.setattr(kd_tree, "_BIN_BITS_PER_PASS", bin_bits)
    rng = Random(1)
    ids = [-(2**63), -1, 0, 2**63 - 2, 2**63 - 1]
    extremes = [
        None,
        None,
        -1.7e308,
        -3.5,
        -0.0,
        0.0,
        5e-324,
        1.0,
        1.0,
        1.0,
        1.0000000000000002,
        1.7e308,
    ]
    points = [
        (
            rng.choice([1, 2, 30, 900]),
            [rng.choice(extremes), rng.choice([None, rng.gauss(0, 1) ** 9]), None],
            [rng.choice(ids), point_id],
        )
        for point_id in range(600)
    ]
    assert_rows(
        assign_leaves(stage(frame(points, POINT_SCHEMA).coalesce(2)), 11),
        reference_leaves(points, 11),
    )


def test_skewed_weights_or_too_few_points_produce_empty_leaves(frame):
    points = [(10**6, [2.0], [0]), (1, [1.0], [1]), (1, [3.0], [2])]
    assert_rows(
        assign_leaves(stage(frame(points, POINT_SCHEMA)), 9),
        reference_leaves(points, 9),
    )


def test_identical_points_need_few_passes_and_are_assigned_without_shuffle(
    spark, monkeypatch
):
    original_median_bins = kd_tree._median_bins
    passes = []
    monkeypatch.setattr(
        kd_tree,
        "_median_bins",
        lambda *args: passes.append(1) or original_median_bins(*args),
    )
    points = stage(
        spark.range(400_000).selectExpr(
            "1 AS weight", "array(7D) AS coordinates", "array(id) AS ties"
        )
    )
    assignments = assign_leaves(points, 4).toDF("id", "leaf")
    assert len(passes) <= 6 and "Exchange" not in get_physical_plan(assignments)
    assert not rows(assignments.filter("leaf <> id DIV 100000"))


def test_documents_with_string_ids_are_sharded_evenly(frame):
    docs = frame(
        [(f"page-{i}", "same", 1) for i in range(60)],
        "doc_id string, text string, x int",
    )
    assert_rows(
        assign_shards(docs, ["x"], shards=3).groupBy("shard").count(),
        [(shard, 20) for shard in range(3)],
    )
