"""Tests for reachability, hierarchies and connected components, using naive traversal as a reference."""

import random

from pyspark.sql import functions as F

from loadbay.operators import graphs
from loadbay.session import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.support import LOW_THRESHOLD_SETTINGS, assert_rows, rows, settings

# Covers a deep chain, a high-degree node, a missing parent, a self-loop, and a node leading into a cycle.
PARENTS = {
    0: None,
    **{node: node - 1 for node in range(1, 40)},
    **dict.fromkeys(range(40, 70), 5),
}
PARENTS |= {70: 999, 71: 70, 72: 72, 73: 74, 74: 75, 75: 73, 76: 73}


def get_ancestor_path(node):
    """Return the path from a node through its known ancestors, and whether it ends at a root rather than a cycle."""
    path = []
    while node in PARENTS and node not in path:
        path.append(node)
        node = PARENTS[node]
    return path, node not in path


def test_resolve_hierarchy_computes_roots_depths_and_subtree_sums(frame):
    nodes_df = frame(
        [(node, parent, node) for node, parent in PARENTS.items()],
        "id int, parent int, weight bigint",
    )

    def get_expected_row(node):
        path, is_rooted = get_ancestor_path(node)
        subtree_sum = sum(
            other for other in PARENTS if node in get_ancestor_path(other)[0]
        )
        return (
            (node, path[-1], len(path) - 1, subtree_sum)
            if is_rooted
            else (node, None, None, None)
        )

    assert_rows(
        graphs.resolve_hierarchy(nodes_df, "id", "parent", ["weight"]),
        map(get_expected_row, PARENTS),
    )


def test_resolve_hierarchy_terminates_without_roots(frame):
    hierarchy_df = graphs.resolve_hierarchy(
        frame([(1, 2), (2, 1)], "id int, parent int"), "id", "parent"
    )
    assert_rows(hierarchy_df, [(1, None, None), (2, None, None)])


def test_ancestor_closure_lists_each_pair_once(frame, any_size):
    closure_df = graphs.build_ancestor_closure(
        frame(list(PARENTS.items()), "id int, parent int"), "id", "parent"
    )
    assert_rows(
        closure_df,
        [
            (node, ancestor)
            for node in PARENTS
            for ancestor in get_ancestor_path(node)[0]
        ],
    )


def test_reachability_follows_paths_into_cycles(frame, any_size):
    nodes_df = frame(
        [(*edge, edge[0] in (33, 76)) for edge in PARENTS.items()],
        "id int, next int, starts boolean",
    )
    reachable_df = graphs.find_reachable_nodes(nodes_df, "id", "next", "starts")
    assert_rows(
        reachable_df,
        [(node,) for start in (33, 76) for node in get_ancestor_path(start)[0]],
    )


def test_connected_components_of_shuffled_path_star_and_cycle(frame, any_size):
    path = random.Random(3).sample(range(60), 60)
    star = range(100, 130)
    cycle = [201, 203, 200, 202]
    edges = [
        *zip(path, path[1:]),
        *[(129, node) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
        (300, 300),
    ]
    expected = [
        (node, min(nodes))
        for nodes in (path, star, cycle)
        for node in nodes
        if node != min(nodes)
    ]
    assert_rows(
        graphs.connected_components(frame(edges + edges[:5], "a int, b int")), expected
    )


def test_high_degree_node_does_not_cause_partition_skew(spark, monkeypatch):
    original_join = graphs.lookup_join
    max_partition_shares = []

    def join_and_record_skew(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        partition_sizes = [
            size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
        max_partition_shares.append(max(partition_sizes) / sum(partition_sizes))
        return joined_df

    monkeypatch.setattr(graphs, "lookup_join", join_and_record_skew)
    star_df = spark.range(4000).select(
        "id", F.when(F.col("id") != 2000, 2000).cast("bigint").alias("hub")
    )
    skew_settings = {
        "spark.sql.adaptive.enabled": "false",
        HOT_KEY_ROWS.setting: 200,
        BROADCAST_BYTES.setting: 0,
    }
    with settings(spark, LOW_THRESHOLD_SETTINGS | skew_settings):
        assert (
            graphs.resolve_hierarchy(star_df, "id", "hub").filter("root = 2000").count()
            == 4000
        )
        assert (
            graphs.connected_components(star_df).filter("component = 0").count() == 3999
        )
        assert (join_count := len(max_partition_shares)) >= 4
        assert graphs.build_ancestor_closure(star_df, "id", "hub").count() == 7999
        assert len(max_partition_shares) == join_count + 2
        assert (
            graphs.find_reachable_nodes(
                star_df.withColumn("starts", F.col("id") == 7), "id", "hub", "starts"
            ).count()
            == 2
        )
    assert (
        len(max_partition_shares) == join_count + 4
        and max(max_partition_shares) < 1 / 3
    )


def test_empty_graph_has_no_components(frame):
    assert not rows(graphs.connected_components(frame([], "a int, b int")))
