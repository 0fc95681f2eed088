"""Iterative graph algorithms for chains, hierarchies and connected components of any depth.

Each iteration doubles the distance covered, so the number of iterations is logarithmic in the depth. Every iteration
is staged, which truncates lineage and lets the job survive executor loss. Joins on a parent or neighbour use
`lookup_join`, so high-degree nodes do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import lookup_join, union_by_name
from loadbay.staging import stage, stage_with_metrics


def resolve_hierarchy(
    nodes: DataFrame, key: str, parent: str, sums: Sequence[str] = ()
) -> DataFrame:
    """Return each node's `root`, `depth` and subtree totals for the `sums` columns, which must be non-null.

    A node whose parent is null or unknown is a root. Nodes in or below a cycle get null for all of these.
    """
    # `above` is the ancestor exactly `stride` levels up. Once the root is reached, it becomes null and `root` is set.
    resolved_count = F.count("root")
    state, metrics = stage_with_metrics(
        _init_hierarchy_state(
            stage(nodes.select(key, parent, *sums)), key, parent, sums
        ),
        settled=resolved_count,
    )
    stride, prev_resolved_count = 1, 0
    while prev_resolved_count < metrics["settled"] < metrics["rows"]:
        prev_resolved_count = metrics["settled"]
        state, metrics = stage_with_metrics(
            _jump_pointers(state, key, sums, stride), settled=resolved_count
        )
        stride *= 2
    has_root = F.col("root").isNotNull()
    return state.select(
        key,
        "root",
        "depth",
        *[F.when(has_root, F.col(name)).alias(name) for name in sums],
    )


def _init_hierarchy_state(
    nodes: DataFrame, key: str, parent: str, sums: Sequence[str]
) -> DataFrame:
    parent_lookup = nodes.select(F.col(key).alias(parent), F.col(key).alias("above"))
    with_parent = nodes.filter(F.col(parent).isNotNull())
    without_parent = nodes.filter(F.col(parent).isNull())
    is_root = F.col("above").isNull()
    return union_by_name(
        [lookup_join(with_parent, parent_lookup, [parent], stored=True), without_parent]
    ).select(
        key,
        "above",
        F.when(is_root, F.col(key)).alias("root"),
        F.when(is_root, 0).alias("depth"),
        *sums,
    )


def _jump_pointers(
    state: DataFrame, key: str, sums: Sequence[str], stride: int
) -> DataFrame:
    """Point each node at its ancestor's ancestor and propagate its partial sums to the skipped ancestor."""
    unresolved_df = state.filter(F.col("above").isNotNull())
    ancestors = state.select(
        F.col(key).alias("above"), F.struct("above", "root", "depth").alias("_ancestor")
    )
    jumped_df = lookup_join(
        unresolved_df, ancestors, ["above"], "inner", stored=True
    ).select(
        key,
        "_ancestor.above",
        "_ancestor.root",
        (F.col("_ancestor.depth") + stride).alias("depth"),
        *sums,
    )
    next_state = jumped_df.unionByName(state.filter(F.col("above").isNull()))
    if not sums:
        return next_state
    propagated_sums = unresolved_df.select(F.col("above").alias(key), *sums)
    return (
        union_by_name([next_state, propagated_sums])
        .groupBy(key)
        .agg(
            *[F.max(name).alias(name) for name in ("above", "root", "depth")],
            *[F.sum(name).alias(name) for name in sums],
        )
    )


def build_ancestor_closure(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Build a closure table that pairs each `node` once with itself and every known `ancestor`. Handles cycles.

    The result grows with the depth, so use this only for shallow hierarchies such as a calendar.
    """
    self_pairs = nodes.select(F.col(key).alias("node"), F.col(key).alias("ancestor"))
    pairs, metrics = stage_with_metrics(
        self_pairs.union(nodes.select(key, parent).dropna()).distinct()
    )
    prev_pair_count = -1
    while metrics["rows"] > prev_pair_count:
        prev_pair_count = metrics["rows"]
        two_hop = lookup_join(
            pairs.toDF("node", "via"),
            pairs.toDF("via", "ancestor"),
            ["via"],
            "inner",
            stored=True,
        )
        pairs, metrics = stage_with_metrics(pairs.union(two_hop.drop("via")).distinct())
    return lookup_join(
        pairs, self_pairs.select("ancestor"), ["ancestor"], "left_semi"
    ).select("node", "ancestor")


def find_reachable_nodes(
    nodes: DataFrame, key: str, successor: str, start: str
) -> DataFrame:
    """Return the `key` of every node reachable from a `start` node by following `successor`. Handles cycles."""
    reached_count = F.count_if("reached")
    state, metrics = stage_with_metrics(
        nodes.select(
            key, F.col(successor).alias("ahead"), F.col(start).alias("reached")
        ),
        reached=reached_count,
    )
    prev_reached_count = 0
    while metrics["reached"] > prev_reached_count:
        prev_reached_count = metrics["reached"]
        next_hops = state.select(
            F.col(key).alias("ahead"), F.col("ahead").alias("_further")
        )
        targets = (
            state.filter("reached")
            .select(F.col("ahead").alias(key), F.lit(True).alias("_landed"))
            .distinct()
        )
        next_state = (
            lookup_join(state, next_hops, ["ahead"], stored=True)
            .join(targets, key, "left")
            .select(
                key,
                # Past the end of its chain, a node points at itself to avoid null-key skew in the next shuffle.
                F.coalesce("_further", key).alias("ahead"),
                F.coalesce("_landed", "reached").alias("reached"),
            )
        )
        state, metrics = stage_with_metrics(next_state, reached=reached_count)
    return state.filter("reached").select(key)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the two-column `edges` with its `component`, the minimum node it is connected to.

    The minimum nodes themselves are omitted. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), until every component is a star. Neither step increases
    the edge count.
    """
    high = F.greatest(*edges.columns)
    low = F.least(*edges.columns)
    links = stage(
        edges.filter(high != low)
        .select(high.alias("node"), low.alias("other"))
        .distinct()
    )
    while True:
        adjacency = links.union(links.select("other", "node"))
        neighbourhoods, metrics = stage_with_metrics(
            adjacency.groupBy("node").agg(
                F.least("node", F.min("other")).alias("least"),
                F.count("*").alias("degree"),
            ),
            tangled=F.count_if(
                (F.col("least") < F.col("node")) & (F.col("degree") > 1)
            ),
        )
        if not metrics["tangled"]:
            return links.withColumnRenamed("other", "component")
        links = stage(_small_star(stage(_large_star(links, neighbourhoods))))


def _large_star(links: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum node in that endpoint's neighbourhood."""
    min_neighbours = neighbourhoods.select(F.col("node").alias("other"), "least")
    joined_df = lookup_join(links, min_neighbours, ["other"], "inner", stored=True)
    return joined_df.select("node", F.col("least").alias("other")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    min_neighbours = links.groupBy("node").agg(F.min("other").alias("least"))
    src = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        lookup_join(links, min_neighbours, ["node"])
        .select(src.alias("node"), F.col("least").alias("other"))
        .distinct()
    )
