"""A k-d tree over materialized, weighted points, split at exact weighted medians computed without sorting.

All nodes of a level are split together. Each pass over the points builds a weighted histogram per node and narrows the
node's search range to the median bin, until that bin holds a single point. Points are never shuffled or rewritten:
each pass assigns them to nodes by traversing the current tree. Only histogram bins are shuffled, and only a few values
per node and axis are collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.documents import lists_to_matrix

_LEAST = np.iinfo(np.int64).min
_GREATEST = np.iinfo(np.int64).max

# Each pass divides about 2**16 bins among its histograms, with a minimum of 2**4 per histogram.
_BIN_BITS_PER_PASS = 16
_FEWEST_BIN_BITS = 4


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored level by level. Node n has children 2n and 2n + 1.

    `levels` holds each node's split axis and pivot (the smallest key assigned to its right child).
    `leaves` holds the number of leaves that each node below the last level still has to be split into.
    """

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame, num_leaves: int) -> KdTree:
        """Partition the materialized `points` into `num_leaves` leaves of nearly equal weight.

        Each point has a positive integer `weight`, finite or null `coordinates`, and `ties`: integer tie-breakers for
        equal coordinates, the last of which is unique. A point is assigned to the side that holds the midpoint of its
        weight. Axes have different units, so node widths are normalized by the width of the full dataset. Each node is
        split on its widest axis, the first one in case of a tie.
        """
        tree = cls([], np.array([num_leaves]))
        sample = points.select("coordinates", "ties").first()
        if sample is None:
            return tree
        num_axes = len(sample.coordinates)
        key_length = 1 + len(sample.ties)
        extents = np.tile([_LEAST, _GREATEST], (1, num_axes, 1))
        root_widths = None
        while tree.leaves.max() > 1:
            searches = _MedianSearches(points, tree, extents, key_length)
            extents, widths = searches.survey()
            root_widths = widths[0] if root_widths is None else root_widths
            split_axes = np.divide(
                widths, root_widths, out=np.zeros_like(widths), where=root_widths > 0
            ).argmax(axis=1)
            child_leaves = np.column_stack(
                [tree.leaves // 2, tree.leaves - tree.leaves // 2]
            )
            tree = cls(
                [*tree.levels, (split_axes, searches.pivots(split_axes))],
                child_leaves.ravel(),
            )
            extents = extents.repeat(2, axis=0)
        return tree

    def descend(self, keys: np.ndarray) -> np.ndarray:
        """Traverse the tree and return each point's node index below the last level."""
        rows = np.arange(len(keys))
        nodes = np.zeros(len(keys), np.int64)
        for axes, pivots in self.levels:
            key = keys[rows, axes[nodes]]
            pivot = pivots[nodes]
            first_diff = (key != pivot).argmax(axis=1)
            nodes = 2 * nodes + (key[rows, first_diff] >= pivot[rows, first_diff])
        return nodes

    def with_leaves(self, points: DataFrame, name: str) -> DataFrame:
        """Add column `name` with each point's zero-based leaf index, numbered from left to right."""
        broadcast_tree = points.sparkSession.sparkContext.broadcast(
            (self, np.cumsum(self.leaves) - self.leaves)
        )

        def find_leaf(coordinates: pa.Array, ties: pa.Array) -> pa.Array:
            tree, leaf_offsets = broadcast_tree.value
            return pa.array(
                leaf_offsets[tree.descend(_build_sort_keys(coordinates, ties))],
                pa.int32(),
            )

        return points.withColumn(
            name, F.arrow_udf(find_leaf, "int")("coordinates", "ties")
        )


class _MedianSearches:
    """State of the weighted median searches, one per node and axis.

    The median is among the `rows` points with keys between `low` and `high`. `inside` is their total weight, and
    `before` and `after` are the weights of the node's points on either side. `share` is the fraction of the node's
    weight to assign to the left child.
    """

    def __init__(
        self, points: DataFrame, tree: KdTree, extents: np.ndarray, key_length: int
    ) -> None:
        self.points = points
        self.tree = tree
        self.axes = extents.shape[1]
        self.share = (tree.leaves // 2 / np.maximum(tree.leaves, 1)).repeat(self.axes)
        self.low, self.high = (
            np.full((len(self.share), key_length), bound)
            for bound in (_LEAST, _GREATEST)
        )
        self.low[:, 0], self.high[:, 0] = extents.reshape(-1, 2).T
        self.rows, self.before, self.inside, self.after = np.zeros(
            (4, len(self.share)), np.int64
        )

    def survey(self) -> tuple[np.ndarray, np.ndarray]:
        """Narrow all searches once. Return each node's key extents and its half-widths, which exclude nulls."""
        median_bins = self._narrow(self.share > 0)
        search_ids, mins, non_null_mins, maxes = (
            median_bins[name].to_numpy()
            for name in ("search", "least", "least_known", "greatest")
        )
        extents = np.zeros((len(self.share), 2), np.int64)
        widths = np.zeros(len(self.share))
        extents[search_ids] = np.column_stack([mins, maxes])
        has_width = non_null_mins < maxes
        widths[search_ids[has_width]] = (
            _decode_coordinates(maxes[has_width]) / 2
            - _decode_coordinates(non_null_mins[has_width]) / 2
        )
        return extents.reshape(-1, self.axes, 2), widths.reshape(-1, self.axes)

    def pivots(self, split_axes: np.ndarray) -> np.ndarray:
        """Finish each node's search along its split axis and return the smallest key assigned to the right child."""
        is_selected = (np.arange(self.axes) == split_axes[:, None]).ravel()
        while (is_active := is_selected & (self.rows > 1)).any():
            self._narrow(is_active)
        pivots = np.where(self.rows[:, None] > 0, self.low, _LEAST)
        pivots[:, -1] += (
            self.before + self.inside / 2
            < (self.before + self.inside + self.after) * self.share
        )
        return pivots[is_selected]

    def _narrow(self, is_active: np.ndarray) -> pa.Table:
        """Scan the points once and narrow each active search to its median bin."""
        sc = self.points.sparkSession.sparkContext
        key_length = self.low.shape[1]
        weights = {"share": self.share, "before": self.before, "after": self.after}
        state = sc.broadcast(
            (
                self.tree,
                is_active,
                self.low,
                self.high,
                *self._binning(is_active.sum()),
                weights,
            )
        )
        key_names = [f"key_{component}" for component in range(key_length)]

        def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree, is_active, low, high, component, shift, weights = state.value
            for batch in batches:
                keys = _build_sort_keys(batch["coordinates"], batch["ties"])
                nodes = tree.descend(keys)
                num_axes = keys.shape[1]
                row, axis = np.nonzero(is_active.reshape(-1, num_axes)[nodes])
                search_id, key = nodes[row] * num_axes + axis, keys[row, axis]
                in_range = ((low[search_id] <= key) & (key <= high[search_id])).all(
                    axis=1
                )
                row, search_id, key = row[in_range], search_id[in_range], key[in_range]
                bins = (
                    key[np.arange(len(key)), component[search_id]] >> shift[search_id]
                )
                yield pa.record_batch(
                    {name: values[search_id] for name, values in weights.items()}
                    | {
                        "search": search_id,
                        "bin": bins,
                        "weight": batch["weight"].take(row),
                    }
                    | dict(zip(key_names, key.T))
                )

        bigint_cols = ["before", "after", "search", "bin", "weight", *key_names]
        schema = ", ".join(
            ["share double", *[f"{name} bigint" for name in bigint_cols]]
        )
        points = self.points.select(
            "coordinates", "ties", F.col("weight").cast("bigint")
        )
        median_bins = _median_bins(
            points.mapInArrow(assign_bins, schema), key_names
        ).toArrow()
        state.destroy()

        search_ids = median_bins["search"].to_numpy()
        self.low[search_ids], self.high[search_ids] = (
            lists_to_matrix(median_bins[name], key_length) for name in ("low", "high")
        )
        self.rows[search_ids], self.inside[search_ids] = (
            median_bins["rows"],
            median_bins["inside"],
        )
        self.before[search_ids], self.after[search_ids] = (
            median_bins["before"],
            median_bins["after"],
        )
        return median_bins

    def _binning(self, num_searches: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the key component to bin on and the number of low bits to discard, for each search.

        Uses the first component that varies. Once there are enough bins, uses the unique last component instead, so
        that each point gets its own bin.
        """
        bits = max(
            _FEWEST_BIN_BITS, _BIN_BITS_PER_PASS - int(num_searches).bit_length()
        )
        component = (self.low != self.high).argmax(axis=1)
        spans = (self.high - self.low)[np.arange(len(component)), component].view(
            np.uint64
        )
        shift = np.maximum(np.frexp(spans.astype(float))[1] - bits, 0)
        has_enough_bins = (0 < self.rows) & (self.rows <= 2**bits)
        return np.where(has_enough_bins, -1, component), np.where(
            has_enough_bins, 0, shift
        )


def _median_bins(binned: DataFrame, key_names: list[str]) -> DataFrame:
    """For each search, return the bin where cumulative weight crosses the target, and the coordinate's min and max."""
    coordinate = F.col(key_names[0])
    bins = binned.groupBy("search", "share", "before", "after", "bin").agg(
        F.count("*").alias("rows"),
        F.sum("weight").alias("inside"),
        F.array(*map(F.min, key_names)).alias("low"),
        F.array(*map(F.max, key_names)).alias("high"),
        F.min(F.when(coordinate > _LEAST, coordinate).otherwise(_GREATEST)).alias(
            "least_known"
        ),
    )
    running_window = Window.partitionBy("search").orderBy("low")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_weight = F.col("before") + F.sum("inside").over(running_window)
    total_weight = F.col("before") + F.sum("inside").over(full_window) + F.col("after")
    bin_stats = bins.withColumns(
        {
            "before": cumulative_weight - F.col("inside"),
            "after": total_weight - cumulative_weight,
            "target": total_weight * F.col("share"),
            "least": F.min(F.col("low")[0]).over(full_window),
            "least_known": F.min("least_known").over(full_window),
            "greatest": F.max(F.col("high")[0]).over(full_window),
        }
    )
    return bin_stats.filter("before <= target AND target < before + inside")


def _build_sort_keys(coordinates: pa.Array, ties: pa.Array) -> np.ndarray:
    """Build an integer sort key per point and axis: the encoded coordinate (nulls first), then the tie-breakers."""
    # Adding zero normalizes -0.0 to 0.0.
    values = (
        coordinates.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(coordinates), -1, 1)
        + 0.0
    )
    encoded = np.where(
        np.isnan(values), _LEAST, _flip_negative_bits(values.view(np.int64))
    )
    tie_breakers = (
        ties.flatten()
        .to_numpy()
        .reshape(len(ties), 1, -1)
        .repeat(values.shape[1], axis=1)
    )
    return np.concatenate([encoded, tie_breakers], axis=2)


def _decode_coordinates(encoded: np.ndarray) -> np.ndarray:
    return _flip_negative_bits(encoded).view(float)


def _flip_negative_bits(bits: np.ndarray) -> np.ndarray:
    """Convert float64 bit patterns to integers with the same sort order. The conversion is its own inverse."""
    return bits ^ ((bits >> 63) & _GREATEST)
