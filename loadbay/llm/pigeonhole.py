"""Link all 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

The bits are split into `m` parts. If the per-part thresholds (each at least -1) sum to `distance - m + 1`, then every
neighbour is within the threshold in at least one part. Thresholds are chosen per fingerprint to minimise estimated
cost, which avoids parts where its value is common (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). The
estimates only affect performance: any valid allocation finds every neighbour.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.documents import iter_block_bounds, sizes_to_offsets
from loadbay.operators.joins import lookup_join
from loadbay.staging import stage

BITS = 64
_CELL_BITS = 16
_CANDIDATES_PER_PROBE = 16
_PROBE_BATCH_SIZE = 1 << 18
_PAIR_BATCH_SIZE = 1 << 20
_BUCKET_ENTRY_SCHEMA = "part int, signature bigint, fingerprint bigint, is_member boolean, is_probe boolean"

# Staging, shuffling and grouping one row takes about as long as verifying this many candidates in a large bucket.
_CANDIDATES_PER_ROW = 256


def unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant first."""
    return np.unpackbits(
        fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


@dataclass(frozen=True)
class ProbePlan:
    """Bit positions of each part, split into `cells` of at most 16 bits, with statistics for `count` fingerprints.

    `shares[part][cell][d, value]` is the fraction of fingerprints at Hamming distance `d` from `value` in that cell.
    """

    cells: list[list[np.ndarray]]
    shares: list[list[np.ndarray]]
    count: int
    distance: int

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, distance: int, num_parts: int | None = None
    ) -> ProbePlan:
        """Build a plan from statistics over all fingerprints. By default, `choose_part_count` picks `num_parts`."""
        count = fingerprints.count()
        num_parts = num_parts or choose_part_count(count, distance)

        def count_cooccurrences(bits: np.ndarray) -> np.ndarray:
            return (bits.T.astype(float) @ bits).ravel()

        cooccurrence = _aggregate_bit_counters(
            fingerprints, count_cooccurrences, BITS * BITS
        ).reshape(BITS, BITS) / max(count, 1)
        cells = [
            np.array_split(bits, math.ceil(len(bits) / _CELL_BITS))
            for bits in group_correlated_bits(cooccurrence, num_parts)
        ]
        all_cells = [cell for part in cells for cell in part]

        def build_histograms(bits: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    np.bincount(_pack_cell_bits(bits, cell), minlength=2**_CELL_BITS)
                    for cell in all_cells
                ]
            )

        frequencies = _aggregate_bit_counters(
            fingerprints, build_histograms, len(all_cells) << _CELL_BITS
        ) / max(count, 1)
        histograms = iter(frequencies.reshape(len(all_cells), -1))
        shares = [
            [
                _histogram_by_distance(next(histograms), len(cell), distance)
                for cell in part
            ]
            for part in cells
        ]
        return cls(cells, shares, count, distance)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate count plus probe cost, indexed by part, threshold (starting at -1) and fingerprint.

        Assumes that the cells of a part are independent.
        """
        bits = unpack_bits(fingerprints)
        radii = range(self.distance + 1)
        costs = np.zeros((len(self.cells), self.distance + 2, len(fingerprints)))
        for part, (cells, shares) in enumerate(zip(self.cells, self.shares)):
            distance_pmf, *remaining_pmfs = [
                table[:, _pack_cell_bits(bits, cell)]
                for cell, table in zip(cells, shares)
            ]
            for cell_pmf in remaining_pmfs:
                distance_pmf = np.array(
                    [
                        (distance_pmf[: d + 1] * cell_pmf[d::-1]).sum(axis=0)
                        for d in radii
                    ]
                )
            probe_counts = np.array(
                [[math.comb(sum(map(len, cells)), radius)] for radius in radii]
            )
            costs[part, 1:] = np.cumsum(
                self.count * distance_pmf + _CANDIDATES_PER_PROBE * probe_counts, axis=0
            )
        return costs

    def visits(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield entries that index each fingerprint in every part and probe all buckets within its thresholds."""
        for part, thresholds in enumerate(
            optimise_thresholds(self.costs(fingerprints))
        ):
            bit_masks = np.int64(1) << np.concatenate(self.cells[part])
            signatures = fingerprints & np.bitwise_or.reduce(bit_masks)
            yield _build_bucket_entries(
                part, signatures, fingerprints, True, thresholds >= 0
            )
            for radius in range(1, min(thresholds.max(initial=0), len(bit_masks)) + 1):
                flip_masks = np.bitwise_or.reduce(
                    list(combinations(bit_masks, radius)), axis=1
                )
                probe_rows = np.flatnonzero(thresholds >= radius)
                for chunk in np.array_split(
                    probe_rows,
                    math.ceil(len(probe_rows) * len(flip_masks) / _PROBE_BATCH_SIZE),
                ):
                    yield _build_bucket_entries(
                        part,
                        signatures[chunk, None] ^ flip_masks,
                        fingerprints[chunk, None],
                        False,
                        True,
                    )


def choose_part_count(count: int, distance: int) -> int:
    """Return the number of parts with the lowest expected cost for `count` uniformly distributed fingerprints.

    Fewer parts give smaller buckets but need more probes, and each probe is a row to shuffle.
    """

    def estimate_cost(num_parts: int) -> float:
        widths, budgets = (
            map(len, np.array_split(range(total), num_parts))
            for total in (BITS, distance + 1)
        )
        return sum(
            math.comb(width, radius) * (_CANDIDATES_PER_ROW + count / 2**width)
            for width, budget in zip(widths, budgets)
            for radius in range(budget)
        )

    return min(range(min(distance + 1, BITS), 0, -1), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, num_parts: int) -> list[np.ndarray]:
    """Split the bits into evenly sized groups, greedily adding the most correlated unassigned bit to each.

    This concentrates the skew in a few parts, which fingerprints with common values can then skip.
    """
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance) / np.outer(stddev, stddev) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, num_parts)):
        group = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def optimise_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the thresholds per part and fingerprint that minimise total cost, by dynamic programming over the parts.

    A threshold `t` uses `t + 1` of the `distance + 1` budget units required by the pigeonhole principle.
    """
    num_parts, num_budgets, count = costs.shape
    min_costs, best_choices = costs[0], []
    for part_costs in costs[1:]:
        options = [
            part_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_budgets)
        ]
        best_choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocation = np.full((num_parts, count), num_budgets - 1)
    for part in reversed(range(1, num_parts)):
        allocation[part] = best_choices[part - 1][allocation[0], np.arange(count)]
        allocation[0] -= allocation[part]
    return allocation - 1


def _pack_cell_bits(bits: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return bits[:, cell] @ (1 << np.arange(len(cell)))


def _histogram_by_distance(
    histogram: np.ndarray, width: int, distance: int
) -> np.ndarray:
    values = np.arange(2**width)
    table = np.zeros((distance + 1, 2**width), np.float32)
    table[0] = histogram[: 2**width]
    for bit in range(width):
        table[1:] += table[:-1, values ^ (1 << bit)]
    return table


def _aggregate_bit_counters(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum `size` counters over the bits of all fingerprints, pre-aggregating within each partition."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (
                count_fn(unpack_bits(batch["fingerprint"].to_numpy()))
                for batch in batches
            ),
            np.zeros(size),
        )
        yield pa.record_batch(
            {"counter": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    sums = (
        fingerprints.mapInArrow(aggregate_partition, "counter bigint, total double")
        .groupBy("counter")
        .sum("total")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def _build_bucket_entries(part: int, *columns: np.ndarray | bool) -> pa.RecordBatch:
    names = [field.split()[0] for field in _BUCKET_ENTRY_SCHEMA.split(",")]
    return pa.record_batch(
        [values.ravel() for values in np.broadcast_arrays(np.int32(part), *columns)],
        names,
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int,
    num_parts: int | None = None,
    tile_size: int = 512,
) -> DataFrame:
    """Return edges (`node`, `other`) that give the same connected components as all pairs within `distance`.

    `fingerprints` must be materialised and distinct. Skewed buckets are salted into a grid of tiles with about
    `tile_size` members and `tile_size` probes each, so verification is spread across tasks. Each task emits a spanning
    forest of its verified pairs rather than the pairs themselves.
    """
    plan = ProbePlan.fit(fingerprints, distance, num_parts)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from plan.visits(batch["fingerprint"].to_numpy())

    def count_salts(role: str) -> Column:
        return (
            F.ceil(F.count_if(f"is_{role}") / tile_size)
            .cast("int")
            .alias(f"{role}_strips")
        )

    def list_salts(role: str) -> Column:
        return F.sequence(F.lit(0), F.greatest(f"{role}_strips", F.lit(1)) - 1)

    def assign_salt(role: str) -> Column:
        return F.when(
            F.col(f"is_{role}"),
            F.pmod(F.hash("fingerprint"), F.greatest(f"{role}_strips", F.lit(1))),
        )

    def build_tile_key(member_salt: Column, probe_salt: Column) -> Column:
        return F.when(
            (member_salt + probe_salt).isNotNull(),
            F.struct(member_salt.alias("member"), probe_salt.alias("probe")),
        )

    def collect_fingerprints(role: str) -> Column:
        return F.collect_list(
            F.when(F.col(role) == assign_salt(role), F.col("fingerprint"))
        ).alias(f"{role}s")

    entries_df = stage(fingerprints.mapInArrow(generate_entries, _BUCKET_ENTRY_SCHEMA))
    salt_counts_df = entries_df.groupBy("part", "signature").agg(
        count_salts("member"), count_salts("probe")
    )
    tile_keys = F.array_union(
        F.transform(
            list_salts("probe"),
            lambda probe_salt: build_tile_key(assign_salt("member"), probe_salt),
        ),
        F.transform(
            list_salts("member"),
            lambda member_salt: build_tile_key(member_salt, assign_salt("probe")),
        ),
    )
    return (
        lookup_join(
            entries_df,
            salt_counts_df.filter(F.greatest("member_strips", "probe_strips") > 1),
            ["part", "signature"],
        )
        .select("*", F.inline_outer(F.array_compact(tile_keys)))
        .groupBy("part", "signature", "member", "probe")
        .agg(collect_fingerprints("member"), collect_fingerprints("probe"))
        # Every pair is found from both ends, so only the larger fingerprint needs to probe.
        .filter(F.array_min("members") < F.array_max("probes"))
        .select("members", "probes")
        .mapInArrow(
            lambda batches: _verify_candidate_pairs(batches, distance),
            "node bigint, other bigint",
        )
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        member_counts, probe_counts = (
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        )
        for start, end in iter_block_bounds(
            member_counts * probe_counts, _PAIR_BATCH_SIZE
        ):
            members, probes = (
                column[start:end].flatten().to_numpy() for column in batch.columns
            )
            pair_counts = np.repeat(member_counts[start:end], probe_counts[start:end])
            member_offsets = np.repeat(
                sizes_to_offsets(member_counts[start:end])[:-1], probe_counts[start:end]
            )
            left = np.repeat(probes, pair_counts)
            right = members[
                np.arange(len(left))
                + np.repeat(
                    member_offsets - sizes_to_offsets(pair_counts)[:-1], pair_counts
                )
            ]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= distance
            ) & (right < left)
            yield spanning_forest(left[is_match], right[is_match])


def spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, edges = np.unique([left, right], return_inverse=True)
    root = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[root][is_non_root]}
    )
