"""An immutable set of offsets supporting rank and select, based on Lemire et al., "Roaring Bitmaps" (2018).

Each non-empty chunk of 65,536 offsets is stored in the smallest of three container types. A query locates its container
by binary search and is then resolved within it. All queries are vectorised.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from loadbay.llm.documents import sizes_to_offsets

CONTAINER_CAPACITY = 1 << 16
_WORD_BITS = 64


@dataclass(frozen=True)
class ArrayContainer:
    """Sparse container that stores its members as a sorted array."""

    members: np.ndarray

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, offsets)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks]


@dataclass(frozen=True)
class BitmapContainer:
    """Dense container that stores its members as a bitmap, with the cumulative cardinality `before` each word."""

    words: np.ndarray
    before: np.ndarray

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        word, bit = np.divmod(offsets, _WORD_BITS)
        return self.before[word] + np.bitwise_count(
            self.words[word] & ((1 << bit.astype(np.uint64)) - 1)
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = _find_floor_index(self.before, ranks)
        bits = np.unpackbits(
            self.words[word].view(np.uint8), bitorder="little"
        ).reshape(-1, _WORD_BITS)
        return word * _WORD_BITS + (
            bits.cumsum(axis=1) <= (ranks - self.before[word])[:, None]
        ).sum(axis=1)


@dataclass(frozen=True)
class RunContainer:
    """Run-length encoded container: run `starts`, and the cumulative cardinality `before` each run and at the end."""

    starts: np.ndarray
    before: np.ndarray

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        run = _find_floor_index(self.starts, offsets).clip(min=0)
        return (self.before[run] + offsets - self.starts[run]).clip(
            0, self.before[run + 1]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = _find_floor_index(self.before, ranks)
        return ranks - self.before[run] + self.starts[run]


Container = ArrayContainer | BitmapContainer | RunContainer


def smallest_container(is_member: np.ndarray) -> Container:
    """Build the container that uses the fewest bytes for a mask of up to `CONTAINER_CAPACITY` offsets."""
    run_bounds = np.flatnonzero(np.diff(is_member, prepend=False, append=False))
    run_bytes = 3 * len(run_bounds)
    array_bytes = 2 * np.count_nonzero(is_member)
    bitmap_bytes = CONTAINER_CAPACITY // 8
    if run_bytes < min(array_bytes, bitmap_bytes):
        return RunContainer(
            run_bounds[::2].astype(np.uint16),
            sizes_to_offsets(run_bounds[1::2] - run_bounds[::2]).astype(np.int32),
        )
    if array_bytes <= bitmap_bytes:
        return ArrayContainer(np.flatnonzero(is_member).astype(np.uint16))
    words = np.packbits(
        np.pad(is_member, (0, CONTAINER_CAPACITY - len(is_member))), bitorder="little"
    ).view("<u8")
    return BitmapContainer(
        words, sizes_to_offsets(np.bitwise_count(words)).astype(np.int32)
    )


@dataclass(frozen=True)
class RoaringSet:
    """Roaring bitmap of ordered `containers`, with base offsets (`starts`) and cumulative cardinalities (`before`)."""

    containers: list[Container]
    starts: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, is_member: np.ndarray) -> RoaringSet:
        """Build a set from the offsets where the mask is true. The mask must have at least one true value."""
        chunks = {
            start: is_member[start : start + CONTAINER_CAPACITY]
            for start in range(0, len(is_member), CONTAINER_CAPACITY)
        }
        non_empty = {start: mask for start, mask in chunks.items() if mask.any()}
        cardinalities = [np.count_nonzero(mask) for mask in non_empty.values()]
        return cls(
            list(map(smallest_container, non_empty.values())),
            np.array(list(non_empty)),
            sizes_to_offsets(cardinalities),
        )

    def rank(self, members: np.ndarray) -> np.ndarray:
        """Return the number of set members strictly less than each of `members`."""
        indices = _find_floor_index(self.starts, members)
        return self.before[indices] + self._locally(
            indices,
            members - self.starts[indices],
            lambda container, x: container.rank(x),
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        indices = _find_floor_index(self.before, ranks)
        return self.starts[indices] + self._locally(
            indices,
            ranks - self.before[indices],
            lambda container, x: container.select(x),
        )

    def _locally(
        self,
        container_indices: np.ndarray,
        values: np.ndarray,
        query_fn: Callable[[Container, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        results = np.empty_like(values)
        for index in np.unique(container_indices):
            results[container_indices == index] = query_fn(
                self.containers[index], values[container_indices == index]
            )
        return results


def _find_floor_index(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, side="right") - 1
