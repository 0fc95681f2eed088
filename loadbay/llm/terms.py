"""Split blocks of texts into terms and build inverted indexes over term ids, both as flat arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadbay.llm.documents import (
    iter_block_bounds,
    split_bytes,
    flatten_strings,
    sizes_to_offsets,
)

_SPACE = ord(" ")
_SUM_BATCH_SIZE = 1 << 18


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lower-cases A to Z and maps each of the ASCII `separators` to a space."""
    separators = bytes(separators)
    return bytes.maketrans(separators, b" " * len(separators)).lower()


def split_terms(
    texts: pa.Array, translation_table: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Normalise non-null texts with a table from `build_translation_table` and split them into terms.

    Returns a flat array of terms and each text's offset into it.
    """
    data, text_offsets = flatten_strings(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    normalised = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(normalised != _SPACE, prepend=False))
    terms = split_bytes(normalised, np.append(boundaries, len(normalised))).take(
        np.arange(0, len(boundaries), 2)
    )
    return terms, np.searchsorted(boundaries[::2], text_offsets)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null numeric lists into values and offsets."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


@dataclass(frozen=True)
class Postings:
    """An inverted index over `width` documents.

    A term's postings start at `offsets[term]`, with document indices in `holders` and term weights in `weights`.
    """

    offsets: np.ndarray
    holders: np.ndarray
    weights: np.ndarray
    width: int

    @classmethod
    def of(
        cls, terms: np.ndarray, offsets: np.ndarray, weights: np.ndarray
    ) -> Postings:
        """Build the inverted index from per-document term lists."""
        order = np.argsort(terms, kind="stable")
        doc_ids = owners(offsets)[order].astype(np.int32)
        return cls(
            sizes_to_offsets(np.bincount(terms)),
            doc_ids,
            weights[order].astype(np.int32),
            len(offsets) - 1,
        )

    def products(
        self, terms: np.ndarray, offsets: np.ndarray, values: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Compute the sparse dot product of each query (distinct terms with `values`) with each indexed document.

        Yields one result per batch of queries: the index of the first query and a query-by-document matrix.
        """
        lengths = self.offsets[terms + 1] - self.offsets[terms]
        for start, end in iter_block_bounds(
            np.diff(sizes_to_offsets(lengths)[offsets]) + self.width, _SUM_BATCH_SIZE
        ):
            batch = slice(offsets[start], offsets[end])
            counts = lengths[batch]
            batch_offsets = sizes_to_offsets(lengths[batch])
            postings = np.arange(batch_offsets[-1]) + np.repeat(
                self.offsets[terms[batch]] - batch_offsets[:-1], counts
            )
            flat_indices = (
                np.repeat(owners(offsets[start : end + 1]) * self.width, counts)
                + self.holders[postings]
            )
            sums = np.zeros((end - start) * self.width, np.int64)
            np.add.at(
                sums,
                flat_indices,
                np.repeat(values[batch].astype(np.int64), counts)
                * self.weights[postings],
            )
            yield start, sums.reshape(-1, self.width)
