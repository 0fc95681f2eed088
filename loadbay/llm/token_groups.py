"""Task-level kernels for the Jaccard similarity join: shingle a batch of texts and match them against one group."""

from __future__ import annotations

from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from loadbay.llm.documents import sizes_to_offsets
from loadbay.llm.pigeonhole import spanning_forest
from loadbay.llm.terms import (
    Postings,
    flatten_lists,
    build_translation_table,
    owners,
    split_terms,
)

Count = TypeVar("Count")

MATCH_SCHEMA = "node bigint, other bigint, links bigint"

_WORD_TRANSLATION_TABLE = build_translation_table(b" \t\n\x0b\x0c\r")

# The shifts and multipliers of the SplitMix64 finaliser.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit word shingle hashes. A text with too few words is one shingle."""
    words, offsets = split_terms(texts, _WORD_TRANSLATION_TABLE)
    encoded_words = pc.dictionary_encode(words)
    shingle_lengths = np.diff(offsets).clip(max=shingle_size)
    vocab_hashes = map(
        xxh3_64_intdigest, encoded_words.dictionary.to_numpy(zero_copy_only=False)
    )
    shingle_hashes = word_hashes = np.fromiter(vocab_hashes, np.uint64)[
        encoded_words.indices.to_numpy()
    ]

    shingle_sets = [np.empty(0, np.int64)] * len(texts)
    for length in range(1, shingle_size + 1):
        if length > 1:
            shingle_hashes = (
                _mix_hashes(shingle_hashes[:-1]) ^ word_hashes[length - 1 :]
            )
        for text_idx in np.flatnonzero(shingle_lengths == length):
            tokens = np.sort(
                shingle_hashes[
                    offsets[text_idx] : offsets[text_idx + 1] - length + 1
                ].view(np.int64)
            )
            shingle_sets[text_idx] = tokens[np.append(True, tokens[1:] != tokens[:-1])]
    return shingle_sets


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIXING_STEPS:
        hashes = (hashes ^ (hashes >> shift)) * np.uint64(multiplier)
    return hashes


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(list(map(len, arrays))), np.concatenate(arrays)
    )


def is_similar(
    overlap: Count, size: Count, other_size: Count, threshold_pct: int
) -> Count:
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


def probe_group(
    queries: pa.StructArray,
    vocab: np.ndarray,
    members: pa.StructArray,
    threshold_pct: int,
) -> pa.RecordBatch:
    """Match `queries` (`node`, `tokens`) against a group's `members` (`node`, `copies`, `tokens`).

    `vocab` is the sorted union of the members' tokens. A query's overlap with it is an upper bound on its overlap with
    any member, so queries that cannot reach the threshold are pruned first.

    The result follows `MATCH_SCHEMA`. Each remaining query gets a row with its match count in `links`, including
    duplicates. The other rows are the edges (`node`, `other`) of a spanning forest of the matches, so the task never
    emits the full set of pairs.
    """
    tokens, offsets = flatten_lists(queries.field("tokens"))
    member_tokens, member_offsets = flatten_lists(members.field("tokens"))
    sizes = np.diff(offsets)
    member_sizes = np.diff(member_offsets)
    token_ids = np.searchsorted(vocab, tokens).clip(max=len(vocab) - 1)
    in_vocab = vocab[token_ids] == tokens
    bounds = np.diff(sizes_to_offsets(in_vocab)[offsets])
    is_candidate = is_similar(
        bounds, sizes, bounds.clip(min=member_sizes.min()), threshold_pct
    )

    nodes = queries.field("node").to_numpy()[is_candidate]
    sizes = sizes[is_candidate]
    match_counts = np.zeros_like(nodes)
    edges = [nodes[:0], nodes[:0]]
    if is_candidate.any():
        postings = Postings.of(
            np.searchsorted(vocab, member_tokens),
            member_offsets,
            np.ones_like(member_tokens),
        )
        common = token_ids[in_vocab & is_candidate[owners(offsets)]]
        member_nodes, copies = (
            members.field(name).to_numpy() for name in ("node", "copies")
        )
        for start, overlaps in postings.products(
            common, sizes_to_offsets(bounds[is_candidate]), np.ones_like(common)
        ):
            batch = slice(start, start + len(overlaps))
            is_match = is_similar(
                overlaps, sizes[batch, None], member_sizes, threshold_pct
            )
            match_counts[batch], (rows, cols) = is_match @ copies, np.nonzero(is_match)
            forest = spanning_forest(
                np.append(edges[0], nodes[batch][rows]),
                np.append(edges[1], member_nodes[cols]),
            )
            edges = [endpoints.to_numpy() for endpoints in forest.columns]
    columns = [
        np.append(nodes, edges[0]),
        np.append(nodes, edges[1]),
        np.append(match_counts, np.zeros_like(edges[0])),
    ]
    return pa.record_batch(columns, ["node", "other", "links"])
