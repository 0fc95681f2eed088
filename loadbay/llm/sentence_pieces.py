"""Encode texts to SentencePiece token ids using streaming Viterbi search, and decode ids back to text.

For a unigram model, the best path maximises the sum of piece scores. A BPE model ranks merges instead. Its encoding
is the only path in which every adjacent pair, re-encoded in isolation, yields the same two pieces, so the search
allows only those transitions. In both cases the ids match those of the model's own tokenizer.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.documents import (
    split_bytes,
    flatten_strings,
    sizes_to_offsets,
    read_documents,
    map_column_blocks,
    map_text_blocks,
)
from loadbay.llm.streaming_viterbi import (
    FORBIDDEN_SCORE,
    viterbi_segment,
    build_piece_trie,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_ENTRIES = 1 << 19
_MAX_CACHE_KEY_BYTES = 48
_ROUND_TRIP_PROBE = "  Aa  \t\n\N{LATIN SMALL LIGATURE FI} "


@dataclass(frozen=True)
class Vocabulary:
    """A model's `ids` and `scores`, keyed by piece text with plain spaces, and the ids of its 256 byte pieces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    ranks_merges: bool

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a model file, by default from the `TOKENIZER_DIR` directory. Only the driver needs the file.

        The model must be lossless: it must use byte fallback, and its only normalisation must be prepending a space.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        preserves_text = (
            model.normalize(_ROUND_TRIP_PROBE).replace(_SPACE_MARK, " ")
            == f" {_ROUND_TRIP_PROBE}"
        )
        if not (preserves_text and all(model.is_byte(byte_ids))):
            raise ValueError(
                f"{path} normalises texts or has no byte pieces, so its ids could not be decoded exactly."
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        ]
        ids = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        # BPE merge ranks are integers, whereas unigram log probabilities are not.
        return cls(
            ids,
            scores,
            byte_ids,
            ranks_merges=all(score.is_integer() for score in scores.values()),
        )

    def merged(self, text: str) -> list[str]:
        """Split a short text into BPE pieces, merging the best-ranked pair first and the leftmost pair on ties."""
        pieces = list(text)
        while ranks := [
            self.scores.get(left + right, FORBIDDEN_SCORE)
            for left, right in pairwise(pieces)
        ]:
            if max(ranks) == FORBIDDEN_SCORE:
                break
            best_index = ranks.index(max(ranks))
            pieces[best_index : best_index + 2] = [
                pieces[best_index] + pieces[best_index + 1]
            ]
        return pieces

    def step_score(self) -> Callable[[str, str], float]:
        """Return a function that scores the transition from one piece to the next."""
        unknown_score = min(self.scores.values(), default=0.0) - _UNKNOWN_PENALTY

        def score_unigram(_: str, piece: str) -> float:
            return self.scores.get(piece, unknown_score)

        return _BpeTransitionScorer(self).of if self.ranks_merges else score_unigram


class _BpeTransitionScorer:
    """Scores piece pairs that BPE preserves as 0 and forbids all others. The cache is cleared when full."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.remembered = vocabulary, 0
        self.after: dict[str, dict[str, float]] = defaultdict(dict)

    def of(self, previous: str, piece: str) -> float:
        score = self.after[previous].get(piece)
        if score is None:
            self.remembered = (self.remembered + 1) % _MAX_CACHE_ENTRIES
            if not self.remembered:
                self.after.clear()
            is_valid_pair = self.vocabulary.merged(previous + piece) == (
                [previous, piece] if previous else [piece]
            )
            score = self.after[previous][piece] = (
                0.0 if is_valid_pair else FORBIDDEN_SCORE
            )
        return score


class PieceCodec:
    """Encodes and decodes blocks of texts. Lookup tables and bounded caches are built lazily."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts to token ids, running one search per distinct segment.

        All paths converge at a boundary that no piece spans, so segments between such boundaries are independent.
        """
        prefixed = pc.if_else(
            pc.equal(pc.binary_length(texts), 0),
            texts,
            pc.binary_replace_slice(texts, 0, 0, " "),
        )
        data, text_offsets = flatten_strings(prefixed)
        is_boundary = ~self._bridged_gaps(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(split_bytes(data, boundaries))
        encoded = pa.array(
            map(self._search, segments.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        packed, offsets = flatten_strings(encoded.take(segments.indices))
        ids = packed.view(np.intc)
        return pa.ListArray.from_arrays(
            offsets[np.searchsorted(boundaries, text_offsets)] // ids.itemsize, ids
        )

    def decode(self, ids: pa.Array) -> list[str]:
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
        sentinel_id = len(self._spellings) - 1
        lookup_ids = np.where(
            (flat_ids < 0) | (flat_ids > sentinel_id), sentinel_id, flat_ids
        )
        data, offsets = flatten_strings(self._spellings.take(lookup_ids))
        text_bytes = split_bytes(
            data, offsets[sizes_to_offsets(ids.value_lengths().to_numpy())]
        )
        return [
            text.removeprefix(b" ").decode(errors="replace")
            for text in text_bytes.to_pylist()
        ]

    def _bridged_gaps(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over all byte boundaries, including both ends, marking those a piece or character may span."""
        padded = np.pad(data, 2).astype(np.uint32)
        span_flags = self._bridges[padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]]
        return (span_flags[:-1] & 2 | span_flags[1:] & 1 > 0) | (
            padded[2:-1] & 0xC0 == 0x80
        )

    @cached_property
    def _bridges(self) -> np.ndarray:
        """Flags per byte trigram: bit 0 if a piece may span its first inner boundary, bit 1 for its second."""
        span_flags = np.zeros((256, 256, 256), np.uint8)
        for piece in map(str.encode, self.vocabulary.ids):
            if len(piece) == 2:
                span_flags[piece[0], piece[1]] |= 1
            for trigram in zip(piece, piece[1:], piece[2:]):
                span_flags[trigram] = 3
        return span_flags.ravel()

    @cached_property
    def _search(self) -> Callable[[bytes], bytes]:
        """A memoised function from a segment to its token ids, packed as bytes to keep cache entries small."""
        vocabulary, cache = self.vocabulary, {}
        trie = build_piece_trie(vocabulary.ids)
        score_transition = vocabulary.step_score()
        ids_by_piece = {
            piece: (piece_id,) for piece, piece_id in vocabulary.ids.items()
        }

        def encode_piece(piece: str) -> tuple[int, ...]:
            return ids_by_piece.get(piece) or tuple(
                vocabulary.byte_ids[byte] for byte in piece.encode()
            )

        def encode_segment(segment: bytes) -> bytes:
            packed = cache.get(segment)
            if packed is None:
                pieces = viterbi_segment(
                    segment.decode(errors="replace"), trie, score_transition
                )
                packed = array(
                    "i", chain.from_iterable(map(encode_piece, pieces))
                ).tobytes()
                if len(cache) == _MAX_CACHE_ENTRIES:
                    cache.clear()
                if len(segment) <= _MAX_CACHE_KEY_BYTES:
                    cache[segment] = packed
            return packed

        return encode_segment

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to bytes. Control pieces and a trailing sentinel entry map to empty bytes."""
        bytes_by_id = {
            piece_id: piece.encode() for piece, piece_id in self.vocabulary.ids.items()
        }
        bytes_by_id |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.vocabulary.byte_ids)
        }
        return pa.array(
            [
                bytes_by_id.get(piece_id, b"")
                for piece_id in range(max(bytes_by_id) + 2)
            ],
            pa.large_binary(),
        )


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids` for each full text and `round_trips`, true if they decode to that exact text. Does not shuffle.

    Out-of-vocabulary characters fall back to byte pieces. So does U+2581, which SentencePiece itself would turn into
    a space. Null and empty texts have no ids. Rows are encoded independently, including duplicates and rows with a
    null id. Existing columns with either name are replaced. Empty input returns no rows.
    """
    # Python workers reuse broadcast values across tasks, which keeps the codec's caches warm.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def encode_and_verify(texts: pa.Array) -> list[pa.Array]:
        codec = worker_cache.value.setdefault("codec", PieceCodec(vocabulary))
        # Release memory that Arrow's allocator would otherwise retain, to leave room for the caches.
        pa.default_memory_pool().release_unused()
        ids = codec.encode(texts)
        return [ids, pc.equal(pa.array(codec.decode(ids), texts.type), texts)]

    return map_text_blocks(
        docs, encode_and_verify, "token_ids array<int>, round_trips boolean"
    )


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `text` by decoding `token_ids`. Does not shuffle.

    A null list decodes to an empty string. Null, control and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    codec = PieceCodec(vocabulary)
    ids = F.coalesce("token_ids", F.array())
    return map_column_blocks(
        encoded,
        ids,
        pc.list_value_length,
        lambda block: [codec.decode(block)],
        "text string",
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token ids of every document, with a round-trip check."""
    encoded = encode_pieces(read_documents(spark, data_dir), Vocabulary.load())
    return encoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "round_trips",
    )
