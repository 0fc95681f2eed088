"""Compute exact per-line character, word and repetition counts for a block of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadbay.llm.documents import split_bytes, flatten_strings

# UTF-8 byte classes. A non-ASCII character is one leading byte followed by continuation bytes.
_BYTE_CLASSES = {
    "other_marks": b"",
    "spaces": b" \t\n\x0b\x0c\r",
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": b"#*$%&|<>",
    "stops": b".,",
    "shouts": b"!?",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
    "continuations": bytes(range(0x80, 0xC0)),
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            index
            for index, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_SPACE = list(_BYTE_CLASSES).index("spaces")
_CHARACTER_COUNTS = [
    name for name in _BYTE_CLASSES if name not in ("spaces", "continuations")
]
_WORD_COUNTS = [
    "word_chars",
    "short_words",
    "new_words",
    "echoed_words",
    "repeat_words",
]
_SHORT_WORD_BYTES = 3
_BLOCK_SIZE_BYTES = 1 << 18

PROFILE_WIDTH = 1 + len(_CHARACTER_COUNTS) + len(_WORD_COUNTS) + 2


@dataclass(frozen=True)
class TextCounts:
    """Per-line counts keyed by name. The lines of text `i` start at `line_offsets[i]`.

    The counts include `new_words` (first occurrences within the text), `echoed_words` (words equal to the previous
    word), `repeat_words` (words in a trigram that occurs more than once in the text) and `dup_lines` (non-blank lines
    that duplicate an earlier line of the text).
    """

    per_line: dict[str, np.ndarray]
    line_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextCounts:
        # Append a newline to each text so that it has at least one line and no word or line spans two texts.
        data, text_offsets = flatten_strings(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        )
        line_starts = np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])
        line_offsets = np.searchsorted(line_starts, text_offsets)
        line_to_text = np.repeat(np.arange(len(texts)), np.diff(line_offsets))
        classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)

        counts = _count_characters(classes, line_starts)
        counts |= _count_words(data, classes != _SPACE, line_starts, line_to_text)
        has_word = counts["words"] > 0
        counts["lines"] = np.ones_like(line_to_text)
        counts["dup_lines"] = has_word & ~_is_first_occurrence(
            _factorize_pairs(line_to_text, _factorize(split_bytes(data, line_starts)))
        )
        counts["closed_lines"] = has_word & (data[line_starts[1:] - 2] == ord("."))
        return cls(counts, line_offsets)

    def total(self, line_values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return np.add.reduceat(line_values, self.line_offsets[:-1], dtype=np.int64)

    def per_text(self) -> dict[str, np.ndarray]:
        return {name: self.total(values) for name, values in self.per_line.items()}


def build_text_profile(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix of `PROFILE_WIDTH` length and composition features from per-line or per-text counts."""

    def normalise_by(denominator: str, numerators: list[str]) -> list[np.ndarray]:
        return [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator in numerators
        ]

    ratios = normalise_by("word_chars", _CHARACTER_COUNTS) + normalise_by(
        "words", _WORD_COUNTS
    )
    return np.log1p(
        np.column_stack(
            [
                counts["words"],
                *ratios,
                *normalise_by("lines", ["dup_lines", "closed_lines"]),
            ]
        )
    )


def _count_characters(
    classes: np.ndarray, line_starts: np.ndarray
) -> dict[str, np.ndarray]:
    """Count byte classes per line, in blocks to avoid allocating an index for every byte of a very long text."""
    width = len(_BYTE_CLASSES)
    totals = np.zeros((len(line_starts) - 1, width), np.int64)
    for start in range(0, len(classes), _BLOCK_SIZE_BYTES):
        end = min(start + _BLOCK_SIZE_BYTES, len(classes))
        first = np.searchsorted(line_starts, start, "right") - 1
        last = np.searchsorted(line_starts, end)
        bins = np.repeat(
            np.arange(last - first) * width,
            np.diff(line_starts[first : last + 1].clip(start, end)),
        )
        bins += classes[start:end]
        totals[first:last] += np.bincount(
            bins, minlength=(last - first) * width
        ).reshape(-1, width)
    counts = dict(zip(_BYTE_CLASSES, totals.T))
    return counts | {"word_chars": sum(counts[name] for name in _CHARACTER_COUNTS)}


def _count_words(
    data: np.ndarray,
    in_word: np.ndarray,
    line_starts: np.ndarray,
    line_to_text: np.ndarray,
) -> dict[str, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    word_offsets = np.searchsorted(boundaries[::2], line_starts)
    words_per_line = np.diff(word_offsets)
    words = split_bytes(data, np.append(boundaries, len(data))).take(
        np.arange(0, len(boundaries), 2)
    )
    # Word ids are never shared between texts, so a trigram that spans two texts never occurs twice.
    word_ids = _factorize_pairs(
        np.repeat(line_to_text, words_per_line), _factorize(words)
    )
    trigram_ids = _factorize_pairs(
        _factorize_pairs(word_ids[:-2], word_ids[1:-1]), word_ids[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[repeat_starts[:, None] + np.arange(3)] = True

    masks = {
        "short_words": boundaries[1::2] - boundaries[::2] <= _SHORT_WORD_BYTES,
        "new_words": _is_first_occurrence(word_ids),
        "echoed_words": np.diff(word_ids, prepend=-1) == 0,
        "repeat_words": in_repeated_trigram,
    }
    counts = {
        name: np.diff(np.searchsorted(np.flatnonzero(mask), word_offsets))
        for name, mask in masks.items()
    }
    return {"words": words_per_line, **counts}


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes, numbered from 0 in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _factorize(pa.array(left * (right.max(initial=0) + 1) + right))


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
