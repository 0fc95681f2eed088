"""Detect and redact personal data (PII).

Strict rules match the standard formats. High-recall generators propose many additional, overlapping candidate spans.
Boosted trees score the candidates by format and context, and thresholds calibrated on held-out examples determine
which of them are also redacted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.boosting import BoostedTrees, fit_trees, logistic
from loadbay.llm.documents import (
    bounded_sample,
    lists_to_matrix,
    sizes_to_offsets,
    read_documents,
    map_text_blocks,
)
from loadbay.llm.personal_data_patterns import (
    PREFILTER_PATTERN,
    NUM_FEATURES,
    GENERATORS,
    RULE_KINDS,
    Span,
    iter_candidate_spans,
    find_rule_spans,
    extract_span_features,
)
from loadbay.llm.personal_data_surrogates import generate_surrogate_examples
from loadbay.llm.spans import SPAN_SCHEMA, summarise_spans
from loadbay.staging import stage

_KINDS = RULE_KINDS + GENERATORS
_CALIBRATION_FOLDS = 4
_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SpanModel:
    """Span classifier: boosted trees, Platt scaling slope and intercept, and a probability threshold per generator."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def chances(self, features: np.ndarray) -> np.ndarray:
        return logistic(np.polyval(self.calibration, self.trees.margins(features)))


def fit_span_model(
    examples: DataFrame, min_precision: float = 0.98, training_rows: int = 30_000
) -> SpanModel:
    """Train a span classifier on `text` and its ground-truth `spans` (`start`, `end`), where null means no spans.

    A candidate is labeled positive only if it matches a span exactly. Features are collected for at most
    `training_rows` candidates. Candidates from a quarter of the texts are held out to calibrate the probabilities and
    to set each threshold as low as `min_precision` allows. A generator that does not reach that precision on held-out
    data never triggers a redaction.
    """

    def extract_features(texts: pa.Array) -> list[list]:
        def get_candidates(text: str) -> list[tuple]:
            return [
                (span.start, span.end, extract_span_features(text, span))
                for span in iter_candidate_spans(text)
            ]

        return [[get_candidates(text) for text in texts.to_pylist()]]

    schema = "candidates array<struct<start: int, end: int, features: array<float>>>"
    is_positive = F.exists(
        "spans",
        lambda span: (span["start"] == F.col("start")) & (span["end"] == F.col("end")),
    )
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    candidates = (
        map_text_blocks(
            examples.select("text", "spans", is_held_out.alias("held_out")),
            extract_features,
            schema,
        )
        .select("spans", "held_out", F.inline("candidates"))
        .select(
            "start",
            "features",
            "held_out",
            is_positive.eqNullSafe(True).cast("double").alias("label"),
        )
    )
    sample = bounded_sample(stage(candidates), training_rows).toArrow()
    features = lists_to_matrix(sample["features"], NUM_FEATURES)
    labels = sample["label"].to_numpy()
    held_out = sample["held_out"].to_numpy()

    trees = fit_trees(
        features[~held_out], labels[~held_out], trees=60, depth=6, learning_rate=0.3
    )
    margins = trees.margins(features[held_out])
    held_out_labels = labels[held_out]
    generator_ids = features[held_out, 0]
    calibration = _fit_platt_scaling(margins, held_out_labels)
    probs = logistic(np.polyval(calibration, margins))
    thresholds = {
        kind: _find_precision_threshold(
            probs[generator_ids == i],
            held_out_labels[generator_ids == i],
            min_precision,
        )
        for i, kind in enumerate(GENERATORS)
    }
    return SpanModel(trees, calibration, thresholds)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept of a lightly regularized logistic regression on the margins by Newton's method."""
    inputs = np.column_stack([margins, np.ones_like(margins)])
    coefs = np.zeros(2)
    for _ in range(25):
        probs = logistic(inputs @ coefs)
        hessian = inputs.T @ (inputs * (probs * (1 - probs))[:, None]) + np.eye(2)
        coefs += np.linalg.solve(hessian, inputs.T @ (labels - probs) - coefs)
    return coefs


def _find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest probability threshold of at least 0.5 that meets `min_precision`, or infinity if none does."""
    for threshold in np.arange(0.5, 1, 0.01):
        accepted = labels[probs >= threshold]
        if len(accepted) and accepted.mean() >= min_precision:
            return float(threshold)
    return np.inf


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add `personal_data` (all spans in the text, sorted by start and kind) and `redacted_text`, without a shuffle.

    Rule-based spans (`email`, `ip`, `card`, `phone`) are always retained and may overlap each other. Accepted
    candidates store their probability in `score`. They are added in descending score order, with ties going to longer
    and then earlier spans. A candidate is skipped if it overlaps one already added or is fully covered by rule-based
    spans.

    Null and empty texts produce no spans and an empty redacted text. Rows are processed independently, including
    duplicates and rows with a null id. Existing columns with either output name are overwritten, and empty input
    produces empty output.
    """

    def redact_block(texts: pa.Array) -> list:
        spans = _detect_spans(texts, model)
        has_spans = np.array([bool(row_spans) for row_spans in spans])
        redacted = [
            _redact_text(texts[row].as_py(), spans[row])
            for row in np.flatnonzero(has_spans)
        ]
        return [
            spans,
            pc.replace_with_mask(
                texts, pa.array(has_spans), pa.array(redacted, texts.type)
            ),
        ]

    return map_text_blocks(
        docs, redact_block, f"personal_data array<{SPAN_SCHEMA}>, redacted_text string"
    )


def _detect_spans(texts: pa.Array, model: SpanModel) -> list[list[Span]]:
    lines = list(_iter_candidate_lines(texts))
    accepted: list[list[Span]] = [[] for _ in lines]
    candidates = (
        (index, line, span)
        for index, (_, _, line) in enumerate(lines)
        for span in iter_candidate_spans(line)
    )
    for batch in batched(candidates, _SCORING_BATCH_SIZE):
        probs = model.chances(
            np.array(
                [extract_span_features(line, span) for _, line, span in batch],
                np.float32,
            )
        )
        for (index, _, span), prob in zip(batch, probs.tolist()):
            if prob >= model.thresholds[span.kind]:
                accepted[index].append(span._replace(score=prob))

    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for (row, offset, line), line_candidates in zip(lines, accepted):
        for span in _select_spans(line, line_candidates):
            spans_by_row[row].append(
                span._replace(start=span.start + offset, end=span.end + offset)
            )
    return spans_by_row


def _iter_candidate_lines(texts: pa.Array) -> Iterator[tuple[int, int, str]]:
    """Return (row, character offset, text) for each line that passes the prefilter. Spans never cross line breaks."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    rows = split.value_parent_indices().to_numpy()
    starts = sizes_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    matched = np.flatnonzero(
        pc.match_substring_regex(lines, PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    offsets = starts[matched] - starts[split.offsets.to_numpy()[rows[matched]]]
    return zip(
        rows[matched].tolist(), offsets.tolist(), lines.take(matched).to_pylist()
    )


def _select_spans(line: str, candidates: Sequence[Span]) -> list[Span]:
    uncovered, covered_by_rule, covered_by_model = range(3)
    selected = find_rule_spans(line)
    coverage = np.full(len(line), uncovered, np.int8)
    for span in selected:
        coverage[span.start : span.end] = covered_by_rule
    for span in sorted(
        candidates, key=lambda span: (-span.score, span.start - span.end, span.start)
    ):
        span_coverage = coverage[span.start : span.end]
        if uncovered in span_coverage and covered_by_model not in span_coverage:
            span_coverage[:] = covered_by_model
            selected.append(span)
    return sorted(selected, key=lambda span: (span.start, _KINDS.index(span.kind)))


def _redact_text(text: str, spans: Sequence[Span]) -> str:
    """Replace each span in `text` with a placeholder tag. Overlapping spans are merged under the first span's tag."""
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate personal data in each document, using a model trained on corpus passages with surrogate values."""
    docs = read_documents(spark, data_dir)
    redacted = redact_personal_data(
        docs, fit_span_model(generate_surrogate_examples(docs))
    )
    return redacted.select(
        "doc_id", *summarise_spans(F.col("personal_data"), RULE_KINDS)
    )
