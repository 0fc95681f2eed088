"""Document quality filters based on length, repetition and boilerplate.

A conditional random field (CRF) labels each line as content or boilerplate, based on its text statistics, whether it
is a template line in the corpus, and its neighbouring lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.chain_crf import ChainCrf, fit_crf
from loadbay.llm.documents import (
    bounded_sample,
    lists_to_matrix,
    sizes_to_offsets,
    read_documents,
    text_or_empty,
    map_column_blocks,
)
from loadbay.llm.quality_classifier import sample_labelled_texts
from loadbay.llm.terms import flatten_lists, owners
from loadbay.llm.text_counts import PROFILE_WIDTH, TextCounts, build_text_profile
from loadbay.operators.joins import lookup_join
from loadbay.sources.folders import read_table
from loadbay.staging import stage, unique_name

_NUM_LINE_FEATURES = PROFILE_WIDTH + 4
_SEQUENCE_LINES = 32
_COUNT_COLUMNS = {
    "n_words": "words",
    "word_chars": "word_chars",
    "n_symbols": "symbols",
    "n_dup_lines": "dup_lines",
    "n_repeat_words": "repeat_words",
}


def extract_line_features(counts: TextCounts, template_lines: pa.Array) -> np.ndarray:
    """Return features for each line: its text profile, plus first-line, last-line, only-line and template flags."""
    is_first, is_template = np.zeros((2, counts.line_offsets[-1]), bool)
    is_first[counts.line_offsets[:-1]] = True
    is_last, (line_indices, offsets) = np.roll(is_first, -1), flatten_lists(
        template_lines
    )
    is_template[counts.line_offsets[owners(offsets)] + line_indices] = True
    return np.column_stack(
        [
            build_text_profile(counts.per_line),
            is_first,
            is_last,
            is_first & is_last,
            is_template,
        ]
    )


def find_templates(docs: DataFrame, min_texts: int = 10) -> DataFrame:
    """Return `text_hash` and `template_lines` (line indices) for each text that contains template lines.

    A line of any length is a template if a majority of the distinct texts containing it, and at least `min_texts`, are
    mostly unique (frequent lines make up less than half of their bytes). This prevents exact or near-duplicate
    documents from being treated as templates. Hashes are shuffled instead of text.
    """
    lines = F.split(text_or_empty(), "\n")
    line_structs = F.transform(
        lines,
        lambda line, index: F.struct(index, F.xxhash64(line), F.octet_length(line)),
    )
    texts_df = docs.select(_text_hash(), F.octet_length("text"), line_structs).toDF(
        "text_hash", "text_bytes", "lines"
    )
    exploded_df = texts_df.select(
        "text_hash",
        "text_bytes",
        F.inline_outer("lines").alias("place", "line", "bytes"),
    )
    line_hashes_df = stage(exploded_df.filter("bytes > 0"))
    frequent_lines_df = (
        line_hashes_df.groupBy("line")
        .count()
        .filter(F.col("count") >= min_texts)
        .select("line")
    )
    shared_lines_df = stage(
        lookup_join(line_hashes_df, frequent_lines_df, ["line"], "left_semi").distinct()
    )

    is_mostly_unique = (2 * F.sum("bytes") < F.max("text_bytes")).alias("is_mostly_own")
    by_text_df = shared_lines_df.groupBy("text_hash").agg(
        F.collect_set("line").alias("lines"), is_mostly_unique
    )
    mostly_unique_count = F.count_if("is_mostly_own")
    is_template = (
        (mostly_unique_count >= min_texts) & (2 * mostly_unique_count > F.count("*"))
    ).alias("is_template")
    by_line_df = (
        by_text_df.select("is_mostly_own", F.explode("lines").alias("line"))
        .groupBy("line")
        .agg(is_template)
    )
    occurrences_df = lookup_join(
        shared_lines_df, by_line_df.filter("is_template"), ["line"], "left_semi"
    )
    return stage(
        occurrences_df.groupBy("text_hash").agg(
            F.collect_list("place").alias("template_lines")
        )
    )


def _text_hash() -> Column:
    return F.struct(
        F.xxhash64("text").alias("high"), F.crc32(text_or_empty()).alias("low")
    )


def _with_template_lines(
    docs: DataFrame, templates: DataFrame, output_col: str
) -> DataFrame:
    join_key = unique_name("text_hash")
    keyed_df = docs.withColumn(join_key, _text_hash())
    return lookup_join(
        keyed_df, templates.toDF(join_key, output_col), [join_key], stored=True
    ).drop(join_key)


def _map_line_features(
    docs: DataFrame,
    template_lines: Column,
    compute: Callable[[TextCounts, np.ndarray], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to the counts and line features of each block of texts."""

    def process_block(block: pa.StructArray) -> Sequence:
        counts = TextCounts.of(block.field("text"))
        return compute(counts, extract_line_features(counts, block.field("places")))

    line_indices = (
        F.coalesce(template_lines, F.array()).cast("array<int>").alias("places")
    )
    input_struct = F.struct(text_or_empty().alias("text"), line_indices)
    return map_column_blocks(
        docs,
        input_struct,
        lambda block: pc.binary_length(block.field("text")),
        process_block,
        schema,
    )


def build_weak_line_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_ids: int = 4000,
    templates: DataFrame | None = None,
) -> DataFrame:
    """Derive weak line-level training labels from document-level labels, for at most `max_ids` labelled ids.

    `boilerplate` flags every line of a low-quality document, and the `template_lines` of any document. Template lines
    come from `templates`, which defaults to `find_templates` over the whole corpus.
    """
    templates = find_templates(docs) if templates is None else templates
    examples = _with_template_lines(
        stage(sample_labelled_texts(docs, labels, max_ids)), templates, "template_lines"
    )

    def extract_template_flags(
        counts: TextCounts, features: np.ndarray
    ) -> list[pa.Array]:
        return [pa.ListArray.from_arrays(counts.line_offsets, features[:, -1] > 0)]

    flagged_df = _map_line_features(
        examples,
        F.col("template_lines"),
        extract_template_flags,
        "is_template array<boolean>",
    )
    boilerplate = F.transform(
        "is_template", lambda is_template: is_template | (F.col("quality") < 0.5)
    )
    return flagged_df.select("text", boilerplate.alias("boilerplate"), "template_lines")


def fit_line_model(examples: DataFrame, max_sequences: int = 5000) -> ChainCrf:
    """Train a CRF on `text`, `boilerplate` (one flag per line) and an optional `template_lines` column.

    Rows without exactly one non-null flag per line are skipped. Texts are split into sequences of 32 lines, and the
    features of at most `max_sequences` are collected. With no examples, the model labels every line as content.
    """

    def flatten_features(counts: TextCounts, features: np.ndarray) -> list[pa.Array]:
        return [
            pa.ListArray.from_arrays(
                counts.line_offsets * _NUM_LINE_FEATURES, features.ravel()
            )
        ]

    template_lines = (
        F.col("template_lines") if "template_lines" in examples.columns else F.lit(None)
    )
    num_labels = F.size("boilerplate")
    sequences_df = (
        _map_line_features(
            examples, template_lines, flatten_features, "features array<double>"
        )
        .filter(
            (num_labels * _NUM_LINE_FEATURES == F.size("features"))
            & (num_labels == F.size(F.array_compact("boilerplate")))
        )
        .select(
            F.inline(
                F.transform(
                    F.sequence(F.lit(0), num_labels - 1, F.lit(_SEQUENCE_LINES)),
                    lambda start: F.struct(
                        F.slice(
                            "features",
                            start * _NUM_LINE_FEATURES + 1,
                            _SEQUENCE_LINES * _NUM_LINE_FEATURES,
                        ),
                        F.slice("boilerplate", start + 1, _SEQUENCE_LINES).cast(
                            "array<int>"
                        ),
                    ),
                )
            ).alias("features", "labels")
        )
    )
    sample = bounded_sample(stage(sequences_df), max_sequences).toArrow()
    offsets = sizes_to_offsets(pc.list_value_length(sample["labels"]).to_numpy())
    return fit_crf(
        lists_to_matrix(sample["features"], _NUM_LINE_FEATURES),
        lists_to_matrix(sample["labels"], 1).ravel(),
        offsets,
    )


def apply_quality_rules(
    docs: DataFrame,
    model: ChainCrf,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
    templates: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the quality rules on each row's full text. `templates` defaults to `find_templates(docs)`.

    Adds or overwrites these columns:

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`, as defined by `TextCounts`;
    - `boilerplate`, a flag per line, and `content_share`, the fraction of word characters in non-boilerplate lines;
    - `base_failed`: the text has too few words, or too many words in repeated windows;
    - `kept`: `base_failed` is false and `content_share` is at least `min_content_share`.

    Null and empty texts get zero counts and are not kept. Duplicate rows and rows with null ids are evaluated on their
    text like any other. Labelling ties resolve to content, and empty input gives empty output. Time and memory per
    text are linear in its number of words and lines.
    """

    def compute_metrics(counts: TextCounts, features: np.ndarray) -> list:
        is_boilerplate = model.decode(features, counts.line_offsets) == 1
        word_chars = counts.per_line["word_chars"]
        return [
            *[counts.total(counts.per_line[name]) for name in _COUNT_COLUMNS.values()],
            pa.ListArray.from_arrays(counts.line_offsets, is_boilerplate),
            counts.total(word_chars * ~is_boilerplate)
            / np.maximum(counts.total(word_chars), 1),
        ]

    schema = (
        "".join(f"{name} bigint, " for name in _COUNT_COLUMNS)
        + "boilerplate array<boolean>, content_share double"
    )
    num_words = F.col("n_words")
    base_failed = (num_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * num_words
    )
    template_col = unique_name("template_lines")
    joined_df = _with_template_lines(
        docs, find_templates(docs) if templates is None else templates, template_col
    )
    metrics_df = _map_line_features(
        joined_df, F.col(template_col), compute_metrics, schema
    ).drop(template_col)
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("content_share") >= min_content_share),
        }
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and rule results, using a line model trained on the corpus and its labels."""
    docs = read_documents(spark, data_dir)
    templates = find_templates(docs)
    model = fit_line_model(
        build_weak_line_labels(
            docs, read_table(spark, data_dir, "labels"), templates=templates
        )
    )
    return apply_quality_rules(docs, model, templates=templates).select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "content_share",
        F.size(F.array_remove("boilerplate", False))
        .cast("bigint")
        .alias("n_boilerplate_lines"),
    )
