"""Document quality classifier using gradient-boosted trees trained only on text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.boosting import BoostedTrees, fit_trees, logistic
from loadbay.llm.documents import (
    bounded_sample,
    lists_to_matrix,
    read_documents,
    map_text_blocks,
)
from loadbay.llm.text_counts import PROFILE_WIDTH, TextCounts, build_text_profile
from loadbay.sources.folders import read_table
from loadbay.staging import stage

ACCEPTANCE_THRESHOLD = 0.3
_FOLDS = 5
_NUM_FEATURES = PROFILE_WIDTH + 2


def extract_document_features(texts: pa.Array) -> np.ndarray:
    """Return features for each text: length, character class and repetition ratios, and words-per-line statistics."""
    counts = TextCounts.of(texts)
    totals = counts.per_text()
    max_line_words = np.maximum.reduceat(
        counts.per_line["words"], counts.line_offsets[:-1]
    )
    layout_features = [
        totals["words"] / totals["lines"],
        max_line_words / np.maximum(totals["words"], 1),
    ]
    return np.column_stack([build_text_profile(totals), *layout_features]).astype(
        np.float32
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_ids: int
) -> DataFrame:
    """Return `doc_id`, `text` and `quality` for at most `max_ids` labelled ids, averaging the labels of each id."""
    mean_labels_df = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    return docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(mean_labels_df, max_ids)), "doc_id"
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000
) -> BoostedTrees:
    """Train a model to predict `labels.quality` (0 or 1, keyed by `doc_id`) on at most `max_rows` documents.

    Features are computed on the executors, so no text is collected to the driver. Labels with a null id or value are
    ignored. If there are no labels, the model scores every text 0.5.
    """
    features_df = map_text_blocks(
        sample_labelled_texts(docs, labels, max_rows),
        lambda texts: [list(extract_document_features(texts))],
        "statistics array<float>",
    )
    sample = bounded_sample(stage(features_df.drop("text")), max_rows).toArrow()
    return fit_trees(
        lists_to_matrix(sample["statistics"], _NUM_FEATURES),
        sample["quality"].to_numpy(),
    )


def score_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Add `score` (the probability of good quality) and `accepted` (`score >= threshold`) without a shuffle.

    Each row is scored independently on its full text, so duplicate rows and null ids need no special handling. Null
    and empty texts are scored as texts with no words. Existing columns with these names are overwritten, and empty
    input gives empty output.
    """

    def score_block(texts: pa.Array) -> list[np.ndarray]:
        return [logistic(model.margins(extract_document_features(texts)))]

    return map_text_blocks(docs, score_block, "score double").withColumn(
        "accepted", F.col("score") >= threshold
    )


def is_held_out() -> Column:
    """Return a predicate that is true for the 20% of ids held out for evaluation, and false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(0)


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train a quality model on the `documents` and `labels` tables in `data_dir`, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it was held out from training."""
    scored_df = score_quality(
        read_documents(spark, data_dir), fit_corpus_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.col("accepted").cast("int").alias("predicted"),
    )
