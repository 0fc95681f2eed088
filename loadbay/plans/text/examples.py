"""Training examples: padded sequences of word ids, each labeled with the next word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.strings import words
from loadbay.plans.text.vocabulary import (
    PADDING_ID,
    encode_tokens,
    read_documents,
    store_vocabulary,
)
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import literal_rows

# Consecutive examples share all but one id. The codec can compress that overlap with plain encoding, but not with
# bit-packed dictionary encoding.
_EXAMPLE_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def build_padded_examples(encoded: DataFrame, width: int) -> DataFrame:
    """Return `pos`, the preceding `width` ids as `predictors`, and the `label` for each word after a document's first.

    The document is padded once and each example is a slice of it, so the work is linear and needs no shuffle.
    """
    padded = F.concat(F.array_repeat(F.lit(PADDING_ID), width), "word_ids")
    return (
        encoded.select("doc_id", "word_ids", padded.alias("padded"))
        .select(
            "doc_id", "padded", F.posexplode_outer("word_ids").alias("pos", "label")
        )
        .filter(F.col("pos") > 0)
        .select(
            "doc_id",
            "pos",
            F.slice("padded", F.col("pos") + 1, width).alias("predictors"),
            "label",
        )
    )


def one_hot(label: Column, size: int) -> Column:
    """Build a sparse one-hot vector in Spark ML's storage layout, so it can be read back as an ML vector."""
    return F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).alias("size"),
        F.array(label).alias("indices"),
        F.array(F.lit(1.0)).alias("values"),
    )


def write_examples(
    warehouse: Warehouse, documents: DataFrame, context_words: int = 16
) -> DataFrame:
    """Write `examples` with one-hot labels, plus the `vocabulary` and `example_layout` tables needed to use them.

    The example width is the context length required by the longest document, capped at `context_words`.
    """
    vocabulary = store_vocabulary(warehouse, documents)
    doc_lengths = documents.groupBy("doc_id").agg(
        F.sum(F.size(words(F.col("text")))).alias("word_count")
    )
    (max_length,) = doc_lengths.agg(F.max("word_count")).first()
    width = min(context_words, max((max_length or 0) - 1, 0))
    label_size = vocabulary.count() + 1
    encoded = encode_tokens(documents, ["doc_id"], vocabulary)
    examples = build_padded_examples(encoded, width).withColumn(
        "one_hot_label", one_hot(F.col("label"), label_size)
    )
    with warehouse.snapshot("examples").replacing(_EXAMPLE_WRITE_OPTIONS) as write:
        write(examples)
    warehouse.snapshot("example_layout").replace(
        literal_rows(
            warehouse.spark, [(width, label_size)], "width int, label_size int"
        )
    )
    return warehouse.read("examples")


def next_word_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training examples for all documents."""
    examples = write_examples(
        Warehouse.scratch(spark, "examples"), read_documents(spark, data_dir)
    )
    return examples.select(
        "doc_id",
        "pos",
        "predictors",
        "label",
        F.col("one_hot_label.size").alias("label_size"),
    )
