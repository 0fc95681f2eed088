"""Tests for the vocabulary, training examples, sampling and next-word model. The short texts are synthetic."""

import math
import re

import pytest
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql.types import StructType

from loadbay.plans.text import examples
from loadbay.sources.folders import read_table
from tests.support import assert_rows, measured_work, rows, settings

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def read_document_words(spark, data_dir):
    documents = rows(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return {
        doc_id: re.findall(r"[^ \t\n!-&(-/:-@\[-`{-~]+", (text or "").lower())
        for doc_id, text in documents
    }


def test_examples_are_padded_to_required_width_and_labels_read_as_sparse_vectors(
    spark, frame, warehouse
):
    examples_df = examples.write_examples(
        warehouse, frame([(1, "a b a"), (2, "c"), (3, "c a"), (4, "")], DOCUMENT_SCHEMA)
    )
    assert_rows(
        examples_df.drop("one_hot_label"),
        [(1, 1, [0, 1], 3), (1, 2, [1, 3], 1), (3, 1, [0, 2], 1)],
    )
    assert rows(warehouse.read("example_layout")) == [(2, 4)]
    vectors_df = spark.read.schema(
        StructType().add("label", "integer").add("one_hot_label", VectorUDT())
    ).parquet(*examples_df.inputFiles())
    assert all(
        vector == SparseVector(4, [label], [1.0])
        for label, vector in vectors_df.collect()
    )


def test_examples_with_sixteen_predictors_are_stored_compactly(spark, warehouse):
    text_expr = "array_join(transform(sequence(1, 1001), pos -> hex(pmod(xxhash64(id, pos), 5000))), ' ') AS text"
    with measured_work(spark) as metrics:
        examples_df = examples.write_examples(
            warehouse, spark.range(200).selectExpr("id AS doc_id", text_expr)
        )
    assert examples_df.count() == 200_000 and metrics.bytes_written < 12 * 200_000
