"""Tests for the next-word model's shuffle and write costs, using synthetic documents of random words."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from loadbay.operators.joins import partial_broadcast_join
from loadbay.plans.text.counting import MAX_PAIRS_PER_BLOCK, count_next_words
from loadbay.session import HOT_KEY_ROWS
from tests.support import assert_rows, rows, settings

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def random_texts(count, length, vocab_size):
    rng = Random(0)
    words = [f"w{rank}" for rank in range(vocab_size)]
    return [
        " ".join(
            rng.choices(words, [1 / (rank + 1) for rank in range(vocab_size)], k=length)
        )
        for _ in range(count)
    ]


def test_counts_are_exact_across_blocks_and_hot_context_is_distributed(spark, frame):
    pairs = (
        [("hot", f"w{i % 500}") for i in range(2000)]
        + [("é \r", "\x00'")] * 3
        + [("", "a")]
    )
    limits = {
        MAX_PAIRS_PER_BLOCK.setting: 50,
        HOT_KEY_ROWS.setting: 10,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 30,
    }
    with settings(spark, limits):
        counts = rows(
            count_next_words(frame(pairs, "context string, word string")).select(
                "*", F.spark_partition_id()
            )
        )
    assert sorted(
        ((context, word), count) for context, word, count, _ in counts
    ) == sorted(Counter(pairs).items())
    assert max(Counter(partition_id for *_, partition_id in counts).values()) < 100


def test_partial_broadcast_join_matches_plain_join(spark, as_if_large):
    facts = spark.range(200).selectExpr("id", "nullif(id % 50, 3) AS key")
    dimension = spark.range(40).selectExpr(
        "id AS key", "1000 div (id * id + 1) AS uses"
    )
    for how in ("left", "inner"):
        assert_rows(
            partial_broadcast_join(facts, dimension, "key", "uses", how),
            rows(facts.join(dimension, "key", how)),
        )
