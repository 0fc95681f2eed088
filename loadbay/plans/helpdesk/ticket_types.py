"""A naive Bayes classifier that predicts a ticket's type from its subject and description.

The model is stored as two tables: `types`, and `weights` for an uncapped vocabulary of informative words. Inference is a join.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.strings import words
from loadbay.functions.times import iso_instant, utc
from loadbay.operators.aggregates import agreement_rate
from loadbay.operators.joins import lookup_join
from loadbay.operators.versions import current_version
from loadbay.plans.replay import FULL_LOAD_RUN
from loadbay.sinks.run_log import RunLog
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import literal_rows, read_table, table_path
from loadbay.staging import stage, write_with_metrics

# Decimal sums are order-independent, so ties between types are broken deterministically.
_WEIGHT_TYPE = "decimal(12,9)"


def _distinct_words() -> Column:
    return F.array_distinct(words(F.concat_ws(" ", "subject", "description")))


def select_informative_words(
    labeled_df: DataFrame, class_sizes: dict[str, int]
) -> DataFrame:
    """Select each `word` associated with the type by a chi-squared test; `holders` is its document frequency per type."""
    ticket_count = sum(class_sizes.values())
    dof = len(class_sizes) - 1
    class_doc_freqs = F.array(
        *[F.count_if(F.col("ticket_type") == name) for name in class_sizes]
    )
    doc_freq = sum(F.col("holders")[index] for index in range(len(class_sizes)))
    weighted_square_sum = sum(
        F.pow(F.col("holders")[index], 2) / size
        for index, size in enumerate(class_sizes.values())
    )
    chi_squared = F.try_divide(
        weighted_square_sum * ticket_count / doc_freq - doc_freq,
        1 - doc_freq / ticket_count,
    )
    return (
        labeled_df.select("ticket_type", F.explode(_distinct_words()).alias("word"))
        .groupBy("word")
        .agg(class_doc_freqs.alias("holders"))
        .filter(chi_squared > dof + 2 * math.sqrt(2 * dof))
    )


def train_type_classifier(labeled_df: DataFrame, path: str) -> None:
    """Fit on the full text of stored tickets labeled with a `ticket_type`, and save the model under `path`.

    Uninformative words only add noise and are dropped. Each word is counted once per ticket, so a pasted log
    cannot dominate the counts.
    """
    class_sizes = dict(sorted(labeled_df.groupBy("ticket_type").count().collect()))
    if not class_sizes:
        raise ValueError("There is no typed ticket to learn from")
    weights = F.transform("holders", lambda count: F.log1p(count).cast(_WEIGHT_TYPE))
    word_totals = F.array(
        *[
            F.zeroifnull(F.sum(F.col("holders")[index]))
            for index in range(len(class_sizes))
        ]
    )
    weights_df = select_informative_words(labeled_df, class_sizes).withColumn(
        "weights", weights
    )
    metrics = write_with_metrics(
        weights_df, table_path(path, "weights"), uses=word_totals
    )
    class_params = [
        (name, math.log(size), math.log(max(1, word_total + metrics["rows"])))
        for (name, size), word_total in zip(class_sizes.items(), metrics["uses"])
    ]
    types_df = literal_rows(
        labeled_df.sparkSession,
        class_params,
        "name string, prior double, cost_per_word double",
    )
    types_df.write.parquet(table_path(path, "types"))


def predict_ticket_types(tickets_df: DataFrame, path: str) -> DataFrame:
    """Score tickets with the saved model; return `id`, `actual_type`, `predicted_type` and `confidence`, but no text."""
    class_params = sorted(read_table(tickets_df.sparkSession, path, "types").collect())
    weights_df = read_table(tickets_df.sparkSession, path, "weights").select(
        "word", "weights"
    )
    words_df = tickets_df.select(
        "id", "ticket_type", F.explode_outer(_distinct_words()).alias("word")
    )
    scores = [
        log_prior
        + F.zeroifnull(F.sum(F.col("weights")[index]))
        - log_normalizer * F.count("weights")
        for index, (_, log_prior, log_normalizer) in enumerate(class_params)
    ]
    max_score = F.array_max("scores")
    return (
        lookup_join(words_df, weights_df, ["word"], stored=True)
        .groupBy("id", F.col("ticket_type").alias("actual_type"))
        .agg(F.array(*scores).alias("scores"))
        .select(
            "id",
            "actual_type",
            F.lit([row.name for row in class_params])[
                F.array_position("scores", max_score) - 1
            ].alias("predicted_type"),
            (
                1
                / F.aggregate(
                    "scores",
                    F.lit(0.0),
                    lambda acc, score: acc + F.exp(score - max_score),
                )
            ).alias("confidence"),
        )
    )


def ticket_type_classifier(
    spark: SparkSession, data_dir: str, trained_before: datetime = utc(2024, 1, 1)
) -> DataFrame:
    """Train on the labeled tickets created before `trained_before`, and predict a type for all others."""
    is_before_cutoff = iso_instant(F.col("created_at")) < F.lit(trained_before)
    is_training = F.coalesce(
        F.col("ticket_type").isNotNull() & is_before_cutoff, F.lit(False)
    ).alias("teaches")
    feed_df = read_table(spark, data_dir, "ticket_export")
    warehouse = Warehouse.scratch(spark, "ticket_types")
    path = warehouse.folder("model")
    predictions = warehouse.snapshot("proposed_types")
    with RunLog(warehouse).job("propose_ticket_types", FULL_LOAD_RUN) as job:
        with job.step("train"):
            tickets_df = stage(
                current_version(
                    feed_df, "ticket_type", "subject", "description", is_training
                )
            )
            train_type_classifier(tickets_df.filter("teaches"), path)
        with job.step("predict") as step:
            job.rows = step.rows = predictions.replace(
                predict_ticket_types(tickets_df.filter(~F.col("teaches")), path)
            )
            accuracy = agreement_rate(
                predictions.read(), "predicted_type", "actual_type"
            )
            step.message = f"held-out accuracy {accuracy}"
    return predictions.read()
