"""Tests for results with no SQL equivalent: estimates are compared to exact counts, models scored on held-out rows."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loadbay.plans.fragments_sql import (
    current,
    with_valid_updated_at,
    instant,
    latest_responses,
)
from loadbay.plans.helpdesk import estimates
from loadbay.plans.helpdesk.field_reports import ticket_custom_field_table
from loadbay.plans.helpdesk.ticket_types import (
    predict_ticket_types,
    ticket_type_classifier,
    train_type_classifier,
)
from loadbay.plans.projects.win_model import project_win_model
from loadbay.sources.folders import read_table
from tests.support import assert_rows, data_folder, rows, run_sql


@pytest.fixture(params=["raw", "damaged"])
def data_dir(request, rough_dir):
    return data_folder("sf0.1") if request.param == "raw" else rough_dir


def test_approx_distinct_requesters_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT ['month_priority', 'month', NULL, 'all'][grouping(month, priority) + 1], month, priority,
               count(*), count(DISTINCT requester_id)
        FROM (SELECT *, date_trunc('month', updated_at)::DATE AS month FROM {with_valid_updated_at("ticket_export")})
        WHERE requester_id IS NOT NULL GROUP BY ROLLUP (month, priority)
    """
    expected = {row[:3]: row[3:] for row in rows(run_sql(exact_sql, data_dir))}
    estimated = rows(estimates.approx_active_requesters(spark, data_dir))
    assert len(estimated) == len(expected)
    for *group_key, row_count, requesters in estimated:
        exact_row_count, exact_requesters = expected[tuple(group_key)]
        assert row_count == exact_row_count and abs(
            requesters - exact_requesters
        ) <= max(2, 0.05 * exact_requesters)


def test_merging_overlapping_summaries_does_not_double_count_requesters(
    spark, rough_dir
):
    feed_df = read_table(spark, rough_dir, "ticket_export")
    full_df, subset_df = (
        estimates.requester_summaries(df)
        for df in (feed_df, feed_df.filter("status = 'open'"))
    )
    merged_df = estimates.requester_estimates(full_df.union(subset_df)).drop(
        "row_count"
    )
    assert_rows(
        merged_df, rows(estimates.requester_estimates(full_df).drop("row_count"))
    )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_sql = f"""
        SELECT date_trunc('month', fetched_at)::DATE, list(minutes ORDER BY minutes)
        FROM (SELECT *, (answer->>'$.ticket_metric.resolution_minutes.calendar')::INT AS minutes
            FROM {latest_responses("metrics")})
        WHERE minutes IS NOT NULL GROUP BY 1
    """
    by_month = dict(rows(run_sql(exact_sql, data_dir)))
    estimated = rows(estimates.approx_resolution_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in estimated) == sorted(
        (month, len(values)) for month, values in by_month.items()
    )
    for month, count, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                value
                in by_month[month][
                    max(math.floor((probability - 0.005) * count) - 1, 0) : math.ceil(
                        (probability + 0.005) * count
                    )
                ]
            )


def assert_frequent_tags(spark, data_dir):
    tag_counts = Counter(
        tag
        for (tags,) in rows(read_table(spark, data_dir, "ticket_export").select("tags"))
        for tag in tags or []
    )
    del tag_counts[None]
    estimated = rows(estimates.approx_frequent_tags(spark, data_dir))
    exact_total = tag_counts.total()
    assert {tag for tag, _, _ in estimated} >= {
        tag for tag, count in tag_counts.items() if count >= 0.01 * exact_total
    }
    for tag, estimate, total in estimated:
        assert (
            total == exact_total
            and tag_counts[tag] >= 0.008 * total
            and abs(estimate - tag_counts[tag]) <= 0.002 * total
        )


def test_frequent_tags(spark, data_dir):
    assert_frequent_tags(spark, data_dir)


def test_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    bucket = F.col("id") % 1000
    tag = (
        F.when(bucket < 10, "just enough")
        .when(bucket < 17, "too few")
        .otherwise(F.col("id").cast("string"))
    )
    spark.range(200_000).select(F.array(tag).alias("tags")).write.parquet(
        str(tmp_path / "ticket_export.parquet")
    )
    assert_frequent_tags(spark, str(tmp_path))


def test_custom_field_table_contains_latest_values_per_ticket(spark, rough_dir):
    field_ids = [
        field_id
        for (field_id,) in rows(
            run_sql(
                "SELECT id FROM ticket_fields WHERE title <> 'Current Summary' ORDER BY id",
                rough_dir,
            )
        )
    ]
    expected = []
    for ticket_id, fields in rows(
        run_sql(f"SELECT id, fields FROM {current('ticket_export')}", rough_dir)
    ):
        values = dict(field for field in fields or [] if field)
        expected.append(
            (
                ticket_id,
                *[
                    None if values.get(field) in ("", "X") else values.get(field)
                    for field in field_ids
                ],
            )
        )
    assert_rows(ticket_custom_field_table(spark, rough_dir), expected)


def get_training_labels(data_dir):
    """Map each current ticket ID to its type if it was created before the training cutoff, otherwise to None."""
    before_cutoff = f"{instant('created_at')} < TIMESTAMP '2024-01-01'"
    return dict(
        rows(
            run_sql(
                f"SELECT id, CASE WHEN {before_cutoff} THEN ticket_type END FROM {current('ticket_export')}",
                data_dir,
            )
        )
    )


def test_ticket_classifier_beats_majority_class_baseline(spark):
    label_counts = Counter(
        filter(None, get_training_labels(data_folder("sf0.01")).values())
    )
    predictions = rows(ticket_type_classifier(spark, data_folder("sf0.01")).dropna())
    accuracy = sum(
        actual == predicted for _, actual, predicted, _ in predictions
    ) / len(predictions)
    baseline = sum(
        actual == label_counts.most_common(1)[0][0] for _, actual, _, _ in predictions
    ) / len(predictions)
    assert accuracy >= baseline + 0.2


def test_predicts_known_type_for_all_non_training_tickets_even_without_text(
    spark, rough_dir
):
    labels = get_training_labels(rough_dir)
    predictions = rows(ticket_type_classifier(spark, rough_dir))
    assert sorted(row[0] for row in predictions) == sorted(
        ticket for ticket, label in labels.items() if label is None
    )
    assert {predicted for _, _, predicted, _ in predictions} <= set(labels.values()) - {
        None
    }
    assert all(0 <= confidence <= 1 for *_, confidence in predictions)


def test_classifier_retains_weak_features_in_large_vocabulary(frame, tmp_path):
    long_text = " ".join(f"w{i}" for i in range(21_000))
    schema = "id int, ticket_type string, subject string"
    examples = (
        [("task", long_text)] * 10
        + [("problem", long_text.replace("w", "v"))] * 10
        + [("task", "faint")] * 8
    )
    train_df = frame(
        [(0, *example) for example in examples + [("problem", "")] * 12], schema
    )
    train_type_classifier(train_df.withColumn("description", F.lit("")), str(tmp_path))
    test_df = frame([(1, None, "faint"), (2, None, "unheard")], schema).withColumn(
        "description", F.lit("")
    )
    assert_rows(
        predict_ticket_types(test_df, str(tmp_path)).select("id", "predicted_type"),
        [(1, "task"), (2, "problem")],
    )


def test_held_out_labels_do_not_leak_into_models(spark, rough_dir, tmp_path):
    is_holdout = F.col("created_at") > "2024-01-02"
    overrides_by_table = {
        "ticket_export": {
            "ticket_type": F.when(is_holdout, "other").otherwise(F.col("ticket_type"))
        },
        "project_export": {
            "result": F.when(
                is_holdout, F.col("result").withField("status", F.lit("won"))
            ).otherwise(F.col("result"))
        },
    }
    for name, overrides in overrides_by_table.items():
        read_table(spark, rough_dir, name).withColumns(overrides).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    for model in (ticket_type_classifier, project_win_model):
        before_df, after_df = (
            model(spark, folder).drop("actual_type", "won")
            for folder in (rough_dir, str(tmp_path))
        )
        assert_rows(after_df, rows(before_df))


def test_win_model_meets_minimum_auc_on_held_out_projects(spark):
    scores = defaultdict(list)
    for _, won, probability in rows(project_win_model(spark, data_folder("sf0.1"))):
        scores[won].append(probability)
    concordant_pairs = sum(
        won_score > lost_score
        for won_score in scores[True]
        for lost_score in scores[False]
    )
    assert concordant_pairs / (len(scores[True]) * len(scores[False])) >= 0.7


def test_projects_with_missing_features_are_scored(spark, rough_dir):
    scores = rows(project_win_model(spark, rough_dir))
    assert scores and all(0 <= probability <= 1 for *_, probability in scores)
