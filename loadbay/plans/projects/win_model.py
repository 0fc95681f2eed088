"""Logistic regression that predicts a project's win probability from its progress, health and size."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.times import iso_instant, utc
from loadbay.operators.joins import union_by_name
from loadbay.plans.projects.records import current_projects
from loadbay.plans.replay import FULL_LOAD_RUN
from loadbay.sinks.run_log import RunLog
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import literal_rows, read_table
from loadbay.staging import stage

INPUT_COLUMNS = (
    "total_tasks",
    "total_completed_tasks",
    "total_success_criteria",
    "total_completed_success_criteria",
    "health_color",
    "deal_amount",
    "active_days",
)


def _numeric_features() -> dict[str, Column]:
    """Build ratio and asinh-scaled features, imputing nulls with 0 and adding a missing-value indicator for each."""
    raw_features = {
        "tasks_done": F.try_divide("total_completed_tasks", "total_tasks"),
        "criteria_met": F.try_divide(
            "total_completed_success_criteria", "total_success_criteria"
        ),
        "deal_size": F.asinh(F.col("deal_amount").cast("double")),
        "age": F.asinh("active_days"),
    }
    imputed = {
        name: F.coalesce(value, F.lit(0.0)) for name, value in raw_features.items()
    }
    return imputed | {
        f"{name}_unknown": value.isNull().cast("double")
        for name, value in raw_features.items()
    }


def train_win_model(train_df: DataFrame, path: str) -> None:
    """Fit on projects with `INPUT_COLUMNS` and a non-null `won`, and save the model to `path`, which must not exist.

    One win and one loss with all-null inputs are added as a prior, so that a small or single-class dataset still fits.
    """
    features = _numeric_features()
    train_df = union_by_name(
        [
            train_df,
            literal_rows(train_df.sparkSession, [(True,), (False,)], "won boolean"),
        ]
    )
    stages = [
        FeatureHasher(inputCols=["health_color"], outputCol="health", numFeatures=256),
        VectorAssembler(inputCols=[*features, "health"], outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.05, maxIter=25, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(
        train_df.withColumns(features | {"label": F.col("won").cast("double")})
    ).save(path)


def score_projects(projects: DataFrame, path: str) -> DataFrame:
    """Add `win_probability` from the saved model."""
    scored = PipelineModel.load(path).transform(
        projects.withColumns(_numeric_features())
    )
    return scored.select(
        *projects.columns, vector_to_array("probability")[1].alias("win_probability")
    )


def area_under_curve(scores: DataFrame) -> float:
    """Return the area under the ROC curve for scored projects with a known outcome."""
    labeled_df = scores.select(
        F.col("won").cast("double").alias("label"), "win_probability"
    ).dropna()
    return BinaryClassificationEvaluator(rawPredictionCol="win_probability").evaluate(
        labeled_df
    )


def project_win_model(
    spark: SparkSession, data_dir: str, trained_before: datetime = utc(2024, 1, 1)
) -> DataFrame:
    """Train on won or lost projects created before `trained_before`, and score all other projects."""
    result = F.col("result.status")
    won = F.when(result.isin("won", "lost"), result == "won")
    is_train = F.coalesce(
        won.isNotNull() & (iso_instant(F.col("created_at")) < F.lit(trained_before)),
        F.lit(False),
    )
    export = read_table(spark, data_dir, "project_export")
    warehouse = Warehouse.scratch(spark, "win_model")
    path = warehouse.folder("model")
    scores_table = warehouse.snapshot("win_scores")
    with RunLog(warehouse).job("score_projects", FULL_LOAD_RUN) as job:
        with job.step("train"):
            projects = stage(
                current_projects(
                    export, *INPUT_COLUMNS, won.alias("won"), is_train.alias("teaches")
                )
            )
            train_win_model(projects.filter("teaches"), path)
        with job.step("score") as step:
            scored = score_projects(projects.filter(~F.col("teaches")), path)
            job.rows = step.rows = scores_table.replace(
                scored.select("id", "won", "win_probability")
            )
            step.message = f"held-out area under the curve {area_under_curve(scores_table.read()):.3f}"
    return scores_table.read()
