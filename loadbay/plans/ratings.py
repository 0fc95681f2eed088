"""Average ratings per catalogue entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.sinks.tables import SnapshotTable
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_tables
from loadbay.sources.jdbc import DatabaseTable


def average_ratings(
    catalogue: DataFrame, ratings: DataFrame, key: str, rated_key: str, rating: str
) -> DataFrame:
    """Return rated entries with `avg_rating`. Aggregating before the join avoids skew from popular entries."""
    averages = ratings.groupBy(F.col(rated_key).alias(key)).agg(
        F.avg(F.col(rating).cast("double")).alias("avg_rating")
    )
    return catalogue.join(averages, key)


def load_average_ratings(
    catalogue: DataFrame,
    ratings: DataFrame,
    target: SnapshotTable | DatabaseTable,
    key: str,
    rated_key: str,
    rating: str,
) -> DataFrame:
    """Overwrite the target's data and schema with the rated entries and return its contents."""
    target.replace(average_ratings(catalogue, ratings, key, rated_key, rating))
    return target.read()


def average_ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each part's average rating, using order quantity as the rating."""
    parts, order_lines = read_tables(spark, data_dir, "part", "lineitem")
    target = Warehouse.scratch(spark, "ratings").snapshot("average_ratings")
    return load_average_ratings(
        parts,
        order_lines,
        target,
        key="p_partkey",
        rated_key="l_partkey",
        rating="l_quantity",
    )
