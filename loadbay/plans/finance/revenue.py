"""Reports and feeds on planned revenue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.money import exact_sum, or_zero, total
from loadbay.functions.times import (
    classify_local_time,
    parse_local_timestamp,
    month_end,
    to_epoch,
    to_utc,
    utc_date,
)
from loadbay.operators.graphs import build_ancestor_closure
from loadbay.operators.joins import lookup_join
from loadbay.operators.ordered import with_window_columns, running_sum
from loadbay.plans.finance.closed_periods import posting_periods
from loadbay.plans.replay import FULL_LOAD_RUN
from loadbay.sinks.publishing import refresh_materialized
from loadbay.sinks.run_log import Run, RunLog
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_table, read_tables

FINANCE_ZONE = "America/New_York"
LAST_CLOSED_MONTH = date(2024, 6, 1)
MOVEMENTS = ("new", "returning", "expansion", "contraction", "churn")


def refresh_revenue_feed(
    warehouse: Warehouse,
    revenue: DataFrame,
    periods: DataFrame,
    accounts: DataFrame,
    year: int,
    run: Run,
) -> None:
    """Rebuild `revenue_detail` for a year, then rebuild `revenue_summary` from the stored detail table only."""

    def build_detail() -> DataFrame:
        year_periods = (
            posting_periods(periods)
            .filter(F.year("startdate") == year)
            .select("postingperiod", "periodname")
        )
        owners = accounts.select("account_id", "owner", "segment")
        return lookup_join(
            revenue.join(year_periods, "postingperiod"),
            owners,
            ["account_id"],
            stored=True,
        )

    def build_summary() -> DataFrame:
        return (
            warehouse.read("revenue_detail")
            .groupBy("postingperiod", "owner", "segment", "periodname")
            .agg(
                F.count("*").alias("line_count"),
                F.count_distinct("account_id").alias("account_count"),
                exact_sum(F.col("amount")).alias("amount"),
            )
        )

    with RunLog(warehouse).job("refresh_revenue_feed", run) as job:
        job.rows = refresh_materialized(
            warehouse,
            [("revenue_detail", build_detail), ("revenue_summary", build_summary)],
            job,
        )


def revenue_feed_refresh(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Refresh a year's revenue feed and return its summary per period, account owner and segment."""
    warehouse = Warehouse.scratch(spark, "revenue_feed")
    sources = read_tables(
        spark, data_dir, "planned_revenue", "accounting_periods", "accounts"
    )
    refresh_revenue_feed(warehouse, *sources, year, FULL_LOAD_RUN)
    return warehouse.read("revenue_summary")


def revenue_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posted revenue per product for every month, quarter and year.

    Lines are pre-aggregated by period, product and account before being rolled up the period hierarchy.
    """
    revenue, periods = read_tables(
        spark, data_dir, "planned_revenue", "accounting_periods"
    )
    period_names = periods.select(F.col("id").alias("period_id"), "periodname")
    ancestors = (
        build_ancestor_closure(periods, "id", "parent_id")
        .toDF("postingperiod", "period_id")
        .join(period_names, "period_id")
    )
    return (
        revenue.groupBy("postingperiod", "product", "account_id")
        .agg(F.count("*").alias("lines"), exact_sum(F.col("amount")).alias("posted"))
        .join(ancestors, "postingperiod")
        .groupBy("period_id", "product", "periodname")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_distinct("account_id").alias("account_count"),
            total(F.col("posted")).alias("amount"),
            total(
                F.when(F.col("postingperiod") == F.col("period_id"), F.col("posted"))
            ).alias("own_amount"),
        )
    )


def account_revenue_movement(
    spark: SparkSession, data_dir: str, last_month: date = LAST_CLOSED_MONTH
) -> DataFrame:
    """Classify each account's monthly revenue changes as new, returning, expansion, contraction or churn.

    Only months with positive revenue are kept, so each window partition has at most one row per calendar month. The
    first missing month after an active month counts as churn.
    """
    revenue, periods = read_tables(
        spark, data_dir, "planned_revenue", "accounting_periods"
    )
    period_months = (
        posting_periods(periods)
        .select("postingperiod", F.trunc("startdate", "month").alias("month"))
        .dropna()
    )
    month = F.col("month")
    amount = F.col("earned")
    zero = or_zero(F.lit(None))
    window = Window.partitionBy("account_id").orderBy(month)
    active_months = (
        revenue.dropna(subset="account_id")
        .join(period_months, "postingperiod")
        .groupBy("account_id", "month")
        .agg(exact_sum(F.col("amount")).alias("earned"))
        .filter(amount > 0)
        .withColumns(
            {
                "is_first": F.lag(month).over(window).isNull(),
                "before": or_zero(
                    F.when(
                        F.lag(month).over(window) == F.add_months(month, -1),
                        F.lag(amount).over(window),
                    )
                ),
                "goes_on": F.lead(month)
                .over(window)
                .eqNullSafe(F.add_months(month, 1)),
            }
        )
    )
    previous_amount = F.col("before")
    movement = (
        F.when(F.col("is_first"), "new")
        .when(previous_amount == 0, "returning")
        .when(amount > previous_amount, "expansion")
        .when(amount < previous_amount, "contraction")
    )
    current_row = [month, amount, previous_amount, movement]
    churn_row = [
        F.add_months(month, 1),
        zero,
        amount,
        F.when(~F.col("goes_on"), "churn"),
    ]
    stacked = F.stack(F.lit(2), *current_row, *churn_row).alias(
        "revenue_month", "amount", "previous_amount", "movement"
    )
    return active_months.select("account_id", stacked).filter(
        F.col("movement").isNotNull() & (F.col("revenue_month") <= F.lit(last_month))
    )


def revenue_monthly_bridge(
    spark: SparkSession, data_dir: str, last_month: date = LAST_CLOSED_MONTH
) -> DataFrame:
    """Reconcile opening to closing recurring revenue by movement type, for each month with a change.

    `net_retention` is this month's revenue from accounts active last month, divided by the opening total.
    """
    change = F.col("amount") - F.col("previous_amount")
    monthly_totals = (
        account_revenue_movement(spark, data_dir, last_month)
        .groupBy("revenue_month")
        .agg(
            *[
                total(F.when(F.col("movement") == movement, change)).alias(
                    f"{movement}_amount"
                )
                for movement in MOVEMENTS
            ],
            total(change).alias("change"),
        )
    )
    opening = or_zero(F.col("closing_amount") - F.col("change"))
    retained = (
        opening
        + F.col("expansion_amount")
        + F.col("contraction_amount")
        + F.col("churn_amount")
    )
    return with_window_columns(
        monthly_totals,
        [],
        ["revenue_month"],
        closing_amount=running_sum(F.col("change")),
    ).select(
        "revenue_month",
        opening.alias("opening_amount"),
        *[f"{movement}_amount" for movement in MOVEMENTS],
        "closing_amount",
        F.try_divide(retained.cast("double"), opening.cast("double")).alias(
            "net_retention"
        ),
    )


def revenue_times_to_utc(
    spark: SparkSession, data_dir: str, zone: str = FINANCE_ZONE
) -> DataFrame:
    """Convert each line's local modification time to UTC, flagging times in a daylight saving gap or overlap."""
    local_ts = F.col("reading")
    utc_ts = to_utc(local_ts, zone)
    lines = read_table(spark, data_dir, "planned_revenue").select(
        "id", parse_local_timestamp(F.col("lastmodified")).alias("reading")
    )
    return lines.select(
        "id",
        classify_local_time(local_ts, zone).alias("kind"),
        utc_ts.alias("modified_at"),
        to_epoch(utc_ts).alias("modified_epoch"),
        month_end(utc_date(local_ts)).alias("local_month_end"),
        month_end(utc_date(utc_ts)).alias("utc_month_end"),
    )
