"""Load revenue for the posting periods that closed the previous two months."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.money import total
from loadbay.functions.times import month_end, utc
from loadbay.operators.aggregates import top_k_distinct
from loadbay.operators.cleaning import add_load_metadata
from loadbay.operators.joins import semi_join_or_all
from loadbay.sinks.run_log import Run, RunLog
from loadbay.sinks.tables import PeriodTable, SnapshotTable
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_tables
from loadbay.sources.jdbc import DatabaseTable
from loadbay.staging import stage_with_metrics

CLOSED_MONTHS = 2
# The finance system reports a period's end date this many days before its actual last day.
END_DATE_LAG_DAYS = 1


def posting_periods(periods: DataFrame) -> DataFrame:
    """Return the periods that revenue can be posted to, keyed by `postingperiod`, with their actual `last_day`."""
    posting = periods.filter(F.col("isposting") == "T").withColumnRenamed(
        "id", "postingperiod"
    )
    return posting.withColumn("last_day", F.date_add("enddate", END_DATE_LAG_DAYS))


def choose_closed_periods(
    revenue: DataFrame, periods: DataFrame, as_of: date
) -> list[int]:
    """Return the two highest IDs of posting periods that have revenue and close one of the two months before `as_of`.

    Few periods end on those two month ends, so their IDs are collected into a literal filter for predicate pushdown.
    """
    month_ends = [
        month_end(F.lit(as_of), months_back)
        for months_back in range(1, CLOSED_MONTHS + 1)
    ]
    candidates = (
        posting_periods(periods)
        .filter(F.col("last_day").isin(month_ends))
        .select("postingperiod")
    )
    posted_revenue = revenue.filter(
        F.col("postingperiod").isin(
            [period_id for (period_id,) in candidates.collect()]
        )
    )
    return [
        period_id
        for (period_id,) in top_k_distinct(
            posted_revenue, "postingperiod", CLOSED_MONTHS
        ).collect()
    ]


def load_closed_period_revenue(
    revenue: DataFrame,
    periods: DataFrame,
    target: SnapshotTable | DatabaseTable,
    as_of: date,
    log: RunLog,
    run: Run,
) -> DataFrame:
    """Reload and return the target with closed-period revenue, falling back to all revenue if no period qualifies."""
    with log.job("reload_revenue", run) as job:
        with job.step("periods") as step:
            period_ids = choose_closed_periods(revenue, periods, as_of)
            step.rows, step.message = (
                len(period_ids),
                (
                    f"periods {period_ids}"
                    if period_ids
                    else "no closed period; loading all rows"
                ),
            )
        with job.step("load") as step:
            job.rows = step.rows = target.reload(
                add_load_metadata(
                    semi_join_or_all(revenue, "postingperiod", period_ids), run.now
                )
            )
    return target.read()


def closed_period_revenue_load(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 2, 15)
) -> DataFrame:
    """Load and return the revenue lines of the last two periods closed before `as_of`."""
    warehouse = Warehouse.scratch(spark, "revenue")
    run = Run(1, utc(as_of.year, as_of.month, as_of.day))
    revenue, periods = read_tables(
        spark, data_dir, "planned_revenue", "accounting_periods"
    )
    return load_closed_period_revenue(
        revenue,
        periods,
        warehouse.snapshot("closed_revenue"),
        as_of,
        RunLog(warehouse),
        run,
    )


def closed_period_backfill(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2022, 1, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Return the periods each month's load would select and its control totals, scanning revenue only once."""
    revenue, periods = read_tables(
        spark, data_dir, "planned_revenue", "accounting_periods"
    )
    period_totals, grand_totals = stage_with_metrics(
        revenue.groupBy("postingperiod").agg(
            F.count("*").alias("lines"), total(F.col("amount")).alias("posted")
        ),
        lines=F.zeroifnull(F.sum("lines")),
        posted=total(F.col("posted")),
    )
    load_months = F.array(
        *[
            F.add_months(F.date_add("last_day", 1), offset)
            for offset in range(CLOSED_MONTHS)
        ]
    )
    period_rank = F.col("place")
    monthly_selections = (
        posting_periods(periods)
        .filter(F.col("last_day") == month_end(F.col("last_day")))
        .join(period_totals, "postingperiod")
        .withColumn("as_of", F.explode(load_months))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("as_of").orderBy(F.desc("postingperiod"))
            ),
        )
        .groupBy("as_of")
        .agg(
            F.count("*").cast("int").alias("candidates"),
            F.max("postingperiod").alias("first_period"),
            F.max(F.when(period_rank == 2, F.col("postingperiod"))).alias(
                "second_period"
            ),
            F.sum(F.when(period_rank <= CLOSED_MONTHS, F.col("lines"))).alias("lines"),
            total(F.when(period_rank <= CLOSED_MONTHS, F.col("posted"))).alias(
                "posted"
            ),
        )
    )
    months = F.sequence(
        F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH")
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(months).alias("as_of"))
        .join(monthly_selections, "as_of", "left")
        .select(
            "as_of",
            F.zeroifnull("candidates").alias("candidates"),
            "first_period",
            "second_period",
            F.col("candidates").isNull().alias("loads_everything"),
            F.coalesce("lines", F.lit(grand_totals["lines"])).alias("line_count"),
            F.coalesce("posted", F.lit(grand_totals["posted"])).alias("amount"),
        )
    )


def replace_posting_periods(
    history: PeriodTable, extract: DataFrame, period_ids: Sequence[int]
) -> int:
    """Overwrite only the given periods in `history` with the extract's rows, clearing any that the extract lacks."""
    return history.replace_periods(
        extract.filter(F.col(history.period).isin(list(period_ids))), emptied=period_ids
    )


def periods_ending(periods: DataFrame, start_date: date, end_date: date) -> list[int]:
    """Return the IDs of posting periods whose reported end date is between `start_date` and `end_date`, inclusive."""
    matching_periods = posting_periods(periods).filter(
        F.col("enddate").between(start_date, end_date)
    )
    return [
        period_id for (period_id,) in matching_periods.select("postingperiod").collect()
    ]
