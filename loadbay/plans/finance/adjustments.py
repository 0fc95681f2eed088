"""Apply manually authored CSV adjustment files to accounts.

Each file is accepted or rejected as a whole: one invalid line or duplicate account ID rejects it. An empty cell leaves
the existing value unchanged. Input lines have `line_id`, `file_name`, `dropped_at`, `line_no` and `line_text`, and are
applied in order of `dropped_at`, then `line_id`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.strings import normalize_id
from loadbay.operators.joins import lookup_join, union_by_name
from loadbay.operators.ordered import with_window_columns, previous
from loadbay.operators.skipping import KeySet
from loadbay.session import run_concurrently
from loadbay.sinks.keyed import KeyedTable
from loadbay.sinks.run_log import Run, RunLog
from loadbay.sinks.tables import LogTable
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.csv_files import cell_value, split_csv_strict
from loadbay.sources.drop_folder import archive_files, claim_files, read_lines
from loadbay.sources.folders import read_table, read_tables
from loadbay.staging import stage, unique_name

# Expected columns of an adjustment file, and validation patterns for its two numeric fields.
HEADER = ("account_id", "segment", "owner", "balance", "note")
ACCOUNT_ID_PATTERN = r"\A[0-9]{1,18}([.]0)?\z"
BALANCE_PATTERN = r"\A-?[0-9]{1,16}([.][0-9]{1,2})?\z"

ADJUSTABLE_COLUMNS = ("segment", "owner", "balance")
SUCCEEDED, FAILED = "succeeded", "failed"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns, setting `problem` if invalid. Headers and empty lines have `is_data` false."""
    raw_columns = {
        name: cell_value(F.get("_cells", index)) for index, name in enumerate(HEADER)
    }
    validation_error = (
        F.when(~F.col("is_data"), None)
        .when(F.col("_cells").isNull(), "shape")
        .when(
            ~F.coalesce(F.col("account_id").rlike(ACCOUNT_ID_PATTERN), F.lit(False)),
            "account_id",
        )
        .when(~F.col("balance").rlike(BALANCE_PATTERN), "balance")
    )
    typed_columns = {name: F.col(name) for name in HEADER} | {
        "account_id": normalize_id(F.col("account_id")).try_cast("bigint"),
        "balance": F.col("balance").try_cast("decimal(18,2)"),
    }
    return (
        lines.withColumn(
            "is_data", (F.col("line_no") != 1) & (F.col("line_text") != "")
        )
        .withColumn(
            "_cells",
            F.when(F.col("is_data"), split_csv_strict(F.col("line_text"), len(HEADER))),
        )
        .withColumns(raw_columns)
        .withColumn("problem", validation_error)
        .withColumns(
            {
                name: F.when(F.col("problem").isNull(), value)
                for name, value in typed_columns.items()
            }
        )
        .drop("_cells")
    )


def _header_cells() -> Column:
    return F.transform(F.split("line_text", ","), cell_value)


def _is_unexpected_header() -> Column:
    return (F.col("line_no") == 1) & (_header_cells() != F.lit(list(HEADER)))


def header_differences(lines: DataFrame) -> DataFrame:
    """Return the files whose first line does not match `HEADER`, with their missing and unknown columns."""
    expected = F.lit(list(HEADER))
    actual = _header_cells()
    return lines.filter(_is_unexpected_header()).select(
        "file_name",
        F.col("line_text").alias("header"),
        F.array_except(expected, actual).alias("missing_columns"),
        F.array_except(actual, expected).alias("unknown_columns"),
    )


def validate_files(
    parsed: DataFrame,
    accounts: DataFrame,
    *file_columns: str,
    require_header: bool = False,
) -> DataFrame:
    """Return one row per file with its `outcome`, validation counts and number of lines for unknown accounts.

    Cells are mapped to columns by position. With `require_header`, a file also fails if its column names or their
    order differ from `HEADER`.
    """
    file_keys = ["file_name", *file_columns]
    line_count = F.col("lines")
    is_valid = F.col("account_id").isNotNull()
    bad_headers = F.count_if(F.lit(require_header) & _is_unexpected_header())
    per_account = parsed.groupBy(*file_keys, "account_id").agg(
        F.count_if("is_data").alias("lines"), bad_headers.alias("odd")
    )
    known_accounts = accounts.select("account_id", F.lit(True).alias("known"))
    counts = (
        lookup_join(per_account, known_accounts, ["account_id"], stored=True)
        .groupBy(*file_keys)
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum(F.when(is_valid, 0).otherwise(line_count)).alias("bad_lines"),
            F.count_if(is_valid & (line_count > 1)).alias("repeated_accounts"),
            F.sum(
                F.when(is_valid & F.col("known").isNull(), line_count).otherwise(0)
            ).alias("unknown_lines"),
            F.sum("odd").alias("odd_headers"),
        )
    )
    error_count = F.col("bad_lines") + F.col("repeated_accounts") + F.col("odd_headers")
    return counts.withColumn(
        "outcome", F.when(error_count > 0, FAILED).otherwise(SUCCEEDED)
    ).drop("odd_headers")


def accepted_lines(
    parsed: DataFrame, file_results: DataFrame, file_key: str = "file_name"
) -> DataFrame:
    """Return the typed data lines of the files that passed validation. The `file_key` column identifies each file."""
    rejected_files = file_results.filter(F.col("outcome") == FAILED).select(file_key)
    data_lines = parsed.filter("is_data").drop("is_data", "problem", "line_text")
    return lookup_join(data_lines, rejected_files, [file_key], "left_anti")


def adjusted_accounts(accounts: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the accounts updated with the latest non-null value per column and their count of applied lines.

    `applied` must contain the full adjustment history of every account it references. Other accounts are unchanged.
    """
    sort_key = F.struct("dropped_at", "line_id")
    latest_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
        for name in ADJUSTABLE_COLUMNS
    ]
    changes = applied.groupBy("account_id").agg(
        F.struct(*latest_values, F.count("*").alias("lines")).alias("_change")
    )
    previous_count = (
        F.col("adjustments") if "adjustments" in accounts.columns else F.lit(0)
    )
    return (
        accounts.join(changes, "account_id", "left")
        .withColumns(
            {
                name: F.coalesce(F.col("_change")[name], name)
                for name in ADJUSTABLE_COLUMNS
            }
        )
        .withColumn("adjustments", F.coalesce("_change.lines", previous_count))
        .drop("_change")
    )


def apply_adjustment_files(
    warehouse: Warehouse,
    ready_folder: str,
    run: Run,
    dimension: str = "accounts",
    receipts: DataFrame | None = None,
    require_header: bool = True,
) -> DataFrame:
    """Apply the files in `ready_folder` to the dimension table, archive them, and return the updated dimension.

    Files are applied in order of modification time, unless `receipts` provides `dropped_at` and `line_id` per
    `file_name` and `line_no`. A file already applied with the same name and content has no effect. Lines from the other
    accepted files are appended to `applied_adjustments`, and the accounts referenced in this run are recomputed from
    that log, so it is safe to rerun after a failure at any step. No other accounts are written.
    """
    spark = warehouse.spark
    staging = warehouse.snapshot("staged_adjustments")

    def parse_files() -> DataFrame:
        return stage(
            parse_lines(
                _join_receipts(
                    read_lines(spark, claim_files(spark, ready_folder)), receipts
                )
            )
        )

    with RunLog(warehouse).job("apply_adjustments", run) as job:
        with job.step("stage") as step:
            parsed, accounts = run_concurrently(
                spark,
                [parse_files, partial(_get_dimension_table, warehouse, dimension)],
            )
            referenced_accounts = stage(
                accounts.lookup(KeySet.of(parsed.select("account_id").dropna()))
            )
            file_results = stage(
                validate_files(
                    parsed,
                    referenced_accounts,
                    "file_path",
                    require_header=require_header,
                )
            )
            data_lines = parsed.filter("is_data").drop(
                "is_data", "problem", "line_text"
            )
            accepted = lookup_join(
                data_lines,
                _distinct_accepted_files(parsed, file_results),
                ["file_path"],
                "inner",
            )
            staged_count = step.rows = staging.replace(accepted.drop("file_path"))

        staged_accounts = (
            staging.read().groupBy("account_id").agg(F.count("*").alias("line_count"))
        )
        reports = {
            "rejected_adjustment_files": file_results.filter(
                F.col("outcome") == FAILED
            ),
            "unknown_accounts": staged_accounts.join(
                referenced_accounts, "account_id", "left_anti"
            ),
            "header_differences": header_differences(parsed),
        }
        steps = {
            f"report {name}": partial(warehouse.snapshot(name).replace, df)
            for name, df in reports.items()
        }
        applied = warehouse.log("applied_adjustments", sorted_by=["account_id"])
        steps["record"] = partial(_append_new_files, applied, staging.read(), run)
        job.rows = job.steps_at_once(steps)["record"]

        if staged_count:
            with job.step("update") as step:
                staged_keys = KeySet.of(staging.read().select("account_id"))
                affected_accounts, history = (
                    staged_keys.pick(df, ["account_id"])
                    for df in (referenced_accounts, applied.read())
                )
                step.rows = accounts.upsert(
                    adjusted_accounts(affected_accounts, history),
                    accounts.state().version + 1,
                )
        with job.step("archive") as step:
            step.rows = archive_files(file_results)
    return accounts.read()


def _get_dimension_table(warehouse: Warehouse, name: str) -> KeyedTable:
    """Return the dimension as a keyed table, using the latest full load, if any, as its base without copying it."""
    table = warehouse.keyed(name, ["account_id"])
    snapshot = warehouse.snapshot(name)
    if version := snapshot.version():
        default_count_sql = (
            "" if "adjustments" in snapshot.read().columns else ", 0L AS adjustments"
        )
        table.start_from(f"SELECT *{default_count_sql} FROM {version}")
    return table


def _distinct_accepted_files(lines: DataFrame, file_results: DataFrame) -> DataFrame:
    """Deduplicate accepted files by name and content, returning the earliest copy's `file_path` and `file_digest`."""
    hash_parts = [
        F.bit_xor(F.xxhash64(F.lit(salt), "file_name", "line_no", "line_text"))
        for salt in range(2)
    ]
    return (
        lines.groupBy("file_path")
        .agg(
            F.format_string("%016x%016x", *hash_parts).alias("file_digest"),
            F.min("dropped_at").alias("dropped_at"),
        )
        .join(
            file_results.filter(F.col("outcome") == SUCCEEDED), "file_path", "left_semi"
        )
        .groupBy("file_digest")
        .agg(F.min(F.struct("dropped_at", "file_path"))["file_path"].alias("file_path"))
    )


def _append_new_files(applied: LogTable, staged: DataFrame, run: Run) -> int:
    """Append the staged lines whose file digest is not yet in `applied`, and return the row count.

    Digests are stored with the lines, so a single write both applies a file and marks it as processed.
    """
    if applied.exists:
        staged_digests = staged.select("file_digest")
        seen_digests = lookup_join(
            applied.read().select("file_digest"),
            staged_digests,
            ["file_digest"],
            "left_semi",
            stored=True,
        )
        staged = lookup_join(
            staged, seen_digests.distinct(), ["file_digest"], "left_anti"
        )
    return applied.append(staged, unique_name(f"run{run.id}"))


def _join_receipts(lines: DataFrame, receipts: DataFrame | None) -> DataFrame:
    if receipts is None:
        return lines.withColumn("line_id", F.struct("file_name", "line_no"))
    return lines.drop("dropped_at").join(receipts, ["file_name", "line_no"], "left")


def adjustment_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the lines into typed and quarantine tables, report header mismatches, and return the two tables' union."""
    lines = read_table(spark, data_dir, "adjustment_lines")
    warehouse = Warehouse.scratch(spark, "adjustment_ingest")
    data_lines = stage(parse_lines(lines)).filter("is_data")
    lineage_columns = ["line_id", "file_name", "line_no"]
    is_valid = F.col("problem").isNull()
    warehouse.replace_all(
        header_differences=header_differences(lines),
        typed_lines=data_lines.filter(is_valid).select(*lineage_columns, *HEADER),
        quarantine=data_lines.filter(~is_valid).select(
            *lineage_columns, "line_text", "problem"
        ),
    )
    return union_by_name(
        [warehouse.read("typed_lines"), warehouse.read("quarantine").drop("line_text")]
    )


def account_adjustment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one audit row per value changed by an accepted line, with the old value, new value and source file."""
    lines, accounts = read_tables(spark, data_dir, "adjustment_lines", "accounts")
    parsed = stage(parse_lines(lines))
    value_map = F.create_map(
        *[
            part
            for name in ADJUSTABLE_COLUMNS
            for part in (F.lit(name), F.col(name).cast("string"))
        ]
    )
    originals = accounts.select("account_id", value_map.alias("original"))
    accepted = accepted_lines(parsed, validate_files(parsed, accounts))
    applied = lookup_join(accepted, originals, ["account_id"], "inner", stored=True)
    audit_columns = ["account_id", "file_name", "dropped_at"]
    updates = (
        applied.select(
            "line_id",
            *audit_columns,
            "original",
            F.explode(value_map).alias("column_name", "new_value"),
        )
        .dropna(subset="new_value")
        .withColumn("original", F.col("original")[F.col("column_name")])
    )
    return (
        with_window_columns(
            updates,
            ["account_id", "column_name"],
            ["dropped_at", "line_id"],
            before=previous(F.col("new_value")),
        )
        .select(
            "line_id",
            "column_name",
            *audit_columns,
            F.coalesce("before", "original").alias("old_value"),
            "new_value",
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
