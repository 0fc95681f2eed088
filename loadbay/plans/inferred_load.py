"""Load raw JSON responses into a typed table using schema inference and schema evolution."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.names import column
from loadbay.functions.times import utc_date
from loadbay.operators.incremental import get_new_rows
from loadbay.operators.joins import union_by_name
from loadbay.plans.replay import FULL_LOAD_RUN
from loadbay.session import run_concurrently
from loadbay.sinks.catalog import create_or_replace_view
from loadbay.sinks.run_log import Run, RunLog
from loadbay.sinks.tables import LogTable, SchemaMismatchError
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import literal_rows, read_tables
from loadbay.sources.inference import (
    COLUMN_TYPES,
    STORED_TYPES,
    InferredSchema,
    StorageColumn,
    flatten_records,
)
from loadbay.sources.schemas import NUMBERED_RECORD_SCHEMAS
from loadbay.staging import unique_name

# The JSON key that holds a response's records, for sources where it differs from the source name.
RECORD_PATHS = {
    "metrics": "ticket_metric",
    "slas": "ticket",
    **dict.fromkeys(NUMBERED_RECORD_SCHEMAS, "data"),
}

_RECORD_KEY = ("load_run", "answer_id", "pos")
_COLUMN_CHANGE_SCHEMA = "load_run bigint, quarter string, path string, change string, old_type string, column_type string"
_CELL_SCHEMA = ", ".join(
    [
        "path string, column_type string",
        *[f"{name}_value {STORED_TYPES[name]}" for name in COLUMN_TYPES],
    ]
)


def _quarter() -> Column:
    return F.coalesce(
        F.trunc(utc_date(F.col("fetched_at")), "quarter").cast("string"),
        F.lit("undated"),
    )


@dataclass(frozen=True)
class InferredLoad:
    """Loads the records at `record_path` from responses with `fetched_at`, `status`, `body` and a unique `answer_id`.

    - `<target>`: a view with one flattened row per record and one typed column per JSON path.
    - `<target>_values`: the underlying log. Values are stored in their own type, so type widening needs no rewrite.
    - `<target>_column_changes`: the columns that each batch added or widened.
    - `<target>_unreadable_answers`: responses with status 200 whose body is not a single complete JSON object.

    A feed with more than `most_columns` path and type combinations (for example, one that uses IDs as keys) is
    rejected rather than truncated.
    """

    warehouse: Warehouse
    target: str
    record_path: str
    answer_id: str
    most_columns: int = 2000

    def run(self, responses: DataFrame, run: Run) -> None:
        """Append the responses that are not yet loaded, one batch per quarter of `fetched_at`, oldest first."""
        successful_df = responses.filter(F.col("status") == 200).select(
            F.lit(run.id).cast("bigint").alias("load_run"),
            F.col(self.answer_id).alias("answer_id"),
            _quarter().alias("quarter"),
            "body",
        )
        malformed_log = self.log("unreadable_answers")
        is_record = F.col("pos").isNotNull()
        with RunLog(self.warehouse).job("load_inferred", run) as job:
            with job.step("infer") as step:
                parsed_df, metrics = flatten_records(
                    get_new_rows(
                        successful_df, self.log("values").read_if_exists(), "answer_id"
                    ),
                    self.record_path,
                    quarters=F.collect_set(F.when(is_record, F.col("quarter"))),
                    records=F.count("pos"),
                )
                records, step.rows = parsed_df.filter(is_record), metrics["records"]
                first_quarters = self._first_quarters(records)
            with job.step("report unreadable answers") as step:
                malformed_df = parsed_df.filter("NOT is_readable").select(
                    "load_run", "answer_id", "quarter"
                )
                unreported_df = get_new_rows(
                    malformed_df, malformed_log.read_if_exists(), "answer_id"
                )
                step.rows = malformed_log.append(
                    unreported_df, unique_name(f"run{run.id}")
                )
            job.rows = 0
            for quarter in sorted(metrics["quarters"]):
                with job.step(f"load {quarter}") as step:
                    storage_columns = [
                        storage_column
                        for storage_column, first_quarter in first_quarters.items()
                        if first_quarter == quarter
                    ]
                    step.rows = self._append(
                        records.filter(F.col("quarter") == quarter),
                        storage_columns,
                        quarter,
                        run,
                    )
                job.rows += step.rows

    def log(self, suffix: str) -> LogTable:
        return self.warehouse.log(f"{self.target}_{suffix}")

    def layout(self) -> InferredSchema:
        values_log = self.log("values")
        return InferredSchema.of_table(
            values_log.read().schema if values_log.exists else []
        )

    def cells(self) -> DataFrame:
        """Unpivot the target to one row per value, with its `path`, `column_type` and that type's value column."""
        schema = self.layout()
        column_names = schema.column_names(_RECORD_KEY)

        def build_cell(path: str, column_type: str | None) -> Column:
            typed_values = [
                column(column_names[path]) if type_name == column_type else F.lit(None)
                for type_name in COLUMN_TYPES
            ]
            cell_struct = F.struct(F.lit(path), F.lit(column_type), *typed_values).cast(
                f"struct<{_CELL_SCHEMA}>"
            )
            return F.when(column(column_names[path]).isNotNull(), cell_struct)

        if not column_names:
            return literal_rows(
                self.warehouse.spark, [], f"answer_id bigint, pos int, {_CELL_SCHEMA}"
            )
        cells = F.array_compact(
            F.array(*starmap(build_cell, schema.column_types().items()))
        )
        return self.warehouse.read(self.target).select(
            "answer_id", "pos", F.inline(cells)
        )

    def _first_quarters(self, records: DataFrame) -> dict[StorageColumn, str]:
        first_quarters_df = (
            records.select("quarter", F.explode("slots").alias("slot"))
            .groupBy("slot")
            .agg(F.min("quarter"))
        )
        first_quarters = {
            StorageColumn.from_label(label): quarter
            for label, quarter in first_quarters_df.take(self.most_columns + 1)
        }
        if len(self.layout().merged(first_quarters).slots) > self.most_columns:
            raise SchemaMismatchError(
                f"{self.target} would need more than {self.most_columns} columns"
            )
        return first_quarters

    def _append(
        self,
        records: DataFrame,
        storage_columns: Sequence[StorageColumn],
        quarter: str,
        run: Run,
    ) -> int:
        """Log the column changes, evolve the schema, then append the rows, in that order so a rerun misses nothing."""
        values_log = self.log("values")
        current_schema = self.layout()
        merged_schema = current_schema.merged(storage_columns)
        batch_df = records.select(
            *_RECORD_KEY,
            *[storage_column.value() for storage_column in merged_schema.slots],
        )
        old_types = current_schema.column_types()
        changes = [
            (
                run.id,
                quarter,
                path,
                "widened" if path in old_types else "added",
                old_types.get(path),
                column_type,
            )
            for path, column_type in merged_schema.column_types().items()
            - old_types.items()
        ]
        if changes:
            changes_df = literal_rows(
                self.warehouse.spark, changes, _COLUMN_CHANGE_SCHEMA
            ).coalesce(1)
            self.log("column_changes").append(
                changes_df, f"{quarter}_{len(merged_schema.slots)}"
            )
        values_log.extend(batch_df.schema)
        select_list = ", ".join([*_RECORD_KEY, *merged_schema.columns(_RECORD_KEY)])
        create_or_replace_view(
            self.warehouse.spark,
            self.warehouse.qualified(self.target),
            f"SELECT {select_list} FROM {values_log.name}",
        )
        return values_log.append(batch_df, unique_name(quarter))


def inferred_layout_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded API pages and ticket responses into one table per source, and return every stored value."""
    pages, ticket_responses = read_tables(
        spark, data_dir, "api_pages", "ticket_responses"
    )
    responses = pages.selectExpr(
        "entity AS source", "page_id AS answer_id", "fetched_at", "status", "body"
    ).union(
        ticket_responses.select(
            "endpoint", "response_id", "fetched_at", "status", "body"
        )
    )
    warehouse = Warehouse.scratch(spark, "inferred")
    loads = {
        source: InferredLoad(
            warehouse, f"source_{index}", RECORD_PATHS.get(source, source), "answer_id"
        )
        for index, (source,) in enumerate(
            sorted(responses.select("source").distinct().collect())
        )
    }
    run_concurrently(
        spark,
        [
            partial(
                load.run, responses.filter(F.col("source") == source), FULL_LOAD_RUN
            )
            for source, load in loads.items()
        ],
    )
    empty_df = literal_rows(
        spark, [], f"source string, answer_id bigint, pos int, {_CELL_SCHEMA}"
    )
    return union_by_name(
        [
            empty_df,
            *[
                load.cells().withColumn("source", F.lit(source))
                for source, load in loads.items()
            ],
        ]
    )
