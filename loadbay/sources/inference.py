"""Infer a schema for raw JSON records and flatten them into typed values.

Objects are flattened to dotted paths, arrays are kept intact, and duplicate keys resolve to the last value. Each
(kind, path) pair maps to a storage column, or slot. The inferred schema is the union of all records' storage columns,
so schemas can be merged in any order.

A path's output type is boolean, string or bigint if all its values have that type, otherwise double if all are
numeric, and otherwise JSON text.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from loadbay.functions.names import quoted
from loadbay.operators.nested import let, parse_json_strict, with_column_once
from loadbay.staging import stage_with_metrics

# Maps each value kind to its storage type. `digits` is a number that may exceed double precision, so it is stored
# verbatim. `null` stores no values: it is a placeholder for a key seen only with null or an empty object so far.
STORED_TYPES = {
    "boolean": "boolean",
    "string": "string",
    "bigint": "bigint",
    "double": "double",
    "json": "string",
    "digits": "string",
    "null": "string",
}
COLUMN_TYPES = ("boolean", "string", "bigint", "double", "json")

_NUMERIC_KINDS = {"bigint", "double", "digits"}
_MAX_EXACT_DOUBLE_DIGITS = 15
_LEVELS_PER_PASS = 3


class StorageColumn(NamedTuple):
    """The physical column for one value kind at one path. Stored values stay in place when the output type widens."""

    kind: str
    path: str

    @classmethod
    def from_label(cls, label: str) -> StorageColumn:
        return cls(*label.split(":", 1))

    @property
    def label(self) -> str:
        return ":".join(self)

    @property
    def name(self) -> str:
        """A column name that is valid in any catalog and distinct even for paths that differ only in case."""
        return f"{self.kind}_{sha256(self.path.encode()).hexdigest()[:16]}"

    def value(self) -> Column:
        """Extract this column's value from a row produced by `flatten_records`."""
        variant = F.get("cells", F.array_position("slots", self.label).cast("int") - 1)[
            "value"
        ]
        value = (
            F.lit(None)
            if self.kind == "null"
            else F.to_json(variant) if self.kind in ("json", "digits") else variant
        )
        return value.cast(STORED_TYPES[self.kind]).alias(
            self.name, metadata={"comment": quote(self.label)}
        )


@dataclass(frozen=True)
class InferredSchema:
    """The storage columns observed so far, in first-seen order."""

    slots: Sequence[StorageColumn] = ()

    @classmethod
    def of_table(cls, schema: Iterable[StructField]) -> InferredSchema:
        comments = [
            field.metadata["comment"] for field in schema if "comment" in field.metadata
        ]
        return cls([StorageColumn.from_label(unquote(comment)) for comment in comments])

    def merged(self, new_columns: Iterable[StorageColumn]) -> InferredSchema:
        return InferredSchema(
            list(
                dict.fromkeys(
                    [*self.slots, *sorted(new_columns, key=lambda column: column[::-1])]
                )
            )
        )

    def filled_slots(self) -> dict[str, list[StorageColumn]]:
        columns_by_path = defaultdict(list)
        for column in self.slots:
            columns_by_path[column.path] += [] if column.kind == "null" else [column]
        return columns_by_path

    def column_types(self) -> dict[str, str | None]:
        """Map each path to one of `COLUMN_TYPES`, or to None if it has had no value yet."""
        return {
            path: _widest_type({column.kind for column in columns})
            for path, columns in self.filled_slots().items()
        }

    def column_names(self, reserved_names: Sequence[str]) -> dict[str, str]:
        """Name each output column after its path, appending underscores to resolve case-insensitive collisions.

        `${...}` is escaped because Spark SQL would substitute a config value or environment variable for it.
        """
        names = {}
        used_names = {"", *map(str.lower, reserved_names)}
        for path in self.filled_slots():
            names[path] = path.replace("${", "$_{")
            while names[path].lower() in used_names:
                names[path] += "_"
            used_names.add(names[path].lower())
        return names

    def columns(self, reserved_names: Sequence[str]) -> list[str]:
        """Return one SQL expression per path that coalesces its storage columns into a typed output column."""
        types = self.column_types()
        names = self.column_names(reserved_names)
        select_exprs = []
        for path, storage_columns in self.filled_slots().items():
            cast_exprs = [
                _cast_column_sql(column, types[path]) for column in storage_columns
            ] or ["string(NULL)"]
            select_exprs.append(
                f"coalesce({', '.join(cast_exprs)}) AS {quoted(names[path])}"
            )
        return select_exprs


def _widest_type(kinds: set[str]) -> str | None:
    if kinds <= {"bigint"} or kinds in ({"boolean"}, {"string"}):
        return min(kinds, default=None)
    return "double" if kinds <= _NUMERIC_KINDS else "json"


def _cast_column_sql(column: StorageColumn, target_type: str) -> str:
    if target_type != "json":
        return f"CAST({column.name} AS {target_type})"
    return (
        column.name
        if column.kind in ("json", "digits")
        else f"to_json(CAST({column.name} AS variant))"
    )


def flatten_records(
    responses: DataFrame, path: str, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Flatten each `body` to one row per record, stage the result and return it with the computed metrics.

    Records are read from the object, or array of objects, at the dotted `path`. Each row has the response's other
    columns, the record's index (`pos`), its path/value pairs (`cells`) and their storage column labels (`slots`).
    A response without records yields one row with a null `pos`. `is_readable` indicates whether the body is a single
    complete JSON object.
    """
    passthrough_columns = list(map(quoted, responses.drop("body").columns))
    payload = F.col("found")
    parsed_df = with_column_once(responses, "parsed", _parse_envelope(path, "variant"))
    parsed_df = with_column_once(
        parsed_df,
        "as_text",
        F.when(F.col("parsed").isNull(), _parse_envelope(path, "string")),
    )
    staged_df, metrics = stage_with_metrics(
        parsed_df.select(
            *passthrough_columns,
            _get_nested_field(F.col("parsed"), path).alias("found"),
            _get_nested_field(F.col("as_text"), path).alias("text"),
            (F.col("parsed").isNotNull() | F.col("as_text").isNotNull()).alias(
                "is_readable"
            ),
        ),
        repeating=F.count("text"),
    )
    if metrics["repeating"]:
        # Variants cannot contain duplicate keys. Only the few affected payloads go through the Python UDF.
        deduplicated = F.parse_json(
            F.arrow_udf(_deduplicate_json_keys, "string")("text")
        )
        staged_df = staged_df.filter("text IS NULL").union(
            staged_df.filter("text IS NOT NULL").withColumn("found", deduplicated)
        )

    record_array = F.coalesce(payload.try_cast("array<variant>"), F.array(payload))
    indexed_records = F.transform(
        record_array,
        lambda record, pos: F.struct(pos.alias("pos"), _cells(record).alias("cells")),
    )
    records = staged_df.select(
        *passthrough_columns,
        "is_readable",
        F.inline_outer(F.filter(indexed_records, lambda x: x["cells"].isNotNull())),
    )
    is_nested = F.exists("cells", lambda cell: F.size(_cells(cell["value"])) > 0)
    while True:
        cells = reduce(
            lambda acc, _: _flatten_one_level(acc),
            range(_LEVELS_PER_PASS),
            F.col("cells"),
        )
        flattened_df = with_column_once(records, "cells", cells).withColumn(
            "slots", F.transform("cells", _typed_path)
        )
        records, metrics = stage_with_metrics(
            flattened_df, nested=F.count_if(is_nested), **metric_exprs
        )
        if not metrics["nested"]:
            return records, metrics


def _parse_envelope(path: str, leaf_type: str) -> Column:
    root_field, *nested_fields = path.split(".")
    nested_type = reduce(
        lambda acc, name: f"struct<{quoted(name)} {acc}>",
        reversed(nested_fields),
        leaf_type,
    )
    return parse_json_strict(F.col("body"), f"{quoted(root_field)} {nested_type}")


def _get_nested_field(column: Column, path: str) -> Column:
    return reduce(lambda parent, name: parent[name], path.split("."), column)


def _deduplicate_json_keys(texts: pa.Array) -> pa.Array:
    return pa.array(
        [json.dumps(json.loads(text)) for text in texts.to_pylist()], pa.string()
    )


def _cells(value: Column, prefix: Column | str = "") -> Column:
    """Return a (`path`, `value`) struct for each field of a variant, or null if it is not an object."""

    def to_cell(entry: Column) -> Column:
        return F.struct(
            F.concat(F.lit(prefix), entry["key"]).alias("path"),
            entry["value"].alias("value"),
        )

    return F.transform(F.map_entries(value.try_cast("map<string, variant>")), to_cell)


def _flatten_one_level(cells: Column) -> Column:
    def expand_cell(cell: Column) -> Column:
        child_cells = _cells(cell["value"], F.concat(cell["path"], F.lit(".")))
        return let(
            child_cells,
            lambda children: F.when(F.size(children) > 0, children).otherwise(
                F.array(cell)
            ),
        )

    return F.flatten(F.transform(cells, expand_cell))


def _typed_path(cell: Column) -> Column:
    def infer_kind(variant_type: Column) -> Column:
        numeric_kind = F.when(
            F.length(F.to_json(cell["value"])) > _MAX_EXACT_DOUBLE_DIGITS, "digits"
        ).otherwise("double")
        return (
            F.when(
                variant_type.isin("BOOLEAN", "STRING", "BIGINT"), F.lower(variant_type)
            )
            .when(
                variant_type.startswith("DECIMAL") | (variant_type == "DOUBLE"),
                numeric_kind,
            )
            .when(variant_type.startswith("ARRAY"), "json")
            .otherwise("null")
        )

    return F.concat_ws(
        ":", let(F.schema_of_variant(cell["value"]), infer_kind), cell["path"]
    )
