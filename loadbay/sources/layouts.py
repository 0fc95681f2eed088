"""Validate individual raw JSON records against a declared schema. Validation is a projection and needs no shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StructType,
)

from loadbay.functions.names import quoted
from loadbay.operators.nested import (
    let,
    parse_json_strict,
    undeclared_paths,
    with_column_once,
)

# The path reported for a record that is not an object or has duplicate keys.
ROOT_PATH = "$"

# Spark variant type names accepted for each declared type. The first match applies; all other types expect a string.
_ACCEPTED_VARIANT_TYPES = (
    (IntegralType, "BIGINT"),
    (NumericType, "BIGINT|DECIMAL|DOUBLE"),
    (BooleanType, "BOOLEAN"),
)


@dataclass(frozen=True)
class RecordSchema:
    """The `path` to the records in a response body, and their allowed `fields` as a DDL string.

    `path` uses dot notation and ends in `[]` if it points to an array of records, as on a feed page.
    Fields can be structs, arrays or scalars, and any may be null or missing. Keys are case-sensitive.
    """

    path: str
    fields: str

    def judge(self, responses: DataFrame) -> DataFrame:
        """Validate the records in each `body`, returning one row per record with the response's other columns.

        `undeclared` and `mistyped` are sorted lists of the outermost invalid paths. If both are empty, `record` holds
        the typed values. A record with a type mismatch is kept as compact JSON in `record_text`. `record_pos` is the
        array index. A response without records, such as malformed JSON, yields one row with a null `record_pos`.
        """
        schema = StructType.fromDDL(self.fields)
        raw = F.col("raw")
        violations = F.col("faults")
        indexed_records = F.transform(
            self._variants(), lambda value, pos: F.struct(pos, value)
        )
        indexed_records = indexed_records.cast(
            "array<struct<record_pos int, raw variant>>"
        )
        records = responses.select(
            "*",
            F.inline_outer(
                F.filter(indexed_records, lambda entry: self._is_record(entry["raw"]))
            ),
        )
        record_text = F.get(self._found("string"), F.col("record_pos"))

        def get_violation_paths(violation_type: str) -> Column:
            return F.array_sort(
                F.array_distinct(
                    F.filter(violations, lambda x: x["fault"] == violation_type)["path"]
                )
            )

        has_duplicate_keys = (
            F.array_contains(violations["path"], ROOT_PATH)
            & F.try_parse_json(record_text).isNull()
        )
        undeclared_in_text = F.array_sort(
            F.array_distinct(undeclared_paths(record_text, schema))
        )
        return with_column_once(
            records, "faults", _find_violations(raw, schema, "")
        ).select(
            *map(quoted, responses.drop("body").columns),
            "record_pos",
            F.when(has_duplicate_keys, undeclared_in_text)
            .otherwise(get_violation_paths("undeclared"))
            .alias("undeclared"),
            get_violation_paths("mistyped").alias("mistyped"),
            F.when(F.size(violations) == 0, raw.try_cast(schema)).alias("record"),
            F.when(
                F.array_contains(violations["fault"], "mistyped"), record_text
            ).alias("record_text"),
        )

    @property
    def _is_list(self) -> bool:
        return self.path.endswith("[]")

    def _variants(self) -> Column:
        """Parse the records as variants.

        Variants cannot contain duplicate keys, so such a record is kept as a string and only it is flagged as mistyped.
        """
        parsed_per_record = F.transform(
            self._found("string"),
            lambda raw: F.coalesce(F.try_parse_json(raw), raw.cast("variant")),
        )
        return F.coalesce(self._found("variant"), parsed_per_record)

    def _found(self, element_type: str) -> Column:
        """Extract the values at `path` in `body` as an array of `element_type`, or null if any fails to parse."""
        root_field, *nested_fields = self.path.removesuffix("[]").split(".")
        leaf_type = f"array<{element_type}>" if self._is_list else element_type
        nested_type = reduce(
            lambda acc, name: f"struct<{quoted(name)} {acc}>",
            reversed(nested_fields),
            leaf_type,
        )
        body = parse_json_strict(F.col("body"), f"{quoted(root_field)} {nested_type}")
        payload = reduce(
            lambda parent, name: parent[name], nested_fields, body[root_field]
        )
        return (
            payload
            if self._is_list
            else let(payload, lambda value: F.when(value.isNotNull(), F.array(value)))
        )

    def _is_record(self, value: Column) -> Column:
        """Check whether a value is a record. Any non-null array element is; non-objects are flagged as mistyped."""
        if self._is_list:
            return ~_is_null(value)
        return (
            _members(value).isNotNull() | self._found("map<string, string>").isNotNull()
        )


def _find_violations(value: Column, data_type: DataType, path: str) -> Column:
    """Return the `fault` and `path` of each undeclared or mistyped field in a variant, omitting its descendants."""
    if isinstance(data_type, StructType):
        violations = let(
            _members(value),
            lambda field_map: _find_field_violations(
                field_map, data_type, f"{path}." if path else ""
            ),
        )
    elif isinstance(data_type, ArrayType):
        items = value.try_cast("array<variant>")
        violations = F.flatten(
            F.transform(
                items, lambda item: _find_violations(item, data_type.elementType, path)
            )
        )
    else:
        type_pattern = next(
            (
                pattern
                for base_type, pattern in _ACCEPTED_VARIANT_TYPES
                if isinstance(data_type, base_type)
            ),
            "STRING",
        )
        violations = F.when(
            F.schema_of_variant(value).rlike(f"^({type_pattern})")
            & value.try_cast(data_type).isNotNull(),
            F.array(),
        )
    type_mismatch = F.array(_build_violation("mistyped", F.lit(path or ROOT_PATH)))
    return F.when(_is_null(value), F.array()).otherwise(
        F.coalesce(violations, type_mismatch)
    )


def _find_field_violations(
    field_map: Column, schema: StructType, prefix: str
) -> Column:
    unknown_keys = F.array_except(F.map_keys(field_map), F.lit(schema.names))
    key_violations = F.transform(
        unknown_keys,
        lambda key: _build_violation("undeclared", F.concat(F.lit(prefix), key)),
    )
    return F.concat(
        key_violations,
        *[
            _find_violations(field_map[field.name], field.dataType, prefix + field.name)
            for field in schema
        ],
    )


def _build_violation(violation_type: str, path: Column) -> Column:
    return F.named_struct(F.lit("fault"), F.lit(violation_type), F.lit("path"), path)


def _members(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _is_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)
