"""Parse and reshape nested records without shuffling them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from loadbay.functions.names import column, quoted

NESTED_TYPES = (ArrayType, MapType, StructType)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn`, but evaluate `value` only once: Spark does not inline generator expressions downstream."""
    return df.withColumn(name, F.explode(F.array(value)))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def parse_json_strict(json_col: Column, schema: str) -> Column:
    """Parse `json_col` into a struct, or return null unless the entire string is one JSON object matching `schema`.

    On its own, `from_json` returns partial results for truncated input and ignores trailing content. To detect both,
    the input is wrapped in an envelope as the first of exactly two entries. The second is a sentinel keyed by the
    input's hash, so the input cannot spoof it.
    """
    sentinel_key = F.xxhash64(json_col).cast("string")
    envelope = F.concat(
        F.lit('{"members":{"text":'),
        json_col,
        F.lit(',"'),
        sentinel_key,
        F.lit('":null}}'),
    )

    def extract_payload(parsed: Column) -> Column:
        is_valid = parsed["unparsed"].isNull() & (
            F.map_keys(parsed["members"]) == F.array(F.lit("text"), sentinel_key)
        )
        return F.when(is_valid, parsed["members"]["text"])

    return let(
        F.from_json(
            envelope,
            f"members map<string, struct<{schema}>>, unparsed string",
            _STRICT_JSON_OPTIONS,
        ),
        extract_payload,
    )


def with_parsed_json(
    df: DataFrame, name: str, json_col: Column, schema: str
) -> DataFrame:
    """Add the result of `parse_json_strict` as column `name`, parsing once no matter how often it is referenced."""
    return with_column_once(df, name, parse_json_strict(json_col, schema))


def json_records(
    pages: DataFrame, array_field: str, schema: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-null record in each `body`'s `array_field`, along with the `keep` columns.

    `keep` may include `pos`, the record's array index. The job fails if a page has no array matching `schema`.
    """
    parsed_df = with_parsed_json(
        pages, "_page", F.col("body"), f"{quoted(array_field)} array<struct<{schema}>>"
    )
    records = F.coalesce(
        F.col("_page")[array_field],
        F.raise_error(f"A page of {array_field} does not fit the declared layout"),
    )
    parent_cols = [name for name in keep if name != "pos"]
    return explode_with_parent(parsed_df, parent_cols, records, "_record").select(
        *keep, "_record.*"
    )


def parse_records_with_rejects(
    pages: DataFrame, array_field: str, schema: str
) -> DataFrame:
    """Parse the non-null elements of each `body`'s `array_field` into `record`, keeping rejects as JSON in `misfit`.

    Records are parsed individually only when the page as a whole does not match the schema.
    """

    def parse_array(element_type: str) -> Column:
        return parse_json_strict(
            F.col("body"), f"{quoted(array_field)} array<{element_type}>"
        )[array_field]

    def build_result(record: Column, raw_json: Column) -> Column:
        return F.struct(
            record.alias("record"), F.when(record.isNull(), raw_json).alias("misfit")
        )

    page_results = F.transform(
        parse_array(f"struct<{schema}>"),
        lambda record: build_result(record, F.lit(None).cast("string")),
    )
    fallback_results = F.transform(
        parse_array("string"),
        lambda raw_json: let(
            parse_json_strict(raw_json, schema), lambda r: build_result(r, raw_json)
        ),
    )
    parsed_df = pages.select(F.inline(F.coalesce(page_results, fallback_results)))
    return parsed_df.filter(F.col("record").isNotNull() | F.col("misfit").isNotNull())


def undeclared_paths(json_col: Column, data_type: DataType, prefix: str = "") -> Column:
    """Recursively find JSON keys missing from the struct or array `data_type` and return their outermost paths."""
    if isinstance(data_type, ArrayType):
        items = F.from_json(json_col, "array<string>")
        item_paths = F.transform(
            items, lambda item: undeclared_paths(item, data_type.elementType, prefix)
        )
        return F.coalesce(F.flatten(item_paths), F.array())

    def find_undeclared(json_map: Column) -> Column:
        extra_keys = F.array_except(F.map_keys(json_map), F.lit(data_type.names))
        nested_fields = [
            field for field in data_type if _contains_struct(field.dataType)
        ]
        nested_paths = [
            undeclared_paths(
                json_map[field.name], field.dataType, f"{prefix}{field.name}."
            )
            for field in nested_fields
        ]
        return F.coalesce(
            F.concat(
                F.transform(extra_keys, lambda key: F.concat(F.lit(prefix), key)),
                *nested_paths,
            ),
            F.array(),
        )

    return let(F.from_json(json_col, "map<string, string>"), find_undeclared)


def undeclared_keys(pages: DataFrame, array_field: str, schema: str) -> DataFrame:
    """Count the records containing each key path, at any depth, that is not declared in `schema`."""
    records = F.explode(
        parse_json_strict(F.col("body"), f"{quoted(array_field)} array<string>")[
            array_field
        ]
    )
    paths = F.array_distinct(
        undeclared_paths(F.col("record"), StructType.fromDDL(schema))
    )
    return (
        pages.select(records.alias("record"))
        .select(F.explode(paths).alias("record_key"))
        .groupBy("record_key")
        .agg(F.count("*").alias("record_count"))
    )


def _contains_struct(data_type: DataType) -> bool:
    return (
        _contains_struct(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else isinstance(data_type, StructType)
    )


def flatten_structs(df: DataFrame, sep: str = ".", prefix: str = "") -> DataFrame:
    """Recursively flatten structs into columns named by field path. Arrays and maps are left unchanged."""

    def iter_leaf_paths(
        schema: StructType, path: tuple[str, ...]
    ) -> Iterator[tuple[str, ...]]:
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_paths(field.dataType, (*path, field.name))
            else:
                yield (*path, field.name)

    prefix_parts = [prefix] if prefix else []
    return df.selectExpr(
        *[
            f"{'.'.join(map(quoted, path))} AS {quoted(sep.join([*prefix_parts, *path]))}"
            for path in iter_leaf_paths(df.schema, ())
        ]
    )


def stringify_nested(df: DataFrame) -> DataFrame:
    """Serialize every array, map and struct column as compact JSON, preserving null fields."""
    nested_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NESTED_TYPES)
    ]
    return df.withColumns(
        {
            name: F.to_json(column(name), {"ignoreNullFields": "false"})
            for name in nested_cols
        }
    )


def expand_struct(
    df: DataFrame, struct_col: str, prefix: str = "", keep: Sequence[str] = ()
) -> DataFrame:
    """Select the top-level fields of `struct_col` as columns, along with the `keep` columns."""
    field_names = df.schema[struct_col].dataType.fieldNames()
    return df.select(
        *keep, *[column(struct_col)[name].alias(prefix + name) for name in field_names]
    )


def explode_with_parent(
    df: DataFrame, keys: Sequence[str | Column], array_col: str | Column, name: str
) -> DataFrame:
    """Explode the non-null array elements into column `name`, with the parent's `keys` and the array index `pos`."""
    return df.select(*keys, F.posexplode(array_col).alias("pos", name)).filter(
        F.col(name).isNotNull()
    )


def explode_children(
    df: DataFrame, array_col: str, key_path: str, key: str
) -> DataFrame:
    """Explode and flatten the non-null array elements, renaming `key_path` to `key`. Parent columns are dropped."""
    children_df = explode_with_parent(df, [], column(array_col), "_child").select(
        "_child.*"
    )
    return flatten_structs(children_df).withColumnRenamed(key_path, key)


def unpivot_metrics(
    df: DataFrame, map_keys: Sequence[str], name: str = "type"
) -> DataFrame:
    """Unpivot maps to one row per key in `map_keys` found in any map column, replacing each map with its value."""
    map_cols = [
        field.name for field in df.schema if isinstance(field.dataType, MapType)
    ]
    present_keys = F.concat(
        *[F.coalesce(F.map_keys(column(metric)), F.array()) for metric in map_cols]
    )
    return df.withColumn(
        name, F.explode(F.array_intersect(F.lit(list(map_keys)), present_keys))
    ).withColumns(
        {metric: F.try_element_at(column(metric), column(name)) for metric in map_cols}
    )


def pivot_concat(
    df: DataFrame,
    key: str,
    array_col: str,
    index_field: str,
    pivot_field: str,
    value_field: str,
    pivot_values: Sequence[str],
    sep: str = " ",
) -> DataFrame:
    """Pivot an array of records to one row per `key` and `index_field`, with a column for each of `pivot_values`.

    Each cell concatenates the matching `value_field` values in array order, or is null if there are none. Records
    with a null index or pivot field are dropped.
    """
    valid_records = F.filter(
        column(array_col),
        lambda record: record[index_field].isNotNull()
        & record[pivot_field].isNotNull(),
    )

    def concat_values(pivot_value: str) -> Column:
        values = F.filter(
            "_records",
            lambda record: (record[index_field] == column(index_field))
            & (record[pivot_field] == pivot_value)
            & record[value_field].isNotNull(),
        )[value_field]
        return F.when(F.size(values) > 0, F.array_join(values, sep)).alias(pivot_value)

    return (
        df.select(key, valid_records.alias("_records"))
        .withColumn(
            index_field, F.explode(F.array_distinct(F.col("_records")[index_field]))
        )
        .select(key, index_field, *map(concat_values, pivot_values))
    )
