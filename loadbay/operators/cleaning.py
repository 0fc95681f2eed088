"""Column-level cleaning of flat DataFrames before they are written."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loadbay.functions.names import column


def map_text_columns(df: DataFrame, transform: Callable[[Column], Column]) -> DataFrame:
    """Apply `transform` to every top-level string column."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: transform(column(name)) for name in string_cols})


def null_if_sentinel(text: Column, sentinels: Sequence[str]) -> Column:
    """Return `text`, or null if it exactly matches a missing-value sentinel."""
    return F.when(~text.isin(list(sentinels)), text)


def nullify_sentinels(df: DataFrame, sentinels: Sequence[str]) -> DataFrame:
    """Replace string values that exactly match one of `sentinels` with null."""
    return map_text_columns(df, lambda text: null_if_sentinel(text, sentinels))


def redact_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set columns to null but keep them in the schema. Spark then prunes them from the source scan."""
    return df.withColumns(
        {name: F.lit(None).cast(df.schema[name].dataType) for name in columns}
    )


def exclude_value(df: DataFrame, col_name: str, value: object) -> DataFrame:
    """Drop rows where the column equals `value`; unlike `!=`, this keeps nulls."""
    return df.filter(~column(col_name).eqNullSafe(value))


def prefix_columns(
    df: DataFrame, prefix: str, columns: Sequence[str], drop: Sequence[str] = ()
) -> DataFrame:
    """Add `prefix` to the names in `columns` and remove the columns in `drop`; other columns are unchanged."""
    return df.drop(*drop).withColumnsRenamed({name: prefix + name for name in columns})


def add_load_metadata(
    df: DataFrame, load_time: datetime, **constants: object
) -> DataFrame:
    """Add `date_inserted`, the timestamp shared by all writes in a run, and any extra constant columns."""
    return df.withColumns(
        {
            name: F.lit(value)
            for name, value in {**constants, "date_inserted": load_time}.items()
        }
    )
