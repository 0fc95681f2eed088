"""CSV helpers for reading machine-generated files and parsing hand-edited files line by line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# An RFC 4180 field: either quoted with embedded quotes doubled, or unquoted with no quotes or commas.
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    null_marker: str = "",
    multi_line: bool = False,
) -> DataFrame:
    """Read machine-generated CSV with a header, using `schema` or schema inference. Fail on malformed lines.

    With a non-empty `null_marker`, `""` is read as an empty string. `multi_line` allows line breaks inside quoted
    fields, but makes files unsplittable, so each is read by a single task.
    """
    csv_options = {"escape": '"', "nullValue": null_marker, "multiLine": multi_line}
    return spark.read.csv(
        path,
        schema,
        header=True,
        inferSchema=schema is None,
        enforceSchema=False,
        mode="FAILFAST",
        **csv_options,
    )


def split_csv_strict(line: Column, num_cells: int) -> Column:
    """Split a line into raw cells, returning null unless it has exactly `num_cells` correctly quoted cells.

    Spark's CSV reader silently repairs malformed quoting, which is unsafe for files that change balances.
    """
    is_well_formed = line.rlike(r"\A" + ",".join([_CELL_PATTERN] * num_cells) + r"\z")
    return F.when(
        is_well_formed,
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN + ",")),
    )


def cell_value(cell: Column) -> Column:
    """Unquote a raw cell without trimming whitespace. Return null if it is empty."""
    unquoted = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(cell.startswith('"'), unquoted).otherwise(cell), F.lit(""))
