"""Quoting for identifiers and literals that come from data, such as field titles with dots or backticks."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote `name` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name, without treating dots as nested field access."""
    return F.col(quoted(name))


def sql_literal(value: object) -> str:
    """Format `value` as a Spark SQL string literal, for statements that cannot be parameterized."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
