"""Data skipping for selective key lookups in sorted Parquet files.

The keys are converted to a predicate that is pushed down to the scan, where it prunes buckets and uses Parquet
min/max statistics to skip files and pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loadbay.functions.names import column, quoted
from loadbay.operators.joins import lookup_join
from loadbay.staging import PAGE_ROWS, unique_name

_MAX_IN_LIST_VALUES = 1024
_MAX_RANGES = 128


@dataclass(frozen=True)
class KeySet:
    """Lookup `keys`, plus the `lowest` distinct values of their first column if it has an integral type.

    `keys` should be materialized or cheap to recompute. Ids increase over time, so a batch references old records
    sparsely and new ones densely. The lowest values are therefore the most useful for data skipping, and all higher
    values are covered by one open-ended range.
    """

    keys: DataFrame
    lowest: Sequence[int | None] | None

    @classmethod
    def of(cls, keys: DataFrame) -> KeySet:
        if not isinstance(keys.schema[0].dataType, IntegralType):
            return cls(keys, None)
        values_df = (
            keys.select(column(keys.columns[0]).alias("value"))
            .distinct()
            .orderBy("value")
        )
        return cls(keys, [value for (value,) in values_df.take(_MAX_IN_LIST_VALUES)])

    def pick(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows whose `key_cols` match a key in this set, using null-safe equality."""
        if self.lowest is not None:
            is_complete = len(self.lowest) < _MAX_IN_LIST_VALUES
            df = df.filter(
                _build_pushdown_predicate(quoted(key_cols[0]), self.lowest, is_complete)
            )
            if not self.lowest or (is_complete and len(key_cols) == 1):
                return df
        join_key = unique_name("key")
        key_struct = F.struct(*map(column, key_cols))
        lookup_df = self.keys.toDF(*key_cols).select(key_struct.alias(join_key))
        return lookup_join(
            df.withColumn(join_key, key_struct),
            lookup_df,
            [join_key],
            "left_semi",
            stored=True,
        ).drop(join_key)


def _build_pushdown_predicate(
    key_col: str, lowest: Sequence[int | None], is_complete: bool
) -> str:
    """Build a SQL predicate from ranges of key values, plus an IN list if all values are known.

    Parquet skips pages for ranges but not for a long IN list. The IN list prunes buckets and makes the filter exact.
    The ranges exclude the widest gaps, considering only gaps large enough to hold a page of ids.
    """
    values = [value for value in lowest if value is not None]
    predicates = [f"{key_col} IS NULL"] if len(values) < len(lowest) else []
    if values:
        gaps = [
            (high - low, index) for index, (low, high) in enumerate(pairwise(values), 1)
        ]
        split_indices = [
            index
            for width, index in nlargest(_MAX_RANGES - 1, gaps)
            if width > PAGE_ROWS
        ]
        ranges = [
            (values[start], values[end - 1])
            for start, end in pairwise([0, *sorted(split_indices), len(values)])
        ]
        in_ranges = " OR ".join(
            f"{key_col} >= {low} AND {key_col} <= {high}" for low, high in ranges
        )
        predicates.append(
            f"{key_col} IN ({', '.join(map(str, values))}) AND ({in_ranges})"
            if is_complete
            else in_ranges
        )
    if not is_complete:
        predicates.insert(0, f"{key_col} > {values[-1]}")
    return " OR ".join(predicates) or "false"
