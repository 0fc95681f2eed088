"""Batch statistics for a log table, available without reading data files. Their size does not grow with the log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any, NamedTuple

from loadbay.functions.times import from_micros

_MAX_RECENT_BATCHES = 8

# The maximum of each tracked column, or None if it has no values. Timestamps are in epoch microseconds.
Watermarks = Mapping[str, int | None]


class BatchStatistics(NamedTuple):
    name: str
    rows: int
    marks: Watermarks


@dataclass(frozen=True)
class LogStatistics:
    """The `recent` batches (oldest first), combined watermarks of all `earlier` ones, and writer metadata (`note`)."""

    recent: Sequence[BatchStatistics] = ()
    earlier: Watermarks = field(default_factory=dict)
    note: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_plain(
        cls, recent: Sequence[Sequence], earlier: Watermarks, note: Mapping[str, Any]
    ) -> LogStatistics:
        return cls([BatchStatistics(*batch) for batch in recent], earlier, note)

    @property
    def newest(self) -> str | None:
        return self.recent[-1].name if self.recent else None

    def greatest(self, column_name: str) -> int | None:
        return _max_watermark(
            column_name, [self.earlier, *[batch.marks for batch in self.recent]]
        )

    def high_watermark(self, timestamp_column: str) -> datetime | None:
        """Return the column's latest timestamp, or None for an empty or missing table, which requires a full load."""
        return from_micros(self.greatest(timestamp_column))

    def batches_reaching(self, column_name: str, lower_bound: int) -> list[str] | None:
        """Return the batches whose watermark is at least `lower_bound`, or None if any is no longer in `recent`."""
        if _is_at_least(self.earlier[column_name], lower_bound):
            return None
        return [
            batch.name
            for batch in self.recent
            if _is_at_least(batch.marks.get(column_name), lower_bound)
        ]

    def batches_after(self, batch_name: str | None) -> list[str] | None:
        """Return the batches published after `batch_name`, or None if it is not in `recent`."""
        names = [batch.name for batch in self.recent]
        return names[names.index(batch_name) + 1 :] if batch_name in names else None

    def with_batch(
        self, batch: BatchStatistics, note: Mapping[str, Any]
    ) -> LogStatistics:
        batches = [*self.recent, batch]
        older_watermarks = [
            self.earlier,
            *[evicted.marks for evicted in batches[:-_MAX_RECENT_BATCHES]],
        ]
        earlier = {
            name: _max_watermark(name, older_watermarks) for name in self.earlier
        }
        return LogStatistics(
            batches[-_MAX_RECENT_BATCHES:], earlier, {**self.note, **note}
        )


def _max_watermark(column_name: str, watermarks: Sequence[Watermarks]) -> int | None:
    return max(
        (
            entry[column_name]
            for entry in watermarks
            if entry.get(column_name) is not None
        ),
        default=None,
    )


def _is_at_least(watermark: int | None, lower_bound: int) -> bool:
    return watermark is not None and watermark >= lower_bound
