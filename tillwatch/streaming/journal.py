"""A deduplicated event log for streaming jobs, stored in a table so that it can grow without limit."""

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import DAY
from tillwatch.sources.storage import Lookup, MonthlyTable

# A point lookup for a late event reads one Parquet page of its day, so pages are kept small.
PAGE_ROWS = 128


def days_around(days: Iterable[date], before: int, after: int) -> set[date]:
    """Return the dates within ``before`` seconds before, or ``after`` seconds after, any time on ``days``."""
    offsets = range(-math.ceil(before / DAY), math.ceil(after / DAY) + 1)
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


class DeduplicatedEventLog:
    """Stores events deduplicated on ``key``, each tagged with the batch that first delivered it.

    The ``second`` column holds the event time. Related events share the ``subject`` column, the sort key within a day.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, subject: str
    ):
        schema = f"{schema}, second bigint, first_batch bigint, event_date date"
        self._table = MonthlyTable(
            spark, path, schema, key, "event_date", "event_month", subject, PAGE_ROWS
        )

    def admit(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the batch's unseen events. A replayed batch returns the same rows as its first attempt."""
        metadata_cols = (
            f"{batch_id}L AS first_batch",
            f"date_from_unix_date(floor(second / {DAY})) AS event_date",
        )
        self._table.segments.merge_small()
        lookups = self._table.append_new(batch.selectExpr("*", *metadata_cols))
        return self._table.read(lookups).filter(f"first_batch = {batch_id}")

    def lookups(self, events: DataFrame) -> list[Lookup]:
        """Build one lookup per day for the given logged events, narrowed to their subjects on sparse days."""
        return self._table.lookups(events)

    def earlier_events(
        self, batch_id: int, events: DataFrame, before: int, after: int
    ) -> DataFrame:
        """Read a superset of earlier batches' events that share a subject with ``events`` on the surrounding days."""
        expanded_lookups = []
        for day, _, subjects in self.lookups(events) if batch_id > 0 else ():
            days = days_around([day], before, after)
            expanded_lookups.append(Lookup(min(days), max(days), subjects))
        return self._table.read(expanded_lookups).filter(f"first_batch < {batch_id}")
