"""Per-key sums over a trailing time window before each event."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.scaling.sequences import Sequences, max_preceding, sum_preceding
from tillwatch.workspace import materialize

_READ, _ENTER, _FIRST_LEAVE = 0, 1, 2


class TrailingSum(NamedTuple):
    """The sum of ``value`` over the half-open window ``[t - seconds, t)``, where ``t`` is the event time.

    Totals are differences of running sums, so ``value`` should be an integer or a decimal, not a double.
    """

    value: Column
    seconds: int


def with_trailing_totals(events: DataFrame, key: str, **aggs: TrailingSum) -> DataFrame:
    """Add the named trailing sums and ``previous_second``, the key's latest strictly earlier event time.

    ``previous_second`` has no lookback limit. ``events`` has one row per ``txn_id``, with the event time in
    ``second``. The cost is linear in the number of events, regardless of how many share a window or a second.
    """
    sequences = Sequences(events, [key], ["second", "txn_id"])
    if not sequences.is_sliced:
        return _totals_by_range_frames(events, key, aggs)
    regular_df, skewed_df = sequences.split()
    return _totals_by_range_frames(regular_df, key, aggs).unionByName(
        _totals_by_running_deltas(materialize(skewed_df), key, aggs)
    )


def _totals_by_range_frames(
    events: DataFrame, key: str, aggs: dict[str, TrailingSum]
) -> DataFrame:
    """Subtract two expanding-window sums per key, since Spark recomputes a sliding frame for every row."""
    window = Window.partitionBy(key).orderBy("second")

    def sum_until(value: Column, offset: int) -> Column:
        return F.coalesce(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, offset)),
            F.lit(0),
        )

    columns = {
        name: sum_until(agg.value, -1) - sum_until(agg.value, -agg.seconds - 1)
        for name, agg in aggs.items()
    }
    previous_second = F.max("second").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return events.withColumns({**columns, "previous_second": previous_second})


def _totals_by_running_deltas(
    events: DataFrame, key: str, aggs: dict[str, TrailingSum]
) -> DataFrame:
    """Compute trailing sums as running sums of deltas, which can be sliced at any row.

    Each event is exploded into rows that read the running sum, add its value, and subtract it on window expiry.
    Reads sort first within a second, which makes the window start inclusive and its end exclusive.
    """
    durations = sorted({agg.seconds for agg in aggs.values()})
    deltas = events.select(
        "*", F.posexplode(F.lit([0, 0, *durations])).alias("_entry", "_at")
    )
    deltas = deltas.withColumn("_at", F.expr("second + _at"))
    entry_type = F.col("_entry")
    running_sums = {
        name: sum_preceding(
            F.when(entry_type == _ENTER, agg.value).when(
                entry_type == _FIRST_LEAVE + durations.index(agg.seconds), -agg.value
            )
        )
        for name, agg in aggs.items()
    }
    previous_second = max_preceding(F.when(entry_type == _ENTER, F.col("second")))
    sequences = Sequences(deltas, [key], ["_at", "_entry", "txn_id"])
    totals = sequences.with_running(
        deltas, **running_sums, previous_second=previous_second
    )
    return totals.filter(entry_type == _READ).drop("_entry", "_at")
