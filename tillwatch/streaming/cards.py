"""Streaming jobs that monitor card activity. Events are deduplicated, and late rows correct earlier output.

Each micro-batch recomputes only the affected cards and time ranges, and stores the changed rows. A card's events
are first split into slices or pre-aggregated into time buckets, so a hot key cannot overload a single task.
"""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.rates import fraud_counts, sum_columns
from tillwatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds,
    from_epoch_seconds,
)
from tillwatch.operators.cards import PROBE_OR_LARGE, detect_card_testing
from tillwatch.operators.cleaning import clean, filter_valid_event_time
from tillwatch.scaling.joins import skew_join
from tillwatch.sources.storage import BatchTable, get_latest_versions
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.journal import PAGE_ROWS, DeduplicatedEventLog
from tillwatch.workspace import materialize


class CardMonitor(StreamJob):
    """Base job that appends each batch's card events to an event log and stores the resulting output changes."""

    output_name: str
    output_schema: str
    output_order: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        event_schema = "txn_id bigint, card_id bigint, amount double, is_fraud int"
        self._journal = DeduplicatedEventLog(
            spark, f"{folder}/journal", event_schema, key="txn_id", subject="card_id"
        )
        output_path = f"{folder}/{self.output_name}"
        self._output = BatchTable(
            spark, output_path, self.output_schema, self.output_order, PAGE_ROWS
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        valid_df = filter_valid_event_time(clean(feed).filter("card_id IS NOT NULL"))
        return valid_df.select(
            "txn_id",
            "card_id",
            "amount",
            "is_fraud",
            epoch_seconds("event_time").alias("second"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_events = self._journal.admit(batch, batch_id)
        self._output.append(self._changes(new_events, batch_id), batch_id)

    @abstractmethod
    def _changes(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        """Compute the output rows to upsert for the new events."""

    def _with_neighbours(
        self, new_events: DataFrame, batch_id: int, margin: int
    ) -> DataFrame:
        """Union new events, flagged ``is_new``, with at least their cards' stored events within ``margin`` seconds."""
        new_df = new_events.withColumn("is_new", F.lit(True))
        if batch_id == 0:
            return new_df
        bucket = f"floor(second / {margin})"
        buckets = new_events.selectExpr(
            "card_id", f"explode(sequence({bucket} - 1, {bucket} + 1)) AS slot"
        ).distinct()
        prior = self._journal.earlier_events(
            batch_id, new_events, before=margin, after=margin
        )
        nearby = skew_join(
            prior.withColumn("slot", F.expr(bucket)),
            materialize(buckets),
            ["card_id", "slot"],
            "inner",
        )
        return new_df.unionByName(
            nearby.drop("slot").withColumn("is_new", F.lit(False))
        )


class VelocityAlerts(CardMonitor):
    """Alerts when a card makes at least ``min_count`` purchases in a one-hour window that slides every 15 minutes."""

    output_name = "alerts"
    output_schema = "card_id bigint, window_start timestamp_ntz, transactions bigint, total_amount double"
    _STEP = 15 * MINUTE

    def __init__(self, spark: SparkSession, folder: str, min_count: int = 5):
        super().__init__(spark, folder)
        self._min_count = min_count

    def _changes(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        max_offset = HOUR // self._STEP - 1
        nearby_window = (
            Window.partitionBy("card_id")
            .orderBy("quarter")
            .rangeBetween(-max_offset, max_offset)
        )
        any_new = F.max("is_new").alias("is_new")
        # Only the few 15-minute buckets with enough nearby purchases are exploded into their sliding windows.
        return (
            self._with_neighbours(new_events, batch_id, HOUR)
            .groupBy("card_id", F.expr(f"floor(second / {self._STEP}) AS quarter"))
            .agg(
                F.count("*").alias("transactions"),
                F.sum("amount").alias("total_amount"),
                any_new,
            )
            .withColumn("nearby", F.sum("transactions").over(nearby_window))
            .filter(f"nearby >= {self._min_count}")
            .withColumn("back", F.expr(f"explode(sequence(0, {max_offset}))"))
            .groupBy(
                "card_id", F.expr(f"(quarter - back) * {self._STEP} AS start_second")
            )
            .agg(*sum_columns("transactions", "total_amount"), any_new)
            .filter(f"is_new AND transactions >= {self._min_count}")
            .withColumn("window_start", from_epoch_seconds("start_second"))
        )

    def result(self) -> DataFrame:
        return get_latest_versions(self._output.read(), "card_id", "window_start")


class CardTestingAlerts(CardMonitor):
    """Alerts on a charge of $500 or more within an hour after a probe (a charge under $10) on the same card."""

    output_name = "alerts"
    output_schema = "txn_id bigint, card_id bigint, amount double, probe_txn_id bigint, gap_seconds bigint"

    def prepare(self, feed: DataFrame) -> DataFrame:
        return super().prepare(feed).filter(PROBE_OR_LARGE)

    def _changes(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        charges = self._with_neighbours(new_events, batch_id, HOUR)
        return (
            detect_card_testing(
                charges.select("txn_id", "card_id", "amount", "second", "is_new"),
                "is_new",
            )
            .filter("is_new OR probe.is_new")
            .selectExpr(
                "*",
                "probe.txn_id AS probe_txn_id",
                "second - probe.second AS gap_seconds",
            )
        )

    def result(self) -> DataFrame:
        return get_latest_versions(self._output.read(), "txn_id")


class CardSessions(CardMonitor):
    """Sessionizes each card's purchases. A session ends after more than ``max_gap`` seconds of inactivity.

    When a late row extends a session backwards or merges two, the superseded sessions are marked ``absorbed``.
    """

    output_name = "sessions"
    output_order = ("end_day", "card_id")
    output_schema = """
        card_id bigint, start_second bigint, end_second bigint, transactions bigint, frauds bigint,
        total_amount double, absorbed boolean, end_day bigint
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap: int = 30 * MINUTE):
        super().__init__(spark, folder)
        self._max_gap = max_gap

    def _changes(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        # Purchases in the same bucket of max_gap seconds always belong to the same session.
        buckets = new_events.groupBy(
            "card_id", F.expr(f"floor(second / {self._max_gap}) AS slot")
        ).agg(
            F.min("second").alias("start_second"),
            F.max("second").alias("end_second"),
            *fraud_counts(),
            F.sum("amount").alias("total_amount"),
        )
        partial_sessions = buckets.drop("slot").withColumn("is_new", F.lit(True))
        if batch_id > 0:
            stored = self._within_reach(new_events).filter(f"batch < {batch_id}")
            stored = _get_current_sessions(
                stored.join(
                    new_events.select("card_id").distinct(), "card_id", "left_semi"
                )
            )
            partial_sessions = partial_sessions.unionByName(
                stored.withColumn("is_new", F.lit(False))
            )
        return self._join_up(partial_sessions).withColumn(
            "end_day", F.floor(F.col("end_second") / DAY)
        )

    def _within_reach(self, new_events: DataFrame) -> DataFrame:
        """Read a superset of the stored sessions that the new events can merge into.

        A session keeps its start and only grows, so this filter cannot keep an old version while dropping the latest.
        """
        conditions = ["false"]
        for lookup in self._journal.lookups(new_events):
            midnight = (lookup.first_day - date(1970, 1, 1)).days * DAY
            overlaps = f"end_second >= {midnight - self._max_gap} AND start_second <= {midnight + DAY + self._max_gap}"
            conditions.append(f"{overlaps} AND {lookup.among('card_id')}")
        return self._output.read().filter(" OR ".join(conditions))

    def _join_up(self, df: DataFrame) -> DataFrame:
        """Merge partial sessions at most ``max_gap`` apart into the earliest one, marking the rest ``absorbed``."""
        card_window = Window.partitionBy("card_id").orderBy("start_second", "is_new")
        prev_end = F.max("end_second").over(
            card_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_window = Window.partitionBy("card_id", "session_no")
        sum_cols = {
            name: F.sum(name).over(session_window)
            for name in ("transactions", "frauds", "total_amount")
        }
        max_cols = {
            name: F.max(name).over(session_window) for name in ("end_second", "is_new")
        }
        return (
            df.withColumn(
                "absorbed",
                F.coalesce(
                    F.col("start_second") - prev_end <= self._max_gap, F.lit(False)
                ),
            )
            .withColumn("session_no", F.count_if(~F.col("absorbed")).over(card_window))
            .withColumns({**sum_cols, **max_cols, "was_stored": ~F.col("is_new")})
            .filter("is_new AND (was_stored OR NOT absorbed)")
        )

    def result(self) -> DataFrame:
        return _get_current_sessions(self._output.read()).select(
            "card_id",
            from_epoch_seconds("start_second").alias("start_time"),
            from_epoch_seconds("end_second").alias("end_time"),
            "transactions",
            "frauds",
            "total_amount",
        )


def _get_current_sessions(session_versions: DataFrame) -> DataFrame:
    latest_df = get_latest_versions(session_versions, "card_id", "start_second")
    return latest_df.filter("NOT absorbed").drop("absorbed", "end_day")
