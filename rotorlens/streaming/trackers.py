"""Stateful streaming jobs that process each turbine's messages in arrival order. Start one with `start_tracking`."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    bool_and,
    coalesce,
    col,
    desc,
    explode,
    lead,
    lit,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from rotorlens.functions.measurements import SensorRanges, is_plausible, all_not_null
from rotorlens.functions.rules import AlertRule, is_in_service
from rotorlens.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    window_start,
)
from rotorlens.operators.decoding import decode_readings, try_decode
from rotorlens.operators.maintenance import filter_outside_maintenance
from rotorlens.operators.readings import filter_valid_event_time
from rotorlens.operators.vibration import (
    BASELINE_DEVIATIONS,
    BASELINE_READINGS,
    filter_above_rolling_baseline,
)
from rotorlens.scale.series import Series, highest, lowest, total
from rotorlens.schemas import (
    ARRIVAL_ORDER,
    FAULT,
    LOG_POSITION_COLUMNS,
    READING,
    VIBRATION,
    select_fields,
)
from rotorlens.streaming.tracking import Tracker

_LOG_POSITION_SCHEMA = "partition_id long, log_offset long"


class StatusChangeTracker(Tracker):
    """Emits each turbine status change. Readings no newer than the latest accepted one are ignored as stale."""

    output_schema = (
        "turbine_id string, changed_at timestamp, from_status string, to_status string"
    )
    memory_schema = f"turbine_id string, arrived_at timestamp, {_LOG_POSITION_SCHEMA}, event_time timestamp, status string"

    def select(self, messages: DataFrame) -> DataFrame:
        readings = decode_readings(messages, "turbine_id", "timestamp_text", "status")
        valid_readings = filter_valid_event_time(
            readings.where(all_not_null("turbine_id", "status"))
        )
        return valid_readings.select(
            "turbine_id", *ARRIVAL_ORDER, "event_time", "status"
        )

    def report(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        series = Series.of(state.unionByName(batch), ["turbine_id"], ARRIVAL_ORDER)
        series = series.before(newest=highest("event_time"))
        accepted = series.where(
            col("newest").isNull() | (col("event_time") > col("newest"))
        )
        changes = accepted.with_previous(from_status="status").rows.where(
            col("status") != col("from_status")
        )
        changes = changes.withColumnsRenamed(
            {"event_time": "changed_at", "status": "to_status"}
        )
        return changes.select("turbine_id", "changed_at", "from_status", "to_status")

    def remember(
        self, batch: DataFrame, state: DataFrame, output: DataFrame
    ) -> DataFrame:
        return _limit_per_turbine(
            state.unionByName(batch), 1, desc("event_time"), *map(asc, ARRIVAL_ORDER)
        )


@dataclass(frozen=True)
class RollingBaselineTracker(Tracker):
    """Emits readings whose vibration exceeds the rolling baseline of the turbine's previous `length` readings."""

    ranges: SensorRanges
    length: int = BASELINE_READINGS
    deviations: float = BASELINE_DEVIATIONS

    output_schema = f"{_LOG_POSITION_SCHEMA}, turbine_id string, {VIBRATION} double, baseline_mean double, baseline_limit double"
    memory_schema = f"turbine_id string, arrived_at timestamp, {_LOG_POSITION_SCHEMA}, {VIBRATION} double"

    def select(self, messages: DataFrame) -> DataFrame:
        readings = decode_readings(messages, "turbine_id", VIBRATION, "status")
        valid_readings = readings.where(
            all_not_null("turbine_id")
            & is_plausible(VIBRATION, self.ranges)
            & is_in_service()
        )
        return valid_readings.select("turbine_id", *ARRIVAL_ORDER, VIBRATION)

    def report(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        # A state row has fewer than `length` preceding rows, so it is never evaluated twice.
        series = Series.of(state.unionByName(batch), ["turbine_id"], ARRIVAL_ORDER)
        flagged = filter_above_rolling_baseline(series, self.length, self.deviations)
        return flagged.select(
            *LOG_POSITION_COLUMNS,
            "turbine_id",
            VIBRATION,
            "baseline_mean",
            "baseline_limit",
        )

    def remember(
        self, batch: DataFrame, state: DataFrame, output: DataFrame
    ) -> DataFrame:
        return _limit_per_turbine(
            state.unionByName(batch), self.length, *map(desc, ARRIVAL_ORDER)
        )


@dataclass(frozen=True)
class AlertDispatchTracker(Tracker):
    """Emits pages for a registered turbine's alerts outside maintenance, with a cooldown of `pause_seconds`.

    If `periods` is a callable, it is called in every micro-batch to load the current schedule.
    """

    fleet: DataFrame
    periods: DataFrame | Callable[[], DataFrame]
    rule: AlertRule = AlertRule()
    pause_seconds: int = 5 * MINUTE

    output_schema = f"{_LOG_POSITION_SCHEMA}, turbine_id string, farm_id string, paged_at timestamp, page_number long"
    memory_schema = "turbine_id string, paged_at timestamp, page_number long"

    # Each page depends on the previous one, so a single task processes all of a turbine's candidates in a micro-batch.
    batch_tasks = 1

    def select(self, messages: DataFrame) -> DataFrame:
        alerts = decode_readings(messages, *AlertRule.INPUT_COLUMNS).where(
            all_not_null("turbine_id") & self.rule.column()
        )
        return alerts.select("turbine_id", *ARRIVAL_ORDER)

    def report(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        # Only the first alert at a timestamp can trigger a page, so deduplicate by turbine and arrival time.
        first_alerts = batch.groupBy("turbine_id", "arrived_at").agg(
            F.min(struct(*LOG_POSITION_COLUMNS)).alias("place")
        )
        first_alerts = first_alerts.select("turbine_id", "arrived_at", "place.*")
        periods = (
            self.periods if isinstance(self.periods, DataFrame) else self.periods()
        )
        candidates = filter_outside_maintenance(
            first_alerts, periods, "arrived_at", LOG_POSITION_COLUMNS, census=batch
        )
        is_eligible = col("paged_at").isNull() | (
            col("arrived_at") >= add_seconds("paged_at", self.pause_seconds)
        )
        eligible = (
            candidates.join(state, "turbine_id", "left")
            .where(is_eligible)
            .fillna(0, ["page_number"])
        )
        eligible = eligible.select(
            "turbine_id",
            unix_micros("arrived_at").alias("at"),
            *LOG_POSITION_COLUMNS,
            "page_number",
        )
        pages = _throttle_alerts(eligible, self.pause_seconds * MICROS_PER_SECOND).join(
            self.fleet, "turbine_id"
        )
        return pages.select(
            *LOG_POSITION_COLUMNS,
            "turbine_id",
            "farm_id",
            timestamp_micros("at").alias("paged_at"),
            "page_number",
        )

    def remember(
        self, batch: DataFrame, state: DataFrame, output: DataFrame
    ) -> DataFrame:
        pages = state.unionByName(output.select(*state.columns))
        return _limit_per_turbine(pages, 1, desc("page_number"))


@dataclass(frozen=True)
class InactivityTracker(Tracker):
    """Emits a registered turbine once it is inactive for over `quiet_seconds` of log time, and again when it resumes."""

    fleet: DataFrame
    quiet_seconds: int = MINUTE

    output_schema = "turbine_id string, last_heard_at timestamp, farm_id string, resumed_at timestamp"
    memory_schema = "turbine_id string, last_heard_at timestamp, is_reported boolean"

    def select(self, messages: DataFrame) -> DataFrame:
        # Every message advances the clock, even one without a turbine id.
        decoded = try_decode(messages, select_fields(READING, "turbine_id"))
        return decoded.select("turbine_id", "arrived_at")

    def report(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        # A gap over `quiet_seconds` cannot fit in a window of that length, so keep only its first and last arrival.
        window = window_start("arrived_at", self.quiet_seconds).alias("window")
        grouped = batch.where(all_not_null("turbine_id")).groupBy("turbine_id", window)
        activity = grouped.agg(
            F.min("arrived_at").alias("first_heard_at"),
            F.max("arrived_at").alias("last_heard_at"),
        )
        intervals = activity.withColumn("is_reported", lit(False)).unionByName(
            state, allowMissingColumns=True
        )
        window_spec = Window.partitionBy("turbine_id").orderBy(
            asc_nulls_first("first_heard_at")
        )
        resumed_at = lead("first_heard_at").over(window_spec)
        intervals = intervals.withColumn("resumed_at", resumed_at).where(
            all_not_null("resumed_at") | ~col("is_reported")
        )
        gaps = intervals.where(
            self._is_silent_at(coalesce("resumed_at", _clock(batch)))
        )
        return gaps.join(self.fleet, "turbine_id").select(
            "turbine_id", "last_heard_at", "farm_id", "resumed_at"
        )

    def remember(
        self, batch: DataFrame, state: DataFrame, output: DataFrame
    ) -> DataFrame:
        activity = batch.where(all_not_null("turbine_id")).withColumnRenamed(
            "arrived_at", "last_heard_at"
        )
        combined = state.unionByName(activity.withColumn("is_reported", lit(False)))
        latest = combined.groupBy("turbine_id").agg(
            F.max("last_heard_at").alias("last_heard_at"),
            bool_and("is_reported").alias("is_reported"),
        )
        latest = latest.join(self.fleet, "turbine_id", "left_semi")
        return latest.withColumn(
            "is_reported", coalesce(self._is_silent_at(_clock(batch)), "is_reported")
        )

    def summarize(self, output: DataFrame) -> DataFrame:
        return output.groupBy("turbine_id", "last_heard_at").agg(
            F.max("farm_id").alias("farm_id"), F.max("resumed_at").alias("resumed_at")
        )

    def _is_silent_at(self, timestamp: Column) -> Column:
        return timestamp > add_seconds("last_heard_at", self.quiet_seconds)


@dataclass(frozen=True)
class FaultWarningTracker(Tracker):
    """Emits each fault with its turbine's alert count and first alert time in the preceding `notice_seconds`.

    Joining faults to alerts would produce every pair. Instead, each fault adds two marker rows to its turbine's series,
    at the start and end of its lookback window, and the alert count is the difference between their running totals.
    """

    rule: AlertRule = AlertRule()
    notice_seconds: int = 2 * MINUTE

    output_schema = f"{_LOG_POSITION_SCHEMA}, turbine_id string, fault_at timestamp, prior_alerts long, first_alert_at timestamp"
    memory_schema = "turbine_id string, arrived_at timestamp, alerts long"

    def select(self, messages: DataFrame) -> DataFrame:
        readings = decode_readings(messages, *AlertRule.INPUT_COLUMNS).where(
            all_not_null("turbine_id")
        )
        flags = (
            self.rule.column().alias("is_alert"),
            (col("status") == FAULT).alias("is_fault"),
        )
        return readings.select("turbine_id", *ARRIVAL_ORDER, *flags).where(
            col("is_alert") | col("is_fault")
        )

    def report(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        sign = col("sign")
        faults = batch.where("is_fault").withColumn("sign", explode(lit([-1, 1])))
        marker_time = when(
            sign < 0, add_seconds("arrived_at", -self.notice_seconds)
        ).otherwise(col("arrived_at"))
        markers = faults.select(
            "turbine_id",
            marker_time.alias("arrived_at"),
            lit(False).alias("is_alert"),
            *LOG_POSITION_COLUMNS,
            sign,
        )
        alerts = self._alert_counts(batch, state).withColumn("is_alert", lit(True))
        turbine_ids = batch.select("turbine_id").union(state.select("turbine_id"))
        combined = markers.unionByName(alerts, allowMissingColumns=True)
        running_totals = (
            Series.of(
                combined,
                ["turbine_id"],
                ["arrived_at", "is_alert", *LOG_POSITION_COLUMNS],
                census=turbine_ids,
            )
            .so_far(earlier=total("alerts"))
            .from_here_on(
                next_alert_at=lowest(when(col("is_alert"), col("arrived_at")))
            )
        )
        prior_alerts = coalesce(F.sum(sign * col("earlier")), lit(0))
        return (
            running_totals.rows.where(~col("is_alert"))
            .groupBy(*LOG_POSITION_COLUMNS, "turbine_id")
            .agg(
                F.max("arrived_at").alias("fault_at"),
                prior_alerts.alias("prior_alerts"),
                when(prior_alerts > 0, F.min("next_alert_at")).alias("first_alert_at"),
            )
        )

    def remember(
        self, batch: DataFrame, state: DataFrame, output: DataFrame
    ) -> DataFrame:
        has_expired = add_seconds("arrived_at", self.notice_seconds) < _clock(batch)
        return self._alert_counts(batch, state).where(
            ~coalesce(has_expired, lit(False))
        )

    @staticmethod
    def _alert_counts(batch: DataFrame, state: DataFrame) -> DataFrame:
        alerts = batch.where("is_alert").select(
            "turbine_id", "arrived_at", lit(1).alias("alerts")
        )
        return (
            state.unionByName(alerts)
            .groupBy("turbine_id", "arrived_at")
            .agg(F.sum("alerts").alias("alerts"))
        )


def _clock(batch: DataFrame) -> Column:
    """Return the micro-batch's latest arrival time as a scalar subquery; null if the batch is empty."""
    return batch.agg(F.max("arrived_at")).scalar()


def _limit_per_turbine(df: DataFrame, limit: int, *order_by: Column) -> DataFrame:
    """Return the first `limit` rows of each turbine, ranked by `order_by`.

    Spark also applies this window group limit in each task before the shuffle, so a skewed turbine adds no extra cost.
    """
    ranked = df.withColumn(
        "number", row_number().over(Window.partitionBy("turbine_id").orderBy(*order_by))
    )
    return ranked.where(col("number") <= limit).drop("number")


def _throttle_alerts(candidates: DataFrame, cooldown_micros: int) -> DataFrame:
    """Keep each turbine's first candidate, then each one at least `cooldown_micros` after the last, and number them.

    Each selection depends on the previous one, which a window function cannot express. Sorted candidates are
    processed in chunks instead, using binary search to find the next page.
    """

    def throttle_partition(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_turbine = next_eligible_at = page_number = None
        for chunk in chunks:
            turbine_ids, timestamps, prior_page_numbers = (
                chunk[name].to_numpy() for name in ("turbine_id", "at", "page_number")
            )
            group_starts = np.flatnonzero(
                np.r_[True, turbine_ids[1:] != turbine_ids[:-1]]
            )
            pages = {}
            for idx, group_end in zip(
                group_starts, np.r_[group_starts[1:], len(chunk)]
            ):
                if turbine_ids[idx] != current_turbine:
                    current_turbine = turbine_ids[idx]
                    next_eligible_at = timestamps[idx]
                    page_number = prior_page_numbers[idx]
                while (
                    idx := idx
                    + timestamps[idx:group_end].searchsorted(next_eligible_at)
                ) < group_end:
                    next_eligible_at = timestamps[idx] + max(cooldown_micros, 1)
                    page_number = page_number + 1
                    pages[idx] = page_number
            if pages:
                yield chunk.iloc[list(pages)].assign(page_number=list(pages.values()))

    sorted_candidates = candidates.repartition("turbine_id").sortWithinPartitions(
        "turbine_id", "at"
    )
    return sorted_candidates.mapInPandas(throttle_partition, candidates.schema)
