"""Measure ingestion delay and simulate how watermarks handle late readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)

from rotorlens.functions.aggregates import sum_if
from rotorlens.functions.measurements import all_not_null
from rotorlens.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    millis_between,
    add_seconds,
    window_start,
)
from rotorlens.operators.power_grid import WINDOW_SECONDS
from rotorlens.operators.readings import (
    deduplicate_readings,
    filter_valid_event_time,
    deduplicate_and_partition_with_event_time,
    with_event_time,
)
from rotorlens.scale.by_key import ByKey
from rotorlens.scale.lookup import lookup_join
from rotorlens.scale.quantiles import (
    nearest_rank_position,
    value_counts,
    compute_values_at_positions,
)
from rotorlens.scale.series import Series, highest
from rotorlens.sources.scratch import materialize

WATERMARK_DELAY_SECONDS = 5
CANDIDATE_DELAYS = (0, 2, 5, 10, 30, 60, 300)


def with_max_prior_event_time(readings: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated readings with `event_time`, the given columns and `newest_event`.

    `newest_event` is the maximum event time of all earlier arrivals. The projected rows are shuffled once, by
    arrival second, to compute a running maximum within each second. The maximum before each second is computed
    from per-second aggregates, first within each day and then across per-day aggregates, and joined back.
    """
    bucketed = readings.withColumn("second", unix_seconds("arrived_at"))
    projected = with_event_time(bucketed).select(
        "event_time", "second", "arrived_at", "reading_id", *columns
    )
    series = Series.of(
        projected,
        ["second"],
        ["arrived_at", "reading_id"],
        drop_copies=True,
        census=bucketed,
    )

    def max_over_preceding(window_spec: WindowSpec) -> Column:
        return F.max("newest").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )

    # Aggregating whole rows prevents Catalyst from pruning columns in this branch, so it can reuse the shuffle.
    max_by_second = series.agg(
        F.max(struct(*projected.columns))["event_time"].alias("newest")
    ).rows
    max_by_second = max_by_second.withColumn("day", floor(col("second") / DAY))
    max_by_day = max_by_second.groupBy("day").agg(F.max("newest").alias("newest"))
    max_by_day = max_by_day.select(
        "day", max_over_preceding(Window.orderBy("day")).alias("before_day")
    )
    prior_max = greatest(
        "before_day", max_over_preceding(Window.partitionBy("day").orderBy("second"))
    )
    prior_max_by_second = max_by_second.join(max_by_day, "day", "left").select(
        "second", prior_max.alias("before_second")
    )

    is_new_arrival_time = col("arrived_at") > col("previous_arrival")
    series = series.before(
        earlier=highest("event_time"), previous_arrival=highest("arrived_at")
    )
    joined = (
        series.so_far(within_second=highest(when(is_new_arrival_time, col("earlier"))))
        .join(prior_max_by_second, "left")
        .rows
    )
    return joined.select(
        *projected.columns,
        greatest("before_second", "within_second").alias("newest_event"),
    )


def classify_lateness(
    readings: DataFrame,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Classify each reading's lateness, assuming the watermark advances after every record.

    A reading behind the watermark is `late` but still counted; it is `dropped` only once its window has closed.
    Spark advances the watermark between micro-batches, so this is an upper bound on what the streaming job drops.
    """
    watermark = col("watermark")
    lateness_status = (
        when(~all_not_null("event_time"), "no_time")
        .when(
            add_seconds(window_start("event_time", window_seconds), window_seconds)
            <= watermark,
            "dropped",
        )
        .when(col("event_time") < watermark, "late")
        .otherwise("on_time")
    )
    enriched = with_max_prior_event_time(readings)
    enriched = enriched.withColumn(
        "watermark", add_seconds("newest_event", -delay_seconds)
    )
    return enriched.select(
        "reading_id", "event_time", watermark, lateness_status.alias("verdict")
    )


def count_drops_by_watermark_delay(
    readings: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Count dropped readings and affected farm windows for each candidate watermark delay, given in seconds."""
    window_end = add_seconds(window_start("event_time", window_seconds), window_seconds)
    lateness_micros = micros_between(window_end, "newest_event").alias("overdue")
    enriched = with_max_prior_event_time(readings, "farm_id").where(
        all_not_null("event_time")
    )
    enriched = enriched.select(
        "farm_id", window_end.alias("window_end"), lateness_micros
    )
    window_counts = enriched.groupBy("farm_id", "window_end").agg(
        count("*").alias("readings"),
        array(
            *(count_if(col("overdue") >= delay * MICROS_PER_SECOND) for delay in delays)
        ).alias("dropped"),
    )
    delay_metrics = (
        struct(
            lit(delay).alias("delay_seconds"),
            F.sum("readings").alias("readings"),
            F.sum(col("dropped")[index]).alias("dropped"),
            count_if(col("dropped")[index] > 0).alias("windows_affected"),
        )
        for index, delay in enumerate(delays)
    )
    return (
        window_counts.agg(array(*delay_metrics).alias("outcomes"))
        .select(inline("outcomes"))
        .fillna(0)
    )


def compare_event_and_arrival_windows(
    readings: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the farm windows whose readings differ between event-time and arrival-time windowing."""
    event_window, arrival_window = (
        window_start(time_column, window_seconds)
        for time_column in ("event_time", "arrived_at")
    )
    windowed = deduplicate_and_partition_with_event_time(
        "farm_id",
        readings,
        event_window.alias("event_window"),
        arrival_window.alias("arrival_window"),
    )
    pair_counts = windowed.agg(
        count("*").alias("count"), by=["event_window", "arrival_window"]
    ).rows
    exploded = pair_counts.withColumn(
        "window_start", explode(array_distinct(array("event_window", "arrival_window")))
    )
    in_event, in_arrival = (
        col(window) == col("window_start")
        for window in ("event_window", "arrival_window")
    )
    counts = exploded.groupBy("farm_id", "window_start").agg(
        sum_if(in_event, "count").alias("by_event"),
        sum_if(in_arrival, "count").alias("by_arrival"),
        sum_if(in_event & in_arrival, "count").alias("by_both"),
    )
    return counts.where(greatest("by_event", "by_arrival") > col("by_both"))


def profile_ingest_delay(readings: DataFrame) -> DataFrame:
    """Compute each farm's exact ingestion delay percentiles in milliseconds, and count delays over five seconds."""
    return compute_values_at_positions(
        _count_delays(readings, "farm_id"),
        sum_if(col("value") > 5_000, "count").alias("over_5s"),
        min_ms=lambda size: lit(1),
        p50_ms=nearest_rank_position(50),
        p95_ms=nearest_rank_position(95),
        p99_ms=nearest_rank_position(99),
        max_ms=lambda size: size,
    ).withColumnRenamed("size", "readings")


def estimate_clock_offsets(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Estimate how many milliseconds each turbine's clock is ahead of the log's clock.

    A turbine's fastest readings have almost no transit time, so its fifth-percentile delay approximates its clock
    skew. `moves_watermark` flags clocks ahead by more than the watermark delay, which make on-time turbines look late.
    """
    delay_counts = _count_delays(
        readings.where(all_not_null("turbine_id")), "turbine_id"
    )
    p5_delays = compute_values_at_positions(
        delay_counts, delay=nearest_rank_position(5)
    ).where(col("size") >= min_readings)
    offset_ms = -col("delay")
    moves_watermark = (offset_ms > WATERMARK_DELAY_SECONDS * 1_000).alias(
        "moves_watermark"
    )
    return p5_delays.select(
        "turbine_id",
        col("size").alias("readings"),
        offset_ms.alias("ahead_ms"),
        moves_watermark,
    )


def detect_link_outages(readings: DataFrame, gap_seconds: int = MINUTE) -> DataFrame:
    """Find gaps in a farm's arrivals during which its turbines were still taking readings.

    `down_at` and `up_at` are the arrival times bounding the gap. A gap is an outage if a reading taken during it was
    buffered for at least `gap_seconds` before the link recovered. `backlog` counts the readings taken during the gap
    that arrived afterwards, and `caught_up_at` is their latest arrival time.

    Each gap is exploded into the `gap_seconds` buckets it overlaps, so a reading joins to at most two gaps.
    """
    farm_readings = readings.where(all_not_null("farm_id"))
    arrival_bounds = farm_readings.groupBy(
        "farm_id", window_start("arrived_at", gap_seconds)
    ).agg(F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("down_at"))
    gaps = arrival_bounds.withColumn(
        "up_at",
        lead("first_at").over(Window.partitionBy("farm_id").orderBy("first_at")),
    )

    def to_bucket(time_column: str) -> Column:
        return floor(unix_seconds(time_column) / gap_seconds)

    gaps = gaps.where(col("up_at") > add_seconds("down_at", gap_seconds)).select(
        "farm_id",
        "down_at",
        "up_at",
        explode(sequence(to_bucket("down_at"), to_bucket("up_at"))).alias("window"),
    )
    joined = lookup_join(
        filter_valid_event_time(farm_readings).withColumn(
            "window", to_bucket("event_time")
        ),
        materialize(gaps),
        ["farm_id", "window"],
    )
    is_buffered = col("event_time").between(col("down_at"), col("up_at")) & (
        col("arrived_at") >= col("up_at")
    )
    buffered = deduplicate_readings(
        joined.where(is_buffered),
        "farm_id",
        "down_at",
        "up_at",
        "event_time",
        "arrived_at",
    )
    outages = buffered.groupBy("farm_id", "down_at", "up_at").agg(
        count("*").alias("backlog"),
        F.max("arrived_at").alias("caught_up_at"),
        F.min("event_time").alias("oldest"),
    )
    return outages.where(add_seconds("oldest", gap_seconds) <= col("up_at")).drop(
        "oldest"
    )


def _count_delays(readings: DataFrame, key: str) -> ByKey:
    delays = deduplicate_and_partition_with_event_time(
        key, readings, millis_between("event_time", "arrived_at").alias("delay")
    )
    return value_counts(delays, col("delay"))
