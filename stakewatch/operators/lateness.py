"""Watermark trade-offs between latency and late data loss, computed from the archive's arrival times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakewatch.functions.clock import (
    HOUR_SECS,
    WINDOW_SECS,
    period_index,
    period_start,
    seconds_between,
    utc_hour,
)
from stakewatch.operators.detector import DETECTOR_WATERMARK_DELAY_SECS, would_alert
from stakewatch.operators.ordered import with_cumulative_aggregates
from stakewatch.operators.relational import drop_nulls, join_totals
from stakewatch.sources.folders import materialize

WATERMARK_DELAYS_SECS = (0, 5, 10, 30, 60, 300, 3_600, 86_400)
# Limits on how far a bet's event time may be ahead of its arrival time. None means no limit.
CLOCK_SKEW_LIMITS_SECS = (0, 1, 2, 5, 60, None)


def with_lateness(bets: DataFrame) -> DataFrame:
    """Add ``window_start`` and ``overdue_secs``, how far the max event time was past the end of the bet's window.

    The max event time covers all bets that arrived strictly earlier. A stream with a watermark delay of
    at most ``overdue_secs`` drops the bet. The value is null for the earliest arrivals.
    """
    timestamped_bets = drop_nulls(bets, "event_time")
    arrivals = timestamped_bets.groupBy("arrived_at").agg(
        F.max("event_time").alias("newest"), F.count("*").alias("rows")
    )
    arrivals = materialize(arrivals)
    max_event_times = with_cumulative_aggregates(
        arrivals,
        [],
        ["arrived_at"],
        period_index("arrived_at", WINDOW_SECS),
        maxima={"front": F.col("newest")},
    )
    return (
        join_totals(
            timestamped_bets, max_event_times.drop("newest"), ["arrived_at"], "rows"
        )
        .withColumn("window_start", period_start("event_time", WINDOW_SECS))
        .withColumn(
            "overdue_secs", seconds_between("window_start", "front") - WINDOW_SECS
        )
        .drop("front", "rows")
    )


def _is_dropped_as_late(watermark_delay_secs: int) -> Column:
    return F.coalesce(F.col("overdue_secs") >= watermark_delay_secs, F.lit(False))


def compute_watermark_loss(
    bets: DataFrame, watermark_delays_secs: Sequence[int] = WATERMARK_DELAYS_SECS
) -> DataFrame:
    """Count the bets a stream would drop, and the windows affected, for each watermark delay."""
    dropped_counts = [
        F.count_if(_is_dropped_as_late(secs)).alias(f"lost_{secs}")
        for secs in watermark_delays_secs
    ]
    window_counts = (
        with_lateness(bets)
        .groupBy("window_start")
        .agg(F.count("*").alias("rows"), *dropped_counts)
    )

    def loss_metrics(secs: int) -> Column:
        dropped_count = F.col(f"lost_{secs}")
        return F.struct(
            F.lit(secs).alias("allowance_secs"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(dropped_count), F.lit(0)).alias("lost_rows"),
            F.try_divide(F.sum(dropped_count), F.sum("rows")).alias("lost_share"),
            F.count_if(dropped_count > 0).alias("windows_hit"),
        )

    return window_counts.agg(
        F.array(*map(loss_metrics, watermark_delays_secs)).alias("losses")
    ).select(F.inline("losses"))


def is_ahead(max_lead_secs: int | None) -> Column:
    """Check whether a bet is dated more than ``max_lead_secs`` after its arrival. False for a null time or no limit."""
    if max_lead_secs is None:
        return F.lit(False)
    lead_micros = F.unix_micros("event_time") - F.unix_micros("arrived_at")
    return F.coalesce(lead_micros > max_lead_secs * 1_000_000, F.lit(False))


def compute_clock_skew_limit_loss(
    bets: DataFrame,
    limits_secs: Sequence[int | None] = CLOCK_SKEW_LIMITS_SECS,
    watermark_delay_secs: int = DETECTOR_WATERMARK_DELAY_SECS,
) -> DataFrame:
    """Measure the effect on a stream of excluding future-dated bets, for each clock skew limit.

    Such bets advance the watermark early, making other bets late. Per limit, ``ahead_rows`` are excluded,
    ``late_rows`` of the rest are still dropped, and ``rescued_rows`` are kept but would be dropped without a limit.
    Bets with a null event time are ignored, and duplicates are counted individually.
    """
    time_cols = ["arrived_at", "event_time"]
    unique_limits = list(dict.fromkeys(limits_secs))
    timestamp_counts = materialize(
        drop_nulls(bets, "event_time")
        .groupBy(*time_cols)
        .agg(F.count("*").alias("rows"))
    )
    accepted_times = {
        f"front_{secs}": F.when(~is_ahead(secs), F.col("event_time"))
        for secs in [*unique_limits, None]
    }
    # With this ordering, the max also covers older bets with the same arrival time. Those cannot close a bet's window.
    max_event_times = with_cumulative_aggregates(
        timestamp_counts,
        [],
        time_cols,
        period_index("arrived_at", WINDOW_SECS),
        maxima=accepted_times,
    )

    def is_late(secs: int | None) -> Column:
        overdue_secs = (
            seconds_between(period_start("event_time", WINDOW_SECS), f"front_{secs}")
            - WINDOW_SECS
        )
        return F.coalesce(overdue_secs >= watermark_delay_secs, F.lit(False))

    def loss_metrics(secs: int | None) -> Column:
        conditions = {
            "row_count": F.lit(True),
            "ahead_rows": is_ahead(secs),
            "late_rows": ~is_ahead(secs) & is_late(secs),
            "rescued_rows": ~is_ahead(secs) & ~is_late(secs) & is_late(None),
        }
        counts = (
            F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0)).alias(name)
            for name, condition in conditions.items()
        )
        return F.struct(F.lit(secs).cast("int").alias("max_lead_secs"), *counts)

    return max_event_times.agg(
        F.array(*map(loss_metrics, unique_limits)).alias("losses")
    ).select(F.inline("losses"))


def find_late_data_alert_changes(
    bets: DataFrame, watermark_delay_secs: int = DETECTOR_WATERMARK_DELAY_SECS
) -> DataFrame:
    """Find player windows where dropping late bets makes the streaming detector miss an alert or raise a false one."""
    is_late = _is_dropped_as_late(watermark_delay_secs)
    alert_flags = (
        with_lateness(bets)
        .groupBy("player_id", "window_start")
        .agg(
            would_alert().alias("in_hindsight"),
            would_alert(F.when(~is_late, 1)).alias("live"),
            F.count("*").alias("row_count"),
            F.count_if(is_late).alias("late_rows"),
        )
    )
    effect = F.when(F.col("in_hindsight"), "missed").otherwise("spurious")
    return alert_flags.filter(F.col("in_hindsight") != F.col("live")).select(
        "player_id", "window_start", effect.alias("effect"), "row_count", "late_rows"
    )


def compute_window_closing_delay(
    bets: DataFrame, watermark_delay_secs: int = DETECTOR_WATERMARK_DELAY_SECS
) -> DataFrame:
    """Compute hourly statistics on the delay between a non-empty window's end and when a stream could close it.

    A window closes only when a bet dated at least ``watermark_delay_secs`` past its end arrives, so its alerts
    wait far longer than that when traffic is low. ``open_windows`` counts those that no such bet has closed yet.
    """
    first_arrivals = materialize(
        drop_nulls(bets, "event_time")
        .groupBy(period_start("event_time", 1).alias("event_time"))
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    windows = first_arrivals.select(
        period_start("event_time", WINDOW_SECS).alias("window_start")
    ).distinct()
    window_end = F.unix_seconds("window_start") + WINDOW_SECS
    # Negate the timestamps so that the earliest arrival among later bets becomes a maximum over preceding rows.
    timeline = first_arrivals.select(
        (-F.unix_seconds("event_time")).alias("position"),
        (-F.unix_micros("arrived_at")).alias("arrival"),
    ).unionByName(
        windows.withColumn("position", -(window_end + watermark_delay_secs)),
        allowMissingColumns=True,
    )
    hour_index = F.floor(F.col("position") / HOUR_SECS)
    close_times = with_cumulative_aggregates(
        timeline,
        [],
        ["position", "window_start"],
        hour_index,
        maxima={"closed": F.col("arrival")},
    )
    close_delay_secs = (-F.col("closed") - window_end * 1_000_000) / 1e6
    return (
        drop_nulls(close_times, "window_start")
        .groupBy(utc_hour("window_start").alias("hour_start"))
        .agg(
            F.count("*").alias("window_count"),
            F.count_if(close_delay_secs.isNull()).alias("open_windows"),
            F.avg(close_delay_secs).alias("mean_delay_secs"),
            F.max(close_delay_secs).alias("max_delay_secs"),
        )
    )
