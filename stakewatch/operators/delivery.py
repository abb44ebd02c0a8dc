"""Data quality checks for the feed: schema drift, duplicates, missing events, outages and traffic spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakewatch.functions.clock import (
    DAY_SECS,
    MINUTE_SECS,
    WINDOW_SECS,
    period_index,
    period_start,
    seconds_between,
    utc_day,
)
from stakewatch.functions.json_fields import STRICT_JSON_OPTIONS, json_type
from stakewatch.operators.detector import would_alert
from stakewatch.operators.ordered import with_cumulative_aggregates
from stakewatch.operators.relational import drop_nulls, join_totals, skew_safe_join
from stakewatch.schemas import BET_FIELDS
from stakewatch.sources.folders import materialize

# Each file's event IDs are sorted in blocks of 2**16.
_BLOCK_BITS = 16


def profile_schema_drift(lines: DataFrame) -> DataFrame:
    """Profile top-level fields and JSON types by arrival day, with the share of lines containing each."""
    fields = F.from_json("line", "map<string, variant>", STRICT_JSON_OPTIONS)
    # The outer explode keeps a null-field row for an empty object, so it counts toward the daily object total.
    entries = (
        lines.select("arrived_at", F.explode(F.array(fields)).alias("fields"))
        .filter(F.col("fields").isNotNull())
        .select(
            "arrived_at",
            F.posexplode_outer("fields").alias("position", "field_name", "value"),
        )
    )
    field_counts = entries.groupBy(
        utc_day("arrived_at").alias("arrival_day"),
        "field_name",
        json_type(F.col("value")).alias("json_type"),
    ).agg(
        F.count("*").alias("line_count"),
        F.min("arrived_at").alias("first_arrival"),
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("objects"),
    )
    field_counts = materialize(field_counts)
    daily_totals = field_counts.groupBy("arrival_day").agg(
        F.sum("objects").alias("day_objects")
    )
    return skew_safe_join(
        drop_nulls(field_counts, "field_name"), daily_totals, ["arrival_day"]
    ).select(
        "arrival_day",
        "field_name",
        "json_type",
        "line_count",
        (F.col("line_count") / F.col("day_objects")).alias("line_share"),
        "first_arrival",
        F.col("field_name").isin(BET_FIELDS).alias("declared"),
    )


def find_duplicate_files(bets: DataFrame) -> DataFrame:
    """Find files that contain the same bets as an earlier file, and map each to the earliest copy.

    Each file is fingerprinted by its row count and two sums of independent 64-bit row hashes. Sums are
    order-independent, reflect duplicate rows and support partial aggregation, so no file is ever collected.
    """
    # xxhash64 skips nulls, so include each field's null indicator in the hash.
    hash_inputs = [
        expr for name in BET_FIELDS for expr in (F.isnull(name), F.col(name))
    ]
    digests = {
        f"digest_{salt}": F.xxhash64(F.lit(salt), *hash_inputs).cast("decimal(20, 0)")
        for salt in (1, 2)
    }
    file_fingerprints = materialize(
        drop_nulls(bets, "event_time")
        .groupBy("file_id")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.count("*").alias("row_count"),
            *[F.sum(digest).alias(name) for name, digest in digests.items()],
        )
    )
    fingerprint_columns = ["row_count", *digests]
    originals = (
        file_fingerprints.groupBy(*fingerprint_columns)
        .agg(
            F.min(F.struct("arrived_at", "file_id")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("original.arrived_at")
    return (
        join_totals(file_fingerprints, originals, fingerprint_columns, "copies")
        .filter(F.col("file_id") != F.col("original.file_id"))
        .select(
            "file_id",
            F.col("original.file_id").alias("original_file_id"),
            "row_count",
            (delay_micros / 1e6).alias("delay_secs"),
        )
    )


def missing_event_ids(bets: DataFrame) -> DataFrame:
    """Find gaps in each file's event ID sequence, with the count of null-ID rows that may account for them."""
    event_id = F.col("event_id")
    distinct_ids = bets.groupBy("file_id", "event_id").agg(
        F.count_if(event_id.isNull()).alias("unnumbered")
    )
    # Nulls sort first, so the running sum carries the null-ID row count to every ID in the file.
    ordered_ids = with_cumulative_aggregates(
        distinct_ids,
        ["file_id"],
        ["event_id"],
        F.shiftright(event_id, _BLOCK_BITS),
        sums={"unnumbered_rows": F.col("unnumbered")},
        maxima={"previous_id": event_id},
    )
    previous_id = F.col("previous_id")
    return ordered_ids.filter(previous_id + 1 < event_id).select(
        "file_id",
        (previous_id + 1).alias("first_missing"),
        (event_id - 1).alias("last_missing"),
        (event_id - previous_id - 1).alias("missing_count"),
        "unnumbered_rows",
    )


def find_feed_gaps(bets: DataFrame, threshold_secs: int = 60) -> DataFrame:
    """Find gaps longer than ``threshold_secs`` between consecutive bets across the whole feed.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    event times are shuffled.
    """
    bucket_bounds = (
        drop_nulls(bets, "event_time")
        .groupBy(period_index("event_time", threshold_secs).alias("period"))
        .agg(
            F.max("event_time").alias("last_time"),
            F.min("event_time").alias("silence_end"),
        )
    )
    candidate_gaps = with_cumulative_aggregates(
        bucket_bounds,
        [],
        ["period"],
        period_index("silence_end", DAY_SECS),
        maxima={"silence_start": F.col("last_time")},
    )
    windows_apart = period_index("silence_end", WINDOW_SECS) - period_index(
        "silence_start", WINDOW_SECS
    )
    return candidate_gaps.select(
        "silence_start",
        "silence_end",
        seconds_between("silence_start", "silence_end").alias("silence_secs"),
        (windows_apart - 1).alias("empty_windows"),
    ).filter(F.col("silence_secs") > threshold_secs)


def find_traffic_spikes(bets: DataFrame, factor: float = 10) -> DataFrame:
    """Find runs of consecutive minutes whose bet count exceeds ``factor`` times the day's per-minute median.

    The median excludes minutes with no bets. ``peak_per_second`` is the throughput streaming jobs must sustain.
    """
    minute_counts = (
        drop_nulls(bets, "event_time")
        .groupBy(F.unix_seconds("event_time").alias("second"))
        .count()
        .groupBy(F.floor(F.col("second") / MINUTE_SECS).alias("minute"))
        .agg(F.sum("count").alias("rows"), F.max("count").alias("peak"))
    )
    day = F.floor(F.col("minute") / (DAY_SECS // MINUTE_SECS))
    daily_median = F.median("rows").over(Window.partitionBy(day))
    spike_minutes = materialize(
        minute_counts.withColumn("usual", daily_median).filter(
            F.col("rows") > factor * F.col("usual")
        )
    )
    # Gaps and islands: minute index minus row number is constant within a run of consecutive minutes.
    numbered = with_cumulative_aggregates(
        spike_minutes, [], ["minute"], day, sums={"place": F.lit(1)}
    )
    return (
        numbered.groupBy((F.col("minute") - F.col("place")).alias("run"))
        .agg(
            F.timestamp_seconds(F.min("minute") * MINUTE_SECS).alias("rush_start"),
            F.timestamp_seconds((F.max("minute") + 1) * MINUTE_SECS).alias("rush_end"),
            F.sum("rows").alias("row_count"),
            F.max("peak").alias("peak_per_second"),
        )
        .drop("run")
    )


def find_duplicate_bet_alert_changes(bets: DataFrame) -> DataFrame:
    """Find player windows whose alert outcome changes when bets are deduplicated."""
    alert_outcomes = (
        drop_nulls(bets, "event_time")
        .groupBy(*BET_FIELDS)
        .agg(F.count("*").alias("copies"))
        .groupBy(
            "player_id", period_start("event_time", WINDOW_SECS).alias("window_start")
        )
        .agg(
            would_alert(F.col("copies")).alias("as_delivered"),
            would_alert().alias("without_repeats"),
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
        )
    )
    effect = F.when(F.col("as_delivered"), "spurious").otherwise("missed")
    return alert_outcomes.filter(
        F.col("as_delivered") != F.col("without_repeats")
    ).select(
        "player_id",
        "window_start",
        effect.alias("effect"),
        "row_count",
        "repeated_rows",
    )
