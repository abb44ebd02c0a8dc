"""Plans for running the detector in streaming and batch mode, and for tuning its rules."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakewatch.functions.clock import (
    WINDOW_SECS,
    event_window,
    flatten_window,
    utc_day,
)
from stakewatch.functions.money import EUR_AND_USD
from stakewatch.operators import detector, sketches, tuning
from stakewatch.operators.detector import CountryCountMethod
from stakewatch.sources.folders import create_workspace
from stakewatch.sources.json_lines import stream_json
from stakewatch.sources.stored import replace_table
from stakewatch.sources.tables import read_append_table, read_line_table, read_table
from stakewatch.streaming import replay
from stakewatch.streaming.detector import (
    alert_stream,
    detector_job,
    flag_stream,
    with_emission_time,
)
from stakewatch.streaming.recovery import recover_windows
from stakewatch.streaming.sinks import to_table

# Cutoff for the first run of the restart scenarios, compared with the arrival time of the captured lines.
DEFAULT_STOP_TIME = datetime(2025, 3, 15, 18, tzinfo=timezone.utc)


def suspicious_activity_job(
    spark: SparkSession,
    data_dir: str,
    count_method: CountryCountMethod = CountryCountMethod.EXACT,
) -> DataFrame:
    """Replay the landing directory through the streaming detector and return the emitted alerts."""
    landing_replay = replay.replay_lines_in_time_order(
        read_line_table(spark, data_dir, "bet_lines")
    )
    bets = stream_json(spark, landing_replay.source)
    work_dir = create_workspace(spark, "detector")
    replay.run_replays(
        detector_job(bets, work_dir, f"{work_dir}/alerts", countries=count_method),
        landing_replay,
    )
    return read_append_table(
        spark, f"{work_dir}/alerts", with_emission_time(alert_stream(bets)).schema
    )


def suspicious_activity_estimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming detector with sketch-based country counts, so that state per window has a fixed size."""
    return suspicious_activity_job(spark, data_dir, CountryCountMethod.ESTIMATED)


def suspicious_activity_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = DEFAULT_STOP_TIME
) -> DataFrame:
    """Stop the detector mid-stream and resume from its checkpoint to show that no alert is lost or duplicated."""
    work_dir = create_workspace(spark, "detector-restart")
    for run_number, landing_replay in enumerate(
        replay.split_replay_at(read_table(spark, data_dir, "bet_lines"), stop_at),
        start=1,
    ):
        alerts = flag_stream(stream_json(spark, landing_replay.source)).withColumn(
            "closed_in_run", F.lit(run_number)
        )
        replay.run_replays(
            [to_table(alerts, f"{work_dir}/alerts", f"{work_dir}/checkpoint")],
            landing_replay,
        )
    return read_append_table(spark, f"{work_dir}/alerts", alerts.schema)


def recover_open_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the detector to the end of the feed, then recover the windows still open in its saved state."""
    landing_replay = replay.replay_lines_in_time_order(
        read_line_table(spark, data_dir, "bet_lines")
    )
    work_dir = create_workspace(spark, "detector")
    replay.run_replays(
        detector_job(stream_json(spark, landing_replay.source), work_dir),
        landing_replay,
    )
    return recover_windows(spark, work_dir, output or f"{work_dir}/open_windows")


def suspicious_activity_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Rebuild the alerts table from the full archive, including late-arriving bets."""
    alerts = flatten_window(
        detector.alerts_with_reasons(
            detector.aggregate_player_windows(read_table(spark, data_dir, "bets"))
        )
    )
    alerts_by_day = alerts.withColumn("bet_day", utc_day("window_start")).hint(
        "rebalance", "bet_day"
    )
    return replace_table(
        alerts_by_day, output or create_workspace(spark, "alerts"), "bet_day", view
    ).drop("bet_day")


def suspicious_activity_all_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alerts with both bets and wins converted to USD, so that USD players can trigger the ratio rule."""
    windows = detector.aggregate_player_windows(
        read_table(spark, data_dir, "bets"), conversion=EUR_AND_USD
    )
    return flatten_window(detector.alerts_with_reasons(windows))


def stream_sliding_alerts(
    spark: SparkSession, data_dir: str, slice_secs: int = replay.SLICE_SECS
) -> DataFrame:
    """Run the streaming detector on ten-second sliding windows to catch activity that spans a window boundary."""
    bets, archive_replay = replay.replay_archive_in_time_order(
        spark, data_dir, slice_secs, detector.DETECTOR_INPUT_COLUMNS
    )
    alerts = alert_stream(bets, window=event_window(2 * WINDOW_SECS, WINDOW_SECS))
    return replay.replay_to_table(
        alerts,
        archive_replay,
        state_secs=2 * WINDOW_SECS + detector.DETECTOR_WATERMARK_DELAY_SECS,
    )


def player_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detector metrics for every player and window, including unflagged windows."""
    return flatten_window(
        detector.aggregate_player_windows(read_table(spark, data_dir, "bets"))
    )


def approx_player_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct country count per player and window in fixed memory."""
    return sketches.estimate_country_counts(read_table(spark, data_dir, "bets"))


def currency_fix_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio alerts that would be added or removed if USD amounts were included."""
    return tuning.find_conversion_alert_changes(read_table(spark, data_dir, "bets"))


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each of 24 rule threshold combinations would have raised."""
    return tuning.backtest_thresholds(read_table(spark, data_dir, "bets"))


def alert_rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against analyst verdicts."""
    return tuning.rule_precision(
        read_table(spark, data_dir, "bets"),
        read_table(spark, data_dir, "player_reviews"),
    )


def approx_rule_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds at which the ratio and online-time rules would flag 5%, 1% and 0.1% of windows."""
    return sketches.estimate_rule_thresholds(read_table(spark, data_dir, "bets"))
