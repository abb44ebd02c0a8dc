"""Alert triage plans that prepare alerts for analyst review."""

from pyspark.sql import DataFrame, SparkSession

from stakewatch.functions.clock import WINDOW_SECS
from stakewatch.operators import triage
from stakewatch.operators.detector import (
    DETECTOR_WATERMARK_DELAY_SECS,
    DETECTOR_INPUT_COLUMNS,
    get_flagged_windows,
)
from stakewatch.operators.players import filter_attributed_bets
from stakewatch.sources.folders import create_workspace
from stakewatch.sources.tables import read_append_table, read_table
from stakewatch.streaming import cooldown, followup, replay
from stakewatch.streaming.detector import flag_stream
from stakewatch.streaming.recovery import recover_suppressed_alerts


def alert_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per hour and rule combination to show which rules drive the review workload."""
    return triage.count_alerts_by_reason(read_table(spark, data_dir, "bets"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's alerts into episodes, using a maximum gap of one minute."""
    return triage.sessionize_alerts(
        get_flagged_windows(filter_attributed_bets(read_table(spark, data_dir, "bets")))
    )


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bets that contributed to each alert."""
    return triage.get_alert_evidence(read_table(spark, data_dir, "bets"))


def alerts_with_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the point-in-time account state and the count of bets from outside the home country."""
    accounts = read_table(spark, data_dir, "player_accounts")
    return triage.enrich_alerts_with_account(
        read_table(spark, data_dir, "bets"), accounts
    )


def alert_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample of up to 50 alerts per rule combination for manual review, with sampling weights."""
    return triage.sample_alerts_for_review(
        get_flagged_windows(filter_attributed_bets(read_table(spark, data_dir, "bets")))
    )


def _run_cooldown_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    slice_secs: int,
    buckets: int | None,
) -> DataFrame:
    bets, archive_replay = replay.replay_archive_in_time_order(
        spark, data_dir, slice_secs, DETECTOR_INPUT_COLUMNS
    )
    alerts = flag_stream(filter_attributed_bets(bets))
    replay.run_replays(
        cooldown.cooldown_job(
            alerts, work_dir, f"{work_dir}/notifications", buckets=buckets
        ),
        archive_replay,
    )
    return read_append_table(
        spark,
        f"{work_dir}/notifications",
        cooldown.apply_cooldown(alerts, buckets=1).schema,
    )


def stream_alert_cooldown(
    spark: SparkSession,
    data_dir: str,
    slice_secs: int = replay.SLICE_SECS,
    buckets: int | None = None,
) -> DataFrame:
    """Emit at most one notification per player every five minutes, with a count of suppressed alerts."""
    return _run_cooldown_stream(
        spark, data_dir, create_workspace(spark, "cooldown"), slice_secs, buckets
    )


def recover_withheld_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slice_secs: int = replay.SLICE_SECS,
) -> DataFrame:
    """Run the cooldown over the full archive, then count suppressed alerts not yet reported in a notification."""
    work_dir = create_workspace(spark, "cooldown")
    _run_cooldown_stream(spark, data_dir, work_dir, slice_secs, None)
    return recover_suppressed_alerts(spark, work_dir, output or f"{work_dir}/withheld")


def stream_watchlist_upsert(
    spark: SparkSession, data_dir: str, slice_secs: int = replay.SLICE_SECS
) -> DataFrame:
    """Upsert streaming alerts into a watchlist with one row per flagged player, and return the final table."""
    bets, archive_replay = replay.replay_archive_in_time_order(
        spark, data_dir, slice_secs, DETECTOR_INPUT_COLUMNS
    )
    alerts = flag_stream(filter_attributed_bets(bets))
    work_dir = create_workspace(spark, "watchlist")
    replay.run_replays(
        followup.watchlist_job(
            alerts, f"{work_dir}/watchlist", f"{work_dir}/checkpoint"
        ),
        archive_replay,
    )
    return followup.read_watchlist(spark, f"{work_dir}/watchlist")


def stream_bets_after_alert(
    spark: SparkSession, data_dir: str, slice_secs: int = replay.SLICE_SECS
) -> DataFrame:
    """Return a player's bets in the minute after a multi-country alert, so that their payouts can be held."""
    bets, archive_replay = replay.replay_archive_in_time_order(
        spark, data_dir, slice_secs
    )
    state_secs = WINDOW_SECS + 2 * followup.HOLD_SECS + DETECTOR_WATERMARK_DELAY_SECS
    return replay.replay_to_table(
        followup.bets_after_alert(bets), archive_replay, state_secs=state_secs
    )
