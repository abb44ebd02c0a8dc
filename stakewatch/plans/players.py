"""Player-level risk signals and activity summaries."""

from pyspark.sql import DataFrame, SparkSession

from stakewatch.operators import chance, players
from stakewatch.operators.detector import DETECTOR_INPUT_COLUMNS
from stakewatch.sources.folders import create_workspace
from stakewatch.sources.stored import read_current
from stakewatch.sources.tables import read_table
from stakewatch.streaming import activity, replay


def country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a player's consecutive bets from different countries within a minute, regardless of window boundaries."""
    return players.country_hops(read_table(spark, data_dir, "bets"))


def trailing_hour_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's win-to-bet ratio over the trailing hour, which is less noisy than a single window."""
    return players.trailing_hour_ratio(read_table(spark, data_dir, "bets"))


def stake_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bets that exceed ten times the mean stake of the player's previous twenty bets."""
    return players.stake_spikes(read_table(spark, data_dir, "bets"))


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of five or more consecutive winning bets."""
    return players.win_streaks(read_table(spark, data_dir, "bets"))


def improbable_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each player wins more often than expected by chance, flagging at a 1% false discovery rate."""
    return chance.flag_improbable_winners(read_table(spark, data_dir, "bets"))


def machine_paced_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who bet at nearly constant intervals, a sign of automated play."""
    return players.find_machine_paced_players(read_table(spark, data_dir, "bets"))


def blocked_account_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bets placed while the account was suspended, self-excluded or closed."""
    return players.find_blocked_account_bets(
        read_table(spark, data_dir, "bets"),
        read_table(spark, data_dir, "player_accounts"),
    )


def unregistered_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who bet real money without an account or before it was opened."""
    accounts = read_table(spark, data_dir, "player_accounts")
    return players.find_unregistered_play(read_table(spark, data_dir, "bets"), accounts)


def player_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's activity, amounts and countries as context for an investigation."""
    return players.summarize_players(read_table(spark, data_dir, "bets"))


def top_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by net winnings for each day."""
    return players.top_winners(read_table(spark, data_dir, "bets"))


def stream_player_sessions(
    spark: SparkSession, data_dir: str, slice_secs: int = replay.SLICE_SECS
) -> DataFrame:
    """Emit player sessions as they close, flagging those whose measured duration exceeds five hours."""
    bets, archive_replay = replay.replay_archive_in_time_order(
        spark, data_dir, slice_secs, DETECTOR_INPUT_COLUMNS
    )
    return replay.replay_to_table(activity.player_sessions(bets), archive_replay)


def approx_heavy_players(
    spark: SparkSession, data_dir: str, slice_secs: int = replay.SLICE_SECS
) -> DataFrame:
    """Find heavy hitters (accounts with at least 1% of a day's bets) without keeping a counter per player."""
    bets, archive_replay = replay.replay_archive_in_time_order(
        spark, data_dir, slice_secs, ["event_time", "player_id"]
    )
    work_dir = create_workspace(spark, "heavy-players")
    replay.run_replays(
        activity.heavy_players_job(bets, f"{work_dir}/days", f"{work_dir}/checkpoint"),
        archive_replay,
    )
    return activity.heavy_player_list(
        read_current(
            spark, f"{work_dir}/days", activity.daily_heavy_players(bets).schema
        )
    )
