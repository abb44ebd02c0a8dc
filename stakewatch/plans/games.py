"""Game analytics plans: profit, exposure, payouts, stake limits and player counts."""

from pyspark.sql import DataFrame, SparkSession

from stakewatch.operators import games, players, sketches
from stakewatch.sources.folders import create_workspace
from stakewatch.sources.stored import replace_table
from stakewatch.sources.tables import read_table
from stakewatch.streaming import replay


def game_report_dated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily amounts per game, using the exchange rate in effect at the time of each bet."""
    rates = read_table(spark, data_dir, "fx_rates")
    return games.build_daily_report_at_historical_rates(
        read_table(spark, data_dir, "bets"), rates
    )


def profit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts and player counts by day, game and country, with subtotals and a grand total."""
    return games.profit_rollup(read_table(spark, data_dir, "bets"))


def running_game_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative player profit and its running peak (the house's exposure) per game and day."""
    return games.running_profit(read_table(spark, data_dir, "bets"))


def game_payout_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a game's payout far exceeds its recent baseline, which may indicate a bug or an exploit."""
    return games.score_payout_anomalies(read_table(spark, data_dir, "bets"))


def game_return_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's observed return to player (RTP) with its target."""
    return games.check_return_to_player(
        read_table(spark, data_dir, "bets"), read_table(spark, data_dir, "games")
    )


def game_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled names of listed games and total the bets that the report groups separately under them."""
    return games.find_game_name_variants(
        read_table(spark, data_dir, "bets"), read_table(spark, data_dir, "games")
    )


def stream_stake_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each incoming bet against its game's stake limits and append breaches immediately."""
    bets, archive_replay = replay.replay_table_in_place(spark, data_dir, "bets")
    return replay.replay_to_table(
        games.find_stake_limit_breaches(bets, read_table(spark, data_dir, "games")),
        archive_replay,
    )


def demo_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per game, the players who start with the demo and convert to real-money play within a week."""
    return players.compute_demo_conversion(read_table(spark, data_dir, "bets"))


def approx_active_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist a player sketch per game and day, then estimate daily and weekly active players from the sketches alone."""
    daily_sketches = sketches.build_daily_player_sketches(
        read_table(spark, data_dir, "bets")
    )
    return sketches.estimate_active_players(
        replace_table(
            daily_sketches,
            output or create_workspace(spark, "player-sketches"),
            "bet_day",
        )
    )


def approx_stake_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of stakes and wins per game."""
    return sketches.estimate_amount_quantiles(read_table(spark, data_dir, "bets"))
