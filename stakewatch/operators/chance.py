"""Detect players whose win rate is significantly higher than expected for the games they play."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakewatch.functions.money import filter_settled_bets
from stakewatch.operators.ordered import with_cumulative_aggregates
from stakewatch.operators.relational import drop_nulls, join_totals
from stakewatch.schemas import BET_FIELDS
from stakewatch.sources.folders import briefly_materialized, materialize

# Players are ranked in log-scale blocks, with this many blocks per factor of e in surprisal.
_BLOCKS_PER_FOLD = 1_000


def _chernoff_surprisal(
    bet_count: Column, win_count: Column, expected_wins: Column
) -> Column:
    """Return ``s`` such that ``P(wins >= win_count) <= exp(-s)`` (Chernoff bound), for any mix of win probabilities."""
    loss_term = F.when(
        win_count < bet_count,
        (bet_count - win_count)
        * F.log((bet_count - win_count) / (bet_count - expected_wins)),
    ).otherwise(0.0)
    return F.when(
        win_count > expected_wins,
        win_count * F.log(win_count / expected_wins) + loss_term,
    ).otherwise(0.0)


def compute_win_surprisal(bets: DataFrame) -> DataFrame:
    """Compute ``bet_count``, ``won_bets``, ``expected_wins`` and the surprisal (``surprise``) for each player.

    Expected wins are based on each game's overall win rate. Bets are deduplicated and must have a player, an event
    time, a game, a positive stake and an outcome. A bet is a win if its payout exceeds its stake, so no currency
    conversion is needed.
    """
    valid_bets = (
        drop_nulls(filter_settled_bets(bets), "player_id", "event_time", "game_name")
        .select(*BET_FIELDS)
        .distinct()
    )
    count_aggs = F.count("*").alias("bet_count"), F.count_if(
        F.col("win") > F.col("bet")
    ).alias("won_bets")
    with briefly_materialized(
        valid_bets.groupBy("player_id", "game_name").agg(*count_aggs)
    ) as player_game_counts:
        win_rate = F.sum("won_bets") / F.sum("bet_count")
        game_stats = player_game_counts.groupBy("game_name").agg(
            win_rate.alias("chance"), F.count("*").alias("players")
        )
        player_stats = (
            join_totals(player_game_counts, game_stats, ["game_name"], "players")
            .groupBy("player_id")
            .agg(
                F.sum("bet_count").alias("bet_count"),
                F.sum("won_bets").alias("won_bets"),
                F.sum(F.col("bet_count") * F.col("chance")).alias("expected_wins"),
            )
        )
        surprisal = _chernoff_surprisal(
            F.col("bet_count"), F.col("won_bets"), F.col("expected_wins")
        )
        return materialize(player_stats.withColumn("surprise", surprisal))


def benjamini_hochberg_threshold(scores: DataFrame, fdr: float) -> float | None:
    """Return the p-value threshold for the false discovery rate ``fdr``, or None if no row is significant.

    Applies the Benjamini-Hochberg (1995) procedure with ``exp(-surprise)`` as each row's p-value. Only p-values up to
    ``fdr`` can qualify, and these are ranked in blocks to avoid sorting them all in a single task.
    """
    p_value = F.exp(-F.col("surprise"))
    p_value_counts = (
        scores.filter(p_value <= fdr)
        .groupBy("surprise")
        .count()
        .withColumn("probability", p_value)
    )
    block = F.floor(-F.log("surprise") * _BLOCKS_PER_FOLD)
    ranked = with_cumulative_aggregates(
        p_value_counts, [], ["probability"], block, sums={"ahead": F.col("count")}
    )
    critical_value = fdr * (F.col("ahead") + F.col("count")) / max(scores.count(), 1)
    return (
        ranked.filter(F.col("probability") <= critical_value)
        .agg(F.max(critical_value))
        .first()[0]
    )


def flag_improbable_winners(bets: DataFrame, fdr: float = 0.01) -> DataFrame:
    """Return ``compute_win_surprisal`` with a ``flagged`` column, controlling the false discovery rate at ``fdr``."""
    if not 0 < fdr < 1:
        raise ValueError("rate must be between 0 and 1")
    scores = compute_win_surprisal(bets)
    threshold = benjamini_hochberg_threshold(scores, fdr)
    return scores.withColumn(
        "flagged",
        F.lit(False) if threshold is None else F.exp(-F.col("surprise")) <= threshold,
    )
