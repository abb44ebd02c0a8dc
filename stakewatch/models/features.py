"""Numeric features for players and alerts, derived only from betting activity and never from IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakewatch.functions.money import EUR_AND_USD, is_demo
from stakewatch.operators.collusion import compute_player_degrees, build_mirror_edges
from stakewatch.operators.detector import (
    COUNTRY_COUNT_COLUMN,
    matches_any_rule,
    aggregate_player_windows,
)
from stakewatch.operators.players import betting_pace, country_hops
from stakewatch.operators.relational import drop_nulls

# Additive smoothing: rates shrink towards a prior, as if each player had this many extra typical bets.
_PRIOR_BETS = 10
_TYPICAL_HIT_RATE = 0.2


def signed_log(value: Column) -> Column:
    """Apply a sign-preserving log1p transform for heavy-tailed amounts, mapping null to 0."""
    return F.coalesce(F.signum(value) * F.log1p(F.abs(value)), F.lit(0.0))


def _is_settled() -> Column:
    return (F.col("bet") > 0) & F.col("win").isNotNull()


def _is_hit() -> Column:
    return _is_settled() & (F.col("win") > F.col("bet"))


def build_player_features(
    bets: DataFrame, mirror_edges: DataFrame | None = None
) -> DataFrame:
    """Build one row per ``player_id``, in which every other column is a finite, non-null feature.

    The features cover known fraud patterns: high win rates, erratic stakes, country hopping,
    bot-like timing, very long sessions and mirrored bets. Pass precomputed ``mirror_edges`` from
    ``build_mirror_edges`` to skip mirrored-bet detection, which is the most expensive step.
    """
    bets = drop_nulls(bets, "player_id")
    log_stake = F.when(F.col("bet") > 0, F.log("bet"))
    hit_count = F.count_if(_is_hit())
    settled_count = F.count_if(_is_settled())
    base_features = bets.groupBy("player_id").agg(
        F.count("*").alias("rows"),
        (
            (hit_count + _PRIOR_BETS * _TYPICAL_HIT_RATE)
            / (settled_count + _PRIOR_BETS)
        ).alias("hit_rate"),
        (
            (hit_count - settled_count * _TYPICAL_HIT_RATE) / F.sqrt(settled_count + 1)
        ).alias("excess_hits"),
        F.avg(log_stake).alias("log_stake"),
        F.stddev_pop(log_stake).alias("stake_spread"),
        (F.max(log_stake) - F.avg(log_stake)).alias("stake_peak"),
        F.avg("online_time_secs").alias("mean_online_secs"),
        F.max("online_time_secs").alias("max_online_secs"),
        F.avg(is_demo().cast("int")).alias("demo_share"),
        F.approx_count_distinct("game_name", 0.1).alias("games"),
    )
    hop_counts = country_hops(bets).groupBy("player_id").agg(F.count("*").alias("hops"))
    pace_features = betting_pace(bets).select(
        "player_id",
        (F.col("usual_gap_count") / (F.col("gap_count") + _PRIOR_BETS)).alias(
            "regularity"
        ),
    )
    players = base_features
    for extra_features in (
        hop_counts,
        pace_features,
        compute_player_degrees(
            build_mirror_edges(bets) if mirror_edges is None else mirror_edges
        ),
    ):
        players = players.join(extra_features, "player_id", "left")
    players = players.withColumn(
        "hop_rate", F.col("hops") / (F.col("rows") + _PRIOR_BETS)
    )
    # Round away floating-point noise from summation order so that the same bets produce the same model.
    feature_columns = [name for name in players.columns if name != "player_id"]
    return players.select(
        "player_id",
        *[
            F.round(F.coalesce(F.col(name).cast("double"), F.lit(0.0)), 6).alias(name)
            for name in feature_columns
        ],
    )


def build_alert_features(bets: DataFrame) -> DataFrame:
    """Build one feature row per alert, keyed by ``player_id`` and ``window_start``, from that window's bets only.

    Used both for training on historical alerts and, given a watermark, for scoring streaming alerts.
    """
    windows = aggregate_player_windows(
        bets,
        F.count_if(_is_hit()).alias("hits"),
        F.max("bet").alias("max_bet"),
        F.min("bet").alias("min_bet"),
        F.max("online_time_secs").alias("max_online_secs"),
        F.sum(EUR_AND_USD.dollars("win")).alias("dollar_win"),
        F.count_if(is_demo()).alias("demo_rows"),
    )
    feature_columns = [
        COUNTRY_COUNT_COLUMN,
        "row_count",
        "hits",
        "demo_rows",
        "bet",
        "max_bet",
        "min_bet",
    ]
    feature_columns += [
        "dollar_win",
        "win_bet_ratio",
        "online_time_secs",
        "max_online_secs",
    ]
    return windows.filter(matches_any_rule()).select(
        "player_id",
        F.col("window.start").alias("window_start"),
        *[
            signed_log(F.col(name)).cast("float").alias(name)
            for name in feature_columns
        ],
    )
