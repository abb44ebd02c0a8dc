"""Approximate distinct counts and quantiles using fixed-size sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakewatch.functions.clock import WINDOW_SECS, period_start, utc_day
from stakewatch.functions.money import convert_to_usd
from stakewatch.operators.detector import (
    COUNTRY_COUNT_COLUMN,
    COUNTRY_RULE,
    ONLINE_RULE,
    RATIO_RULE,
    aggregate_player_windows,
)
from stakewatch.operators.players import filter_attributed_bets
from stakewatch.operators.relational import drop_nulls

# Each sketch is at most 16 KB. The standard error is 3.1% for 2**10 hashes and 0.8% for 2**14 registers.
_COUNTRY_SKETCH_BITS = 10
_PLAYER_SKETCH_BITS = 14


def _hash_column(name: str) -> Column:
    """Hash non-null values so that empty strings, which sketches ignore, are still counted."""
    return F.when(F.isnotnull(name), F.xxhash64(name))


def estimate_country_counts(bets: DataFrame) -> DataFrame:
    """Estimate the number of distinct countries per player and window.

    A theta sketch retains the smallest hashes, so it is exact at the low cardinalities the rule depends on.
    With HyperLogLog, two countries can collide and be counted as one.
    """
    country_count = F.theta_sketch_estimate(
        F.theta_sketch_agg(_hash_column("country"), _COUNTRY_SKETCH_BITS)
    )
    return (
        drop_nulls(bets, "event_time")
        .groupBy(
            "player_id", period_start("event_time", WINDOW_SECS).alias("window_start")
        )
        .agg(F.count("*").alias("row_count"), country_count.alias(COUNTRY_COUNT_COLUMN))
        .withColumn("multiple_countries", COUNTRY_RULE.is_met())
    )


def build_daily_player_sketches(bets: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of ``players`` per game and day."""
    sketch = F.hll_sketch_agg(_hash_column("player_id"), _PLAYER_SKETCH_BITS)
    return (
        filter_attributed_bets(bets)
        .groupBy("game_name", utc_day("event_time").alias("bet_day"))
        .agg(F.count("*").alias("row_count"), sketch.alias("players"))
    )


def estimate_active_players(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate daily and trailing ``days``-day active players per game from the daily sketches."""
    epoch_day = F.unix_date("bet_day")
    trailing_window = (
        Window.partitionBy("game_name").orderBy(epoch_day).rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "game_name",
        "bet_day",
        "row_count",
        F.hll_sketch_estimate("players").alias("day_players"),
        F.hll_sketch_estimate(F.hll_union_agg("players").over(trailing_window)).alias(
            "week_players"
        ),
    )


def _estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, Column],
    quantiles: Mapping[int, float],
    accuracy: int,
) -> DataFrame:
    """Return ``value_count`` and ``estimate`` per key, ``series`` in ``metrics`` and ``level`` in ``quantiles``.

    Each estimate is an observed value with a rank error of at most ``value_count / accuracy``.
    """
    summaries = [
        F.struct(
            F.lit(name).alias("series"),
            F.count(metric).alias("value_count"),
            F.percentile_approx(metric, list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
        )
        for name, metric in metrics.items()
    ]
    return (
        df.groupBy(*keys)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*keys, F.inline("summaries"))
        .select(
            *keys,
            "series",
            "value_count",
            F.posexplode("estimates").alias("position", "estimate"),
        )
        .select(
            *keys,
            "series",
            F.lit(list(quantiles))[F.col("position")].alias("level"),
            "value_count",
            "estimate",
        )
    )


def estimate_amount_quantiles(
    bets: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of USD stakes and wins per game, with a rank error of at most 0.1%."""
    amounts = {name: F.col(name) for name in ("bet", "win")}
    quantiles = {percentile: percentile / 100 for percentile in percentiles}
    estimates = _estimate_quantiles(
        convert_to_usd(bets), ["game_name"], amounts, quantiles, accuracy=1_000
    )
    return estimates.withColumnsRenamed({"series": "measure", "level": "percentile"})


def estimate_rule_thresholds(
    bets: DataFrame, flagged_per_mille: Sequence[int] = (50, 10, 1)
) -> DataFrame:
    """Estimate the ratio and online-time thresholds that would flag the given shares of player windows."""
    metrics = {
        rule.name: F.col(rule.figure).cast("double")
        for rule in (RATIO_RULE, ONLINE_RULE)
    }
    quantiles = {
        per_mille: (1_000 - per_mille) / 1_000 for per_mille in flagged_per_mille
    }
    estimates = _estimate_quantiles(
        aggregate_player_windows(bets), [], metrics, quantiles, accuracy=20_000
    )
    return estimates.withColumnsRenamed(
        {
            "series": "rule_name",
            "level": "flagged_per_mille",
            "estimate": "suggested_limit",
        }
    )
