"""The game report: statistics per game and window, plus the window's total profit across all games.

A game with bets but no convertible amounts still gets a row, with zero counts and null amounts.
Demo games are reported as separate games and duplicate rows are counted, except in ``compute_real_money_stats``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakewatch.functions.clock import (
    WINDOW_SECS,
    event_window,
    flatten_window,
    period_start,
)
from stakewatch.functions.money import (
    EUR_ONLY,
    CurrencyConversion,
    convert_to_usd,
    is_demo,
    money_totals,
    profit,
    round_money,
)
from stakewatch.operators.relational import drop_nulls
from stakewatch.schemas import BET_FIELDS, MEASURE_FIELDS

REPORT_COLUMNS = ["window_start", "window_end", "game_name", *MEASURE_FIELDS]

# Roughly the number of game rows per window, so the replicated totals do not outnumber them.
JOIN_SALT_BUCKETS = 8


def measure_aggregates() -> list[Column]:
    """Return aggregates for USD-converted bets: profit, plus avg, max, min, count and sum of each amount."""
    agg_funcs = {
        "avg_{}": F.avg,
        "max_{}": F.max,
        "min_{}": F.min,
        "{}_count": F.count,
        "total_{}": F.sum,
    }
    return [profit().alias("profit")] + [
        agg_func(amount).alias(template.format(amount))
        for amount in ("bet", "win")
        for template, agg_func in agg_funcs.items()
    ]


def rollup_measure_aggregates() -> list[Column]:
    """Return aggregates that roll up pre-aggregated measures. Averages are recomputed from totals and counts."""
    aggregates = {"profit": F.sum("profit")}
    for amount in ("bet", "win"):
        count = F.sum(f"{amount}_count")
        total = F.sum(f"total_{amount}")
        aggregates |= {
            f"avg_{amount}": F.try_divide(total, count),
            f"max_{amount}": F.max(f"max_{amount}"),
            f"min_{amount}": F.min(f"min_{amount}"),
            f"{amount}_count": F.coalesce(count, F.lit(0)),
            f"total_{amount}": total,
        }
    return [aggregates[name].alias(name) for name in MEASURE_FIELDS]


def game_stats(
    bets: DataFrame,
    conversion: CurrencyConversion = EUR_ONLY,
    window_secs: int = WINDOW_SECS,
) -> DataFrame:
    """Compute profit and the avg, max, min, count and sum of each amount per ``game_name`` and ``window``."""
    return (
        convert_to_usd(bets, conversion)
        .groupBy("game_name", event_window(window_secs))
        .agg(*measure_aggregates())
    )


def window_totals(
    bets: DataFrame,
    *extra_aggs: Column,
    conversion: CurrencyConversion = EUR_ONLY,
    window_secs: int = WINDOW_SECS,
) -> DataFrame:
    """Compute any ``extra_aggs`` and ``profit_total`` across all games for each ``window``."""
    return (
        convert_to_usd(bets, conversion)
        .groupBy(event_window(window_secs))
        .agg(*extra_aggs, profit().alias("profit_total"))
    )


def with_profit_total(stats: DataFrame) -> DataFrame:
    """Add the window's total profit to each game row, summing the per-game rows to avoid rescanning the bets."""
    return stats.withColumn(
        "profit_total", F.sum("profit").over(Window.partitionBy("window_start"))
    )


def build_report_from_stats(stats: DataFrame) -> DataFrame:
    """Build the report from game statistics, which must be complete for each window."""
    return with_profit_total(flatten_window(stats).select(*REPORT_COLUMNS))


def build_game_report(
    bets: DataFrame,
    conversion: CurrencyConversion = EUR_ONLY,
    window_secs: int = WINDOW_SECS,
) -> DataFrame:
    """Build the report from a table of bets in a single scan."""
    return build_report_from_stats(game_stats(bets, conversion, window_secs))


def join_window_totals(
    stats: DataFrame, totals: DataFrame, salt_buckets: int = JOIN_SALT_BUCKETS
) -> DataFrame:
    """Join staged game statistics with the staged totals for the same window.

    ``event_time`` comes from the game statistics row. Supports batch and streaming DataFrames.

    The join is salted: a window's game rows are spread over ``salt_buckets`` keys, and its few total rows are
    replicated to each. The salt hashes a row's values and input partition ID, so duplicate rows are also spread
    out and task retries are deterministic. With one bucket this is a plain join.
    """
    join_keys = ["window_start", "window_end"]
    stats = stats.select(*REPORT_COLUMNS, "event_time")
    totals = totals.select(*join_keys, "profit_total")
    if salt_buckets > 1:
        stats = stats.withColumn(
            "salt",
            F.pmod(F.hash(F.spark_partition_id(), *stats.columns), F.lit(salt_buckets)),
        )
        totals = totals.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
        )
        join_keys.append("salt")
    return stats.join(totals, join_keys).select(
        *REPORT_COLUMNS, "event_time", "profit_total"
    )


def corrections(
    stats: DataFrame,
    late_bets: DataFrame,
    conversion: CurrencyConversion = EUR_ONLY,
    window_secs: int = WINDOW_SECS,
) -> DataFrame:
    """Recompute the report rows of every window affected by ``late_bets`` to include those bets.

    ``stats`` holds one row per game and window as emitted without the late bets, so no other bets are re-read.
    Every game in an affected window is returned because its ``profit_total`` changes. ``is_revised`` marks
    the games that had late bets themselves.
    """
    late_stats = flatten_window(game_stats(late_bets, conversion, window_secs)).select(
        *REPORT_COLUMNS
    )
    emitted_stats = stats.join(late_stats, "window_start", "left_semi").select(
        *REPORT_COLUMNS
    )
    combined_stats = emitted_stats.withColumn("is_revised", F.lit(False)).union(
        late_stats.withColumn("is_revised", F.lit(True))
    )
    grouped = combined_stats.groupBy("window_start", "window_end", "game_name")
    return with_profit_total(
        grouped.agg(
            *rollup_measure_aggregates(), F.max("is_revised").alias("is_revised")
        )
    )


def compute_real_money_stats(bets: DataFrame) -> DataFrame:
    """Compute stakes, wins and profit per window and game, excluding demo games and duplicate bets."""
    real_money_bets = (
        drop_nulls(bets, "event_time")
        .filter(~is_demo(F.lower("game_name")))
        .select(*BET_FIELDS)
        .distinct()
    )
    stats = (
        convert_to_usd(real_money_bets)
        .groupBy(
            period_start("event_time", WINDOW_SECS).alias("window_start"), "game_name"
        )
        .agg(F.count("*").alias("row_count"), *money_totals())
    )
    return with_profit_total(stats)


def rank_top_games(bets: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each window's ``top_n`` games by total stake, with their share of the window's positive stakes."""
    stats = with_profit_total(flatten_window(game_stats(bets)))
    window_spec = Window.partitionBy("window_start")
    rank_window = window_spec.orderBy(F.desc("_stake"), F.asc_nulls_last("game_name"))
    return (
        stats.withColumn("_stake", round_money("total_bet"))
        .filter(F.col("_stake") > 0)
        .select(
            "window_start",
            F.row_number().over(rank_window).alias("place"),
            "game_name",
            "total_bet",
            (F.col("total_bet") / F.sum("total_bet").over(window_spec)).alias(
                "stake_share"
            ),
            "profit",
            "profit_total",
        )
        .filter(F.col("place") <= top_n)
    )
