"""Operators over the report's staging directories, which may hold duplicates from reruns and copied files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakewatch.functions.clock import flatten_window, seconds_between, utc_day
from stakewatch.operators.relational import drop_nulls, get_latest_records
from stakewatch.operators.report import rollup_measure_aggregates
from stakewatch.schemas import STAGED_GAME_STATS_SCHEMA, STAGED_WINDOW_TOTAL_SCHEMA
from stakewatch.sources.json_lines import parse_lines

WINDOW_BOUNDS = ["window_start", "window_end"]
STATS_KEY = ["game_name", *WINDOW_BOUNDS]

# Deduplication keeps the latest event_time per key; file name and line number only break ties.
RECENCY_ORDER = ["event_time", "file_name", "line_no"]


def with_window_bounds(staged: DataFrame) -> DataFrame:
    """Flatten ``prev_window`` and drop rows where either bound is null."""
    return drop_nulls(flatten_window(staged, "prev_window"), *WINDOW_BOUNDS)


def parse_staged_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse staged lines with ``schema`` and return the usable records with ``file_name`` and ``line_no``."""
    return with_window_bounds(parse_lines(lines, schema).drop("line", "status"))


def current_stats(stat_lines: DataFrame) -> DataFrame:
    """Return the latest record for each game and window, without merging fields across records."""
    return get_latest_records(
        parse_staged_lines(stat_lines, STAGED_GAME_STATS_SCHEMA),
        STATS_KEY,
        RECENCY_ORDER,
    )


def reconcile(
    stat_lines: DataFrame, total_lines: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Reconcile game statistics with window totals, flagging windows that are missing a side or differ in profit."""
    game_profits = parse_staged_lines(stat_lines, STAGED_GAME_STATS_SCHEMA).select(
        *STATS_KEY, *RECENCY_ORDER, "profit"
    )
    game_totals = (
        get_latest_records(game_profits, STATS_KEY, RECENCY_ORDER)
        .groupBy(*WINDOW_BOUNDS)
        .agg(F.count("*").alias("game_count"), F.sum("profit").alias("games_profit"))
    )
    staged_totals = get_latest_records(
        parse_staged_lines(total_lines, STAGED_WINDOW_TOTAL_SCHEMA),
        WINDOW_BOUNDS,
        RECENCY_ORDER,
    )
    games_profit = F.col("games_profit")
    profit_total = F.col("profit_total")
    status = (
        F.when(F.isnull("game_count"), "no_games")
        .when(F.isnull("file_name"), "no_total")
        .when(
            (games_profit.isNull() != profit_total.isNull())
            | (F.abs(games_profit - profit_total) > tolerance),
            "mismatch",
        )
        .otherwise("ok")
    )
    return game_totals.join(staged_totals, WINDOW_BOUNDS, "full").select(
        *WINDOW_BOUNDS,
        F.coalesce("game_count", F.lit(0)).alias("game_count"),
        games_profit,
        profit_total,
        status.alias("status")
    )


def compute_daily_rollup(stats: DataFrame) -> DataFrame:
    """Roll up per-window game statistics into the same measures per game and day."""
    return stats.groupBy("game_name", utc_day("window_start").alias("bet_day")).agg(
        F.count("*").alias("window_count"), *rollup_measure_aggregates()
    )


def compute_emission_lag(
    stat_lines: DataFrame, total_lines: DataFrame, slow_secs: int = 60
) -> DataFrame:
    """Compute exact percentiles of the lag in seconds from window end to ``event_time``, per stage and day.

    Percentiles come from a histogram, so each day's task processes one row per distinct lag rather than per line.
    """

    def compute_lags(stage: str, lines: DataFrame) -> DataFrame:
        # Only the window and event_time are needed, and both stages write them with the same schema.
        records = drop_nulls(
            parse_staged_lines(lines, STAGED_WINDOW_TOTAL_SCHEMA), "event_time"
        )
        return records.select(
            F.lit(stage).alias("stage"),
            utc_day("window_start").alias("bet_day"),
            seconds_between("window_end", "event_time").alias("lag"),
        )

    day_window = Window.partitionBy("stage", "bet_day")
    histogram = (
        compute_lags("game_stats", stat_lines)
        .unionByName(compute_lags("window_totals", total_lines))
        .groupBy("stage", "bet_day", "lag")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(day_window.orderBy("lag")),
                "lines": F.sum("count").over(day_window),
            }
        )
    )

    def percentile(percent: int):
        return F.min(
            F.when(F.col("up_to") * 100 >= F.col("lines") * percent, F.col("lag"))
        )

    return histogram.groupBy("stage", "bet_day").agg(
        F.sum("count").alias("line_count"),
        F.min("lag").alias("min_lag"),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
        F.max("lag").alias("max_lag"),
        F.sum(F.when(F.col("lag") > slow_secs, F.col("count")).otherwise(0)).alias(
            "slow_lines"
        ),
    )
