"""Next-day forecast of bet counts per game and hour.

The per-game mean for an hour of the day is noisy. The *pooled* estimate, which distributes a game's daily
volume using the hourly profile of all games, has lower variance but ignores game-specific patterns. The
forecast blends the two, with a weight fitted by leave-one-day-out cross-validation. After the first
aggregation, every DataFrame has at most one row per catalogue game and hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakewatch.functions.clock import DAY_SECS, HOUR_SECS, period_index
from stakewatch.operators.relational import broadcast_if_small, drop_nulls
from stakewatch.sources.folders import materialize

_HOURS_PER_DAY = DAY_SECS // HOUR_SECS


def _sum_rows_over(*keys: str) -> Column:
    return F.sum("rows").over(Window.partitionBy(*keys))


def _fit_pooled_weight(history: DataFrame, num_days: int, total_rows: int) -> float:
    """Fit the least-squares weight of the pooled estimate using leave-one-day-out cross-validation."""
    if num_days < 2:
        return 0.5
    baseline = (_sum_rows_over("game_name", "hour") - F.col("rows")) / (num_days - 1)
    game_volume = _sum_rows_over("game_name") - _sum_rows_over("game_name", "day")
    hour_share = (_sum_rows_over("hour") - _sum_rows_over("hour", "day")) / (
        total_rows - _sum_rows_over("day")
    )
    residuals = history.select(
        (F.col("rows") - baseline).alias("miss"),
        (game_volume * hour_share / (num_days - 1) - baseline).alias("shift"),
    )
    pooled_delta = F.col("shift")
    (weight,) = residuals.agg(
        F.try_divide(
            F.sum(F.col("miss") * pooled_delta), F.sum(pooled_delta * pooled_delta)
        )
    ).first()
    return min(1.0, max(0.0, weight or 0.0))


def forecast_last_day(bets: DataFrame, games: DataFrame) -> DataFrame:
    """Forecast the last day with bets from the preceding days, alongside the actual counts and a baseline.

    The baseline is the per-game mean for that hour of the day. Returns no rows if there is no earlier day.
    """
    catalogue = games.select("game_name")
    day = period_index("event_time", DAY_SECS)
    hour = F.pmod(period_index("event_time", HOUR_SECS), _HOURS_PER_DAY)
    hourly_counts = materialize(
        drop_nulls(bets, "event_time")
        .groupBy("game_name", day.alias("day"), hour.alias("hour"))
        .agg(F.count("*").alias("rows"))
        .join(broadcast_if_small(catalogue), "game_name", "left_semi")
    )
    rows_by_day = dict(hourly_counts.groupBy("day").agg(F.sum("rows")).collect())
    *training_days, last_day = sorted(rows_by_day) or [0]
    training_rows = sum(map(rows_by_day.get, training_days))

    def build_hourly_grid(days: list[int]) -> DataFrame:
        grid = catalogue.withColumn("day", F.explode(F.lit(days).cast("array<bigint>")))
        grid = grid.withColumn("hour", F.explode(F.lit(list(range(_HOURS_PER_DAY)))))
        return grid.join(hourly_counts, ["game_name", "day", "hour"], "left").fillna(
            0, "rows"
        )

    history = build_hourly_grid(training_days)
    weight = _fit_pooled_weight(history, len(training_days), training_rows)
    hourly_totals = history.groupBy("game_name", "hour").agg(
        F.sum("rows").alias("rows")
    )
    baseline = F.try_divide(F.col("rows"), F.lit(len(training_days)))
    hour_share = F.try_divide(_sum_rows_over("hour"), F.lit(training_rows))
    pooled = (
        F.try_divide(_sum_rows_over("game_name"), F.lit(len(training_days)))
        * hour_share
    )
    forecasts = hourly_totals.select(
        "game_name",
        "hour",
        baseline.alias("baseline_rows"),
        ((1 - weight) * baseline + weight * pooled).alias("forecast_rows"),
    )
    return forecasts.join(build_hourly_grid([last_day]), ["game_name", "hour"]).select(
        "game_name",
        F.timestamp_seconds(F.col("day") * DAY_SECS + F.col("hour") * HOUR_SECS).alias(
            "hour_start"
        ),
        F.col("rows").alias("actual_rows"),
        "baseline_rows",
        "forecast_rows",
    )
