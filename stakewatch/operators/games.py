"""Per-game analytics in USD: profit, exposure, payout ratios and catalogue stake limits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakewatch.functions.clock import (
    HOUR_SECS,
    WINDOW_SECS,
    period_index,
    period_start,
    utc_day,
    utc_hour,
)
from stakewatch.functions.money import (
    DEMO_SUFFIX,
    exceeds,
    convert_to_usd,
    is_demo,
    money_totals,
    profit,
    round_money,
    filter_settled_bets,
)
from stakewatch.operators.relational import (
    broadcast_if_small,
    drop_nulls,
    get_latest_records,
)

ROLLUP_GRAINS = {
    "day_game_country": ("bet_day", "game_name", "country"),
    "day_game": ("bet_day", "game_name"),
    "day": ("bet_day",),
    "game": ("game_name",),
    "country": ("country",),
    "all": (),
}


def convert_at_historical_rates(bets: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert amounts to USD and add ``divisor``, the currency's latest positive rate as of the bet.

    USD uses a divisor of 1. Each rate is exploded to one row per day of validity, so the range join
    compares a bet with that day's few rates rather than with its currency's whole history.
    """
    valid_rates = get_latest_records(
        rates.filter(F.col("divisor") > 0), ["currency_code", "valid_from"], ["rate_id"]
    )
    last_day = F.lit(valid_rates.agg(F.max(utc_day("valid_from"))).first()[0]).cast(
        "date"
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("currency_code").orderBy("valid_from")
    )
    valid_days = F.sequence(
        utc_day("valid_from"), F.coalesce(utc_day("valid_to"), last_day)
    )
    daily_rates = (
        valid_rates.withColumn("valid_to", valid_to)
        .withColumn("rate_day", F.explode(valid_days))
        .withColumnRenamed("currency_code", "rate_currency")
    )
    event_time = F.col("event_time")
    join_condition = [
        F.col("currency_code") == F.col("rate_currency"),
        F.least(utc_day(event_time), last_day) == F.col("rate_day"),
        event_time >= F.col("valid_from"),
        F.col("valid_to").isNull() | (event_time < F.col("valid_to")),
    ]
    divisor = F.when(F.col("currency_code") == "USD", 1.0).otherwise(F.col("divisor"))
    return (
        bets.join(broadcast_if_small(daily_rates), join_condition, "left")
        .select(*bets.columns, divisor.alias("divisor"))
        .withColumns(
            {amount: F.col(amount) / F.col("divisor") for amount in ("bet", "win")}
        )
    )


def build_daily_report_at_historical_rates(
    bets: DataFrame, rates: DataFrame
) -> DataFrame:
    """Aggregate amounts per game and day at historical rates, and count the bets with no matching rate."""
    return (
        convert_at_historical_rates(drop_nulls(bets, "event_time"), rates)
        .groupBy("game_name", utc_day("event_time").alias("bet_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("divisor")).alias("unconverted_rows"),
            *money_totals(),
        )
    )


def profit_rollup(bets: DataFrame) -> DataFrame:
    """Compute bet counts, exact distinct player counts and totals at every grain in ``ROLLUP_GRAINS``.

    Bets are pre-aggregated per player at the finest grain, so the grouping sets expand far fewer rows.
    """
    dimensions = ROLLUP_GRAINS["day_game_country"]
    player_totals = (
        convert_to_usd(drop_nulls(bets, "event_time"))
        .withColumn("bet_day", utc_day("event_time"))
        .groupBy(*dimensions, "player_id")
        .agg(F.count("*").alias("row_count"), *money_totals())
    )

    def grouping_id(group_cols: tuple[str, ...]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in group_cols
        )

    grain_names = F.create_map(
        *[
            F.lit(value)
            for grain, group_cols in ROLLUP_GRAINS.items()
            for value in (grouping_id(group_cols), grain)
        ]
    )
    rollup = player_totals.groupingSets(
        [list(group_cols) for group_cols in ROLLUP_GRAINS.values()], *dimensions
    ).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("row_count").alias("row_count"),
        F.count_distinct("player_id").alias("player_count"),
        *[F.sum(name).alias(name) for name in ("total_bet", "total_win", "profit")],
    )
    return rollup.select(grain_names[F.col("level")].alias("grain"), "*").drop("level")


def running_profit(bets: DataFrame) -> DataFrame:
    """Compute cumulative player profit and its running maximum per game and day.

    Bets are pre-aggregated into time windows, so each game and day partition has at most 17,280 rows.
    """
    window_profits = (
        drop_nulls(convert_to_usd(bets), "event_time", "bet", "win")
        .groupBy(
            "game_name", period_start("event_time", WINDOW_SECS).alias("window_start")
        )
        .agg(profit().alias("profit"))
    )
    cumulative_window = (
        Window.partitionBy("game_name", "bet_day")
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        window_profits.withColumn("bet_day", utc_day("window_start"))
        .withColumn("running_profit", F.sum("profit").over(cumulative_window))
        .withColumn("peak_profit", F.max("running_profit").over(cumulative_window))
        .drop("bet_day")
    )


def score_payout_anomalies(
    bets: DataFrame,
    *,
    min_rows: int = 10,
    lookback_hours: int = 72,
    min_hours: int = 5,
    z_threshold: float = 3.0
) -> DataFrame:
    """Z-score each game's hourly payout against a rolling baseline, skipping hours under ``min_rows`` bets."""
    hourly_payouts = (
        filter_settled_bets(convert_to_usd(drop_nulls(bets, "event_time", "game_name")))
        .groupBy("game_name", utc_hour("event_time").alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            (F.sum("win") / F.sum("bet")).alias("payout"),
        )
        .filter(F.col("row_count") >= min_rows)
    )
    hour_index = period_index("hour_start", HOUR_SECS)
    baseline_window = (
        Window.partitionBy("game_name")
        .orderBy(hour_index)
        .rangeBetween(-lookback_hours, -1)
    )
    stddev = F.col("_spread")
    has_baseline = (F.col("baseline_hours") >= min_hours) & (stddev > 1e-9)
    return (
        hourly_payouts.withColumns(
            {
                "baseline_hours": F.count("*").over(baseline_window),
                "baseline_mean": F.avg("payout").over(baseline_window),
                "_spread": F.stddev_samp("payout").over(baseline_window),
            }
        )
        .withColumn(
            "z_score",
            F.when(has_baseline, (F.col("payout") - F.col("baseline_mean")) / stddev),
        )
        .withColumn(
            "anomalous", F.coalesce(F.col("z_score") > z_threshold, F.lit(False))
        )
        .drop("_spread")
    )


def check_return_to_player(
    bets: DataFrame, games: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compare each game's real-money return to player (RTP) with its target; flag unlisted and unplayed games."""
    game_totals = (
        filter_settled_bets(convert_to_usd(drop_nulls(bets, "game_name")))
        .filter(~is_demo())
        .groupBy("game_name")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("bet").alias("total_bet"),
            F.sum("win").alias("total_win"),
        )
    )
    observed_rtp = F.col("total_win") / F.col("total_bet")
    deviation = observed_rtp - F.col("target_return")
    status = (
        F.when(F.isnull("listed"), "unlisted")
        .when(F.isnull("row_count"), "unplayed")
        .when(F.isnull("target_return"), "no_target")
        .when(exceeds(deviation, tolerance), "high")
        .when(exceeds(-deviation, tolerance), "low")
        .otherwise("ok")
    )
    return game_totals.join(
        games.withColumn("listed", F.lit(True)), "game_name", "full"
    ).select(
        "game_name",
        "family",
        "target_return",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        "total_bet",
        "total_win",
        observed_rtp.alias("observed_return"),
        status.alias("status"),
    )


def find_game_name_variants(bets: DataFrame, games: DataFrame) -> DataFrame:
    """Find game names that differ from a catalogue game or its demo only in case, padding or Unicode form.

    The report groups each variant separately, which understates the game's totals.
    """

    def normalize_name(col_name: str) -> Column:
        return F.collate(F.trim(col_name), "UNICODE_CI").alias("loose_name")

    canonical_names = games.select(
        F.explode(
            F.array("game_name", F.concat("game_name", F.lit(DEMO_SUFFIX)))
        ).alias("proper_name")
    )
    game_totals = (
        convert_to_usd(drop_nulls(bets, "game_name"))
        .groupBy("game_name")
        .agg(F.count("*").alias("row_count"), F.sum("bet").alias("total_bet"))
    )
    unmatched = game_totals.join(
        canonical_names, F.col("game_name") == F.col("proper_name"), "left_anti"
    )
    name_lookup = canonical_names.groupBy(normalize_name("proper_name")).agg(
        F.min("proper_name").alias("proper_name")
    )
    variants = unmatched.select("*", normalize_name("game_name")).join(
        name_lookup, "loose_name"
    )
    return variants.select("game_name", "proper_name", "row_count", "total_bet")


def find_stake_limit_breaches(bets: DataFrame, games: DataFrame) -> DataFrame:
    """Find positive stakes outside their game's limits. Stateless, so ``bets`` may be a streaming DataFrame."""
    limits = broadcast_if_small(games.select("game_name", "min_stake", "max_stake"))
    stake = round_money("bet")
    above_max = stake > F.col("max_stake")
    below_min = stake < F.col("min_stake")
    return (
        convert_to_usd(bets)
        .filter(F.col("bet") > 0)
        .join(limits, "game_name")
        .filter(above_max | below_min)
        .select(
            "file_id",
            "event_id",
            "event_time",
            "player_id",
            "game_name",
            F.col("bet").alias("stake"),
            F.when(above_max, F.col("max_stake"))
            .otherwise(F.col("min_stake"))
            .alias("stake_limit"),
            F.when(above_max, "above_max").otherwise("below_min").alias("breach"),
        )
    )
