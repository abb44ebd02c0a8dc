"""Player behaviour metrics that span more than one five-second window.

Bets with a null event time or player ID are ignored throughout. Amounts are in USD and include USD bets.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stakewatch.functions.clock import (
    DAY_SECS,
    HOUR_SECS,
    WINDOW_SECS,
    period_index,
    period_start,
    seconds_between,
    utc_day,
)
from stakewatch.functions.money import (
    DEMO_SUFFIX,
    exceeds,
    convert_to_usd,
    is_demo,
    money_totals,
    profit,
    ratio,
    round_money,
    filter_settled_bets,
)
from stakewatch.operators.ordered import (
    as_of_join,
    find_close_consecutive_events,
    with_cumulative_aggregates,
    with_rolling_columns,
)
from stakewatch.operators.relational import drop_nulls, skew_safe_join
from stakewatch.schemas import BET_FIELDS
from stakewatch.sources.folders import materialize

BLOCKED_STATUSES = ("suspended", "self_excluded", "closed")

_PLAYER_KEY = ["player_id"]


def filter_attributed_bets(bets: DataFrame) -> DataFrame:
    """Return bets with a non-null ``event_time`` and ``player_id``."""
    return drop_nulls(bets, "event_time", "player_id")


def country_hops(bets: DataFrame, within_secs: int = 60) -> DataFrame:
    """Find bets placed from a different country than the player's previous bet, at most ``within_secs`` later.

    Only two-letter country codes are considered. Case and surrounding spaces are ignored.
    """
    country_code = F.trim("country")
    located_bets = filter_attributed_bets(bets).filter(
        country_code.rlike(r"\A[A-Za-z]{2}\z")
    )
    # Parsing the code as base 36 gives a case-insensitive integer that preserves sort order.
    encoded_country = F.conv(country_code, 36, 10).cast("long")
    transitions = find_close_consecutive_events(
        located_bets,
        "player_id",
        "event_time",
        within_secs,
        tie_break=encoded_country,
        tie_bits=11,
    )
    return transitions.filter(F.col("previous_tie") != F.col("tie")).select(
        "player_id",
        "event_time",
        F.conv("previous_tie", 10, 36).alias("from_country"),
        F.conv("tie", 10, 36).alias("to_country"),
        "gap_secs",
    )


def trailing_hour_ratio(bets: DataFrame) -> DataFrame:
    """Compute trailing one-hour stakes, wins and win/bet ratio for each player window with a settled bet."""
    player_windows = (
        filter_settled_bets(convert_to_usd(filter_attributed_bets(bets)))
        .groupBy(
            "player_id", period_start("event_time", WINDOW_SECS).alias("window_start")
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum("bet").alias("bet"),
            F.sum("win").alias("win"),
        )
    )
    lookback_secs = HOUR_SECS - WINDOW_SECS
    rolling_totals = with_rolling_columns(
        player_windows,
        _PLAYER_KEY,
        F.unix_seconds("window_start"),
        lambda window_spec: {
            f"hour_{name}": F.sum(name).over(
                window_spec.rangeBetween(-lookback_secs, 0)
            )
            for name in ("rows", "bet", "win")
        },
        reach=lookback_secs,
        block_size=DAY_SECS // 2,
    )
    return rolling_totals.drop("rows", "bet", "win").withColumn(
        "hour_ratio", F.col("hour_win") / F.col("hour_bet")
    )


def stake_spikes(bets: DataFrame, factor: float = 10, history: int = 20) -> DataFrame:
    """Find bets above ``factor`` times the mean of the player's previous ``history`` stakes.

    ``bet_no`` is the row number among a player's positive stakes, ordered by time and then by amount.
    """
    if factor < 1:
        raise ValueError("a spike must be above the usual stake")
    stake_counts = (
        convert_to_usd(filter_attributed_bets(bets))
        .filter(F.col("bet") > 0)
        .groupBy("player_id", "event_time", F.col("bet").alias("stake"))
        .agg(F.count("*").alias("copies"))
    )
    copy_count = F.col("copies")
    cumulative_counts = with_cumulative_aggregates(
        stake_counts,
        _PLAYER_KEY,
        ["event_time", "stake"],
        period_index("event_time", WINDOW_SECS),
        sums={"earlier_bets": copy_count},
    )
    # In a run of identical bets, only the first `history` can be spikes and only the last `history` affect later means.
    head_indices = F.sequence(F.lit(1), F.least(copy_count, F.lit(history)))
    tail_indices = F.sequence(
        F.greatest(copy_count - history + 1, F.lit(1)), copy_count
    )
    numbered_bets = cumulative_counts.withColumn(
        "copy", F.explode(F.array_union(head_indices, tail_indices))
    ).select(
        "player_id",
        (F.col("earlier_bets") + F.col("copy")).alias("bet_no"),
        "event_time",
        "stake",
    )

    def build_rolling_mean(window_spec: WindowSpec) -> dict[str, Column]:
        frame = window_spec.rangeBetween(-history, -1)
        return {
            "previous_mean": F.when(
                F.count("*").over(frame) == history, F.avg("stake").over(frame)
            )
        }

    bets_with_mean = with_rolling_columns(
        numbered_bets,
        _PLAYER_KEY,
        F.col("bet_no"),
        build_rolling_mean,
        reach=history,
        block_size=500 * history,
    )
    return bets_with_mean.withColumn(
        "multiple", F.col("stake") / F.col("previous_mean")
    ).filter(exceeds(F.col("multiple"), factor))


def win_streaks(bets: DataFrame, min_length: int = 5) -> DataFrame:
    """Find runs of consecutive bets that won more than their stake. Within a second, losses sort first."""
    is_win = F.col("win") > F.col("bet")
    outcomes_per_second = (
        filter_settled_bets(filter_attributed_bets(bets))
        .select(*BET_FIELDS)
        .distinct()
        .groupBy("player_id", "event_time")
        .agg(F.count_if(is_win).alias("won"), F.count_if(~is_win).alias("lost"))
    )
    cumulative_counts = with_cumulative_aggregates(
        outcomes_per_second,
        _PLAYER_KEY,
        ["event_time"],
        period_index("event_time", DAY_SECS),
        sums={"won_before": F.col("won"), "lost_before": F.col("lost")},
    )
    # Gaps and islands: wins are in the same streak exactly when they share a cumulative loss count.
    cumulative_losses = F.col("lost_before") + F.col("lost")
    return (
        cumulative_counts.filter(F.col("won") > 0)
        .groupBy("player_id", cumulative_losses.alias("losses"))
        .agg(
            F.min(cumulative_losses + F.col("won_before") + 1).alias("first_bet_no"),
            F.sum("won").alias("streak_length"),
            F.min("event_time").alias("streak_start"),
            F.max("event_time").alias("streak_end"),
        )
        .filter(F.col("streak_length") >= min_length)
        .drop("losses")
    )


def betting_pace(bets: DataFrame, break_secs: int = 60) -> DataFrame:
    """Compute each player's most frequent gap between bets and its share, ignoring gaps over ``break_secs``."""
    return (
        find_close_consecutive_events(
            filter_attributed_bets(bets), "player_id", "event_time", break_secs
        )
        .groupBy("player_id", "gap_secs")
        .count()
        .groupBy("player_id")
        .agg(
            F.sum("count").alias("gap_count"),
            F.min_by("gap_secs", F.struct(-F.col("count"), "gap_secs")).alias(
                "usual_gap_secs"
            ),
            F.max("count").alias("usual_gap_count"),
        )
        .withColumn("regularity", F.col("usual_gap_count") / F.col("gap_count"))
    )


def find_machine_paced_players(
    bets: DataFrame, min_gaps: int = 30, min_regularity: float = 0.8
) -> DataFrame:
    """Find players who place most of their bets at a fixed interval."""
    return betting_pace(bets).filter(
        (F.col("gap_count") >= min_gaps) & (F.col("regularity") >= min_regularity)
    )


def with_account_state(df: DataFrame, accounts: DataFrame, time_col: str) -> DataFrame:
    """Add the player's account state as of ``time_col``, or nulls if no account change was in effect."""
    return as_of_join(
        df,
        accounts,
        key="player_id",
        event_time=time_col,
        change_time="changed_at",
        change_order="change_id",
    )


def _aggregate_stakes_per_second(bets: DataFrame) -> DataFrame:
    """Pre-aggregate stakes to one row per player and second, which limits skew in downstream joins."""
    grouped = convert_to_usd(filter_attributed_bets(bets)).groupBy(
        "player_id", "event_time"
    )
    return grouped.agg(F.count("*").alias("rows"), F.sum("bet").alias("bet"))


def _bet_summary_aggregates() -> list[Column]:
    return [
        F.sum("rows").alias("row_count"),
        F.min("event_time").alias("first_bet_time"),
        F.max("event_time").alias("last_bet_time"),
        F.sum("bet").alias("total_bet"),
    ]


def find_blocked_account_bets(bets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarize bets placed while an account was blocked, with one row per blocking account change."""
    is_blocked = F.col("status").isin(*BLOCKED_STATUSES)
    ever_blocked_players = accounts.filter(is_blocked).select("player_id").distinct()
    stakes_per_second = materialize(
        skew_safe_join(
            _aggregate_stakes_per_second(bets),
            ever_blocked_players,
            _PLAYER_KEY,
            "left_semi",
        )
    )
    blocked_stakes = with_account_state(
        stakes_per_second, accounts, "event_time"
    ).filter(is_blocked)
    return blocked_stakes.groupBy("change_id", "player_id", "status").agg(
        *_bet_summary_aggregates()
    )


def find_unregistered_play(bets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarize real-money bets placed without a known open account, per player and ``reason``.

    The reason is ``no_account``, ``before_opening`` (the bet precedes the account's first dated change)
    or ``undated_account`` (the account exists but none of its changes has a timestamp).
    """
    account_openings = accounts.groupBy("player_id").agg(
        F.min("changed_at").alias("opened_at"), F.count("*").alias("changes")
    )
    reason = (
        F.when(F.isnull("changes"), "no_account")
        .when(F.isnull("opened_at"), "undated_account")
        .when(F.col("event_time") < F.col("opened_at"), "before_opening")
    )
    stakes_per_second = skew_safe_join(
        _aggregate_stakes_per_second(bets.filter(~is_demo() & (F.col("bet") > 0))),
        account_openings,
        _PLAYER_KEY,
        "left",
    )
    unregistered_stakes = drop_nulls(
        stakes_per_second.withColumn("reason", reason), "reason"
    )
    return unregistered_stakes.groupBy("player_id", "reason", "opened_at").agg(
        *_bet_summary_aggregates()
    )


def summarize_players(bets: DataFrame) -> DataFrame:
    """Return one row per player with activity metrics, countries and monetary totals.

    Partial aggregates grow with a player's distinct days, countries and games, not with their bet count.
    """
    total_bet = F.col("total_bet")
    return (
        convert_to_usd(filter_attributed_bets(bets))
        .groupBy("player_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("event_time").alias("first_bet_time"),
            F.max("event_time").alias("last_bet_time"),
            F.size(F.collect_set(utc_day("event_time")))
            .cast("long")
            .alias("active_days"),
            F.sort_array(F.collect_set("country")).alias("countries"),
            F.mode("game_name", deterministic=True).alias("favourite_game"),
            F.count_if(is_demo()).alias("demo_rows"),
            *money_totals(),
        )
        .withColumn(
            "win_bet_ratio", F.when(total_bet > 0, ratio(F.col("total_win"), total_bet))
        )
    )


def top_winners(bets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` real-money net winners, with their share of the day's stakes.

    Spark applies the rank limit within each task before shuffling by day.
    """
    player_totals = (
        drop_nulls(convert_to_usd(filter_attributed_bets(bets)), "bet", "win")
        .filter(~is_demo())
        .groupBy(utc_day("event_time").alias("bet_day"), "player_id")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("bet").alias("total_bet"),
            profit().alias("profit"),
        )
    )
    player_totals = materialize(player_totals)
    daily_totals = player_totals.groupBy("bet_day").agg(
        F.sum("total_bet").alias("day_bet")
    )
    rank_window = Window.partitionBy("bet_day").orderBy(F.desc("_profit"), "player_id")
    top_players = (
        player_totals.withColumn("_profit", round_money("profit"))
        .filter(F.col("_profit") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    stake_share = F.when(
        F.col("day_bet") > 0, ratio(F.col("total_bet"), F.col("day_bet"))
    )
    return top_players.join(daily_totals, "bet_day").select(
        "bet_day",
        "place",
        "player_id",
        "row_count",
        "total_bet",
        "profit",
        stake_share.alias("stake_share"),
    )


def compute_demo_conversion(
    bets: DataFrame, within_secs: int = 7 * DAY_SECS
) -> DataFrame:
    """Compute each game's demo-to-real-money conversion rate among players who played the demo first."""
    game_name = F.col("game_name")
    base_game = F.when(
        is_demo(), F.left(game_name, F.length(game_name) - len(DEMO_SUFFIX))
    ).otherwise(game_name)
    first_bet_times = (
        drop_nulls(filter_attributed_bets(bets), "game_name")
        .groupBy(base_game.alias("base_game"), "player_id")
        .agg(
            F.min(F.when(is_demo(), F.col("event_time"))).alias("first_demo"),
            F.min(F.when(~is_demo(), F.col("event_time"))).alias("first_real"),
        )
    )
    wait_secs = seconds_between("first_demo", "first_real")
    secs_to_convert = F.when(wait_secs <= within_secs, wait_secs)
    return (
        drop_nulls(first_bet_times, "first_demo")
        .filter(
            F.col("first_real").isNull() | (F.col("first_real") > F.col("first_demo"))
        )
        .groupBy("base_game")
        .agg(
            F.count("*").alias("starters"),
            F.count(secs_to_convert).alias("converters"),
            (F.count(secs_to_convert) / F.count("*")).alias("conversion_rate"),
            F.avg(secs_to_convert).alias("mean_wait_secs"),
        )
    )
