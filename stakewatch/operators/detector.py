"""Suspicious-activity detector: windowed per-player metrics and the alert rules evaluated on them.

Every function supports batch input and, given a watermark on ``event_time``, streaming input. Rows with a
null event time are ignored, duplicates are counted, and bets with a null player are grouped as one player.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakewatch.functions.clock import event_window, flatten_window
from stakewatch.functions.money import EUR_ONLY, CurrencyConversion, exceeds, ratio

# How long, in event time, the streaming detector waits for late bets.
DETECTOR_WATERMARK_DELAY_SECS = 5

DETECTOR_INPUT_COLUMNS = [
    "event_time",
    "player_id",
    "bet",
    "country",
    "win",
    "online_time_secs",
    "currency_code",
]
COUNTRY_COUNT_COLUMN = "bets_made_from_countries_count"
METRIC_COLUMNS = [
    COUNTRY_COUNT_COLUMN,
    "win",
    "bet",
    "online_time_secs",
    "win_bet_ratio",
]


@dataclass(frozen=True)
class Rule:
    """A threshold rule that matches when the metric named by ``figure`` is strictly greater than ``limit``."""

    name: str
    label: str
    figure: str
    limit: float

    @property
    def flag(self) -> str:
        """Name of the boolean column that indicates whether the rule matched."""
        return f"{self.name}_rule"

    def is_met(self, value: Column | None = None) -> Column:
        """Evaluate the rule on its metric column, or on ``value`` if given. Nulls never match."""
        return exceeds(F.col(self.figure) if value is None else value, self.limit)


# Default rules. Downstream alert consumers match on these exact labels, including the leading space.
RATIO_RULE = Rule("ratio", " win_bet_ratio", "win_bet_ratio", 0.1)
COUNTRY_RULE = Rule("country", "bet_multiple_countries", COUNTRY_COUNT_COLUMN, 1)
ONLINE_RULE = Rule("online", "online_5h", "online_time_secs", 18_000)
RULES = (RATIO_RULE, COUNTRY_RULE, ONLINE_RULE)
RULE_FLAGS = [rule.flag for rule in RULES]


class CountryCountMethod(Enum):
    """How distinct countries are counted."""

    EXACT = "exact"
    # HyperLogLog++ at 5% error, in fixed memory per group.
    ESTIMATED = "estimated"
    # Caps the count at 2 by comparing 64-bit hashes. This is sufficient for the default rule and
    # avoids a shuffle.
    UP_TO_TWO = "up_to_two"


def count_countries(
    country: Column, method: CountryCountMethod, streaming: bool = False
) -> Column:
    """Return an aggregate expression that counts the distinct non-null values of ``country``."""
    if method is CountryCountMethod.ESTIMATED:
        return F.approx_count_distinct(country)
    if method is CountryCountMethod.UP_TO_TWO:
        country_hash = F.when(country.isNotNull(), F.xxhash64(country))
        return F.coalesce(
            (F.min(country_hash) < F.max(country_hash)).cast("long") + 1, F.lit(0)
        )
    # Streaming does not support count_distinct. The set only holds one player's countries in one window.
    return (
        F.size(F.collect_set(country)).cast("long")
        if streaming
        else F.count_distinct(country)
    )


def window_metric_aggregates(
    conversion: CurrencyConversion = EUR_ONLY,
    countries: CountryCountMethod = CountryCountMethod.EXACT,
    *,
    streaming: bool = False,
    weight: Column | None = None,
) -> dict[str, Column]:
    """Return the aggregate expression for each metric. Rows count ``weight`` times; null-weight rows are excluded.

    Unless ``conversion.keep_usd`` is set, only EUR wins are counted, while stakes in all currencies are
    summed without conversion.
    """

    def apply_weight(value: Column) -> Column:
        return value if weight is None else value * weight

    country = (
        F.col("country")
        if weight is None
        else F.when(weight.isNotNull(), F.col("country"))
    )
    total_win = F.sum(apply_weight(conversion.dollars("win")))
    total_bet = F.sum(
        apply_weight(conversion.dollars("bet") if conversion.keep_usd else F.col("bet"))
    )
    return {
        COUNTRY_COUNT_COLUMN: count_countries(country, countries, streaming),
        "win": total_win,
        "bet": total_bet,
        "online_time_secs": F.sum(apply_weight(F.col("online_time_secs"))),
        "win_bet_ratio": ratio(total_win, total_bet),
    }


def aggregate_player_windows(
    bets: DataFrame,
    *extra_aggs: Column,
    conversion: CurrencyConversion = EUR_ONLY,
    countries: CountryCountMethod = CountryCountMethod.EXACT,
    window: Column | None = None,
) -> DataFrame:
    """Compute the metrics, ``row_count`` and any ``extra_aggs`` per ``player_id`` and ``window``."""
    metrics = window_metric_aggregates(
        conversion, countries, streaming=bets.isStreaming
    )
    return bets.groupBy("player_id", event_window() if window is None else window).agg(
        *[metric.alias(name) for name, metric in metrics.items()],
        F.count("*").alias("row_count"),
        *extra_aggs,
    )


def matches_any_rule(rules: Sequence[Rule] = RULES) -> Column:
    """Return a predicate that is true when a player window matches any rule."""
    return reduce(or_, [rule.is_met() for rule in rules])


def would_alert(weight: Column | None = None) -> Column:
    """Return an aggregate expression for whether a window's bets, weighted by ``weight``, match any default rule."""
    metrics = window_metric_aggregates(
        countries=CountryCountMethod.UP_TO_TWO, weight=weight
    )
    return reduce(or_, [rule.is_met(metrics[rule.figure]) for rule in RULES])


def with_rule_flags(windows: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add one boolean column per rule."""
    return windows.withColumns({rule.flag: rule.is_met() for rule in rules})


def with_reasons(windows: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each window's metrics, with the labels of its matching rules as ``reasons``."""
    reasons = F.array_compact(
        F.array(*[F.when(rule.is_met(), rule.label) for rule in rules])
    )
    return windows.select(
        "player_id", "window", *METRIC_COLUMNS, reasons.alias("reasons")
    )


def alerts_with_reasons(windows: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows of ``with_reasons`` that match at least one rule."""
    return with_reasons(windows.filter(matches_any_rule(rules)), rules)


def any_rule_flag_set(rules: Sequence[Rule] = RULES) -> Column:
    """Return a predicate that is true when any of a row's rule flag columns is set."""
    return reduce(or_, [F.col(rule.flag) for rule in rules])


def evaluate_player_windows(
    bets: DataFrame, *extra_aggs: Column, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return ``player_id``, ``window_start``, ``row_count``, ``extra_aggs`` and rule flags for every player window."""
    needs_exact_count = any(
        rule.figure == COUNTRY_COUNT_COLUMN and rule.limit >= 2 for rule in rules
    )
    windows = aggregate_player_windows(
        bets,
        *extra_aggs,
        countries=(
            CountryCountMethod.EXACT
            if needs_exact_count
            else CountryCountMethod.UP_TO_TWO
        ),
    )
    return flatten_window(with_rule_flags(windows, rules)).drop(
        "window_end", *METRIC_COLUMNS
    )


def get_flagged_windows(
    bets: DataFrame, *extra_aggs: Column, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the rows of ``evaluate_player_windows`` that match at least one rule."""
    return evaluate_player_windows(bets, *extra_aggs, rules=rules).filter(
        any_rule_flag_set(rules)
    )
