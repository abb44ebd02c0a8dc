"""Detector tuning: evaluate the rules and backtest alternative thresholds and currency conversions."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakewatch.functions.clock import event_window
from stakewatch.functions.money import EUR_AND_USD, EUR_ONLY, exceeds
from stakewatch.operators.detector import (
    RATIO_RULE,
    RULES,
    any_rule_flag_set,
    evaluate_player_windows,
    aggregate_player_windows,
    window_metric_aggregates,
)
from stakewatch.operators.relational import drop_nulls
from stakewatch.operators.verdicts import CLEAR, FRAUD, get_latest_verdicts


def backtest_thresholds(
    bets: DataFrame,
    ratio_limits: Sequence[float] = (0.1, 1.0, 5.0, 20.0),
    country_limits: Sequence[int] = (1, 2),
    online_limits: Sequence[int] = (18_000, 36_000, 72_000),
) -> DataFrame:
    """Count alerts and flagged players for every combination of thresholds.

    Each combination is a column in a single aggregation, so player windows are neither replicated nor rescanned.
    """
    grid = (ratio_limits, country_limits, online_limits)
    combinations = list(product(*grid))

    # A window's level for a rule is the number of that rule's thresholds it exceeds.
    levels = {
        f"{rule.name}_level": sum(
            replace(rule, limit=limit).is_met().cast("int") for limit in limits
        )
        for rule, limits in zip(RULES, grid)
    }

    def count_alerts(combination: tuple) -> Column:
        conditions = [
            F.col(level) > sorted(limits).index(limit)
            for level, limits, limit in zip(levels, grid, combination)
        ]
        return F.count_if(reduce(or_, conditions))

    player_counts = (
        aggregate_player_windows(bets)
        .withColumns(levels)
        .groupBy("player_id")
        .agg(
            F.count("*").alias("windows"),
            F.array(*map(count_alerts, combinations)).alias("alerts"),
        )
    )

    def build_summary(index: int, combination: tuple) -> Column:
        alert_count = F.col("alerts")[index]
        return F.struct(
            *[
                F.lit(limit).alias(f"{rule.name}_limit")
                for rule, limit in zip(RULES, combination)
            ],
            F.coalesce(F.sum(alert_count), F.lit(0)).alias("alert_count"),
            F.count_if((alert_count > 0) & F.isnotnull("player_id")).alias(
                "player_count"
            ),
            F.try_divide(F.sum(alert_count), F.sum("windows")).alias("alert_share"),
        )

    summaries = F.array(
        *[
            build_summary(index, combination)
            for index, combination in enumerate(combinations)
        ]
    )
    return player_counts.agg(summaries.alias("settings")).select(F.inline("settings"))


def rule_precision(bets: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall over the players with a verdict."""
    labelled_players = (
        evaluate_player_windows(drop_nulls(bets, "player_id"))
        .groupBy("player_id")
        .agg(*[F.bool_or(rule.flag).alias(rule.flag) for rule in RULES])
        .join(get_latest_verdicts(reviews), "player_id")
    )
    is_fraud = F.col("label") == FRAUD
    is_clear = F.col("label") == CLEAR

    def build_confusion_matrix(rule_name: str, is_flagged: Column) -> Column:
        return F.struct(
            F.lit(rule_name).alias("rule_name"),
            F.count_if(is_flagged & is_fraud).alias("flagged_fraud"),
            F.count_if(is_flagged & is_clear).alias("flagged_clear"),
            F.count_if(~is_flagged & is_fraud).alias("unflagged_fraud"),
            F.count_if(~is_flagged & is_clear).alias("unflagged_clear"),
        )

    matrices = [
        *[build_confusion_matrix(rule.name, F.col(rule.flag)) for rule in RULES],
        build_confusion_matrix("any", any_rule_flag_set()),
    ]
    true_positives = F.col("flagged_fraud")
    return (
        labelled_players.agg(F.array(*matrices).alias("rules"))
        .select(F.inline("rules"))
        .withColumn(
            "rule_precision",
            F.try_divide(true_positives, true_positives + F.col("flagged_clear")),
        )
        .withColumn(
            "rule_recall",
            F.try_divide(true_positives, true_positives + F.col("unflagged_fraud")),
        )
    )


def find_conversion_alert_changes(bets: DataFrame) -> DataFrame:
    """Find player windows that gain or lose a ratio alert when USD amounts are included."""
    ratios = bets.groupBy("player_id", event_window()).agg(
        window_metric_aggregates(EUR_ONLY)[RATIO_RULE.figure].alias("original_ratio"),
        window_metric_aggregates(EUR_AND_USD)[RATIO_RULE.figure].alias(
            "corrected_ratio"
        ),
    )
    flagged_before, flagged_after = (
        exceeds(F.col(name), RATIO_RULE.limit)
        for name in ("original_ratio", "corrected_ratio")
    )
    return ratios.filter(flagged_before != flagged_after).select(
        "player_id",
        F.col("window.start").alias("window_start"),
        "original_ratio",
        "corrected_ratio",
        F.when(flagged_after, "gained").otherwise("lost").alias("effect"),
    )
