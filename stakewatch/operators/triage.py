"""Alert triage for analysts: alert counts, cases, evidence, account enrichment and review samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakewatch.functions.clock import WINDOW_SECS, period_start, utc_hour
from stakewatch.operators.detector import (
    RULE_FLAGS,
    RULES,
    any_rule_flag_set,
    get_flagged_windows,
    evaluate_player_windows,
)
from stakewatch.operators.ordered import sessions
from stakewatch.operators.players import with_account_state
from stakewatch.operators.relational import drop_nulls, join_totals
from stakewatch.schemas import BET_FIELDS
from stakewatch.sources.folders import materialize

_ALERT_KEY = ["player_id", "window_start"]


def _with_window_start(bets: DataFrame) -> DataFrame:
    return drop_nulls(bets, "event_time").withColumn(
        "window_start", period_start("event_time", WINDOW_SECS)
    )


def alert_count_increments() -> dict[str, Column]:
    """Return the per-alert increments for ``alert_count`` and each rule's count."""
    rule_increments = {
        f"{rule.name}_alerts": F.col(rule.flag).cast("long") for rule in RULES
    }
    return {"alert_count": F.lit(1), **rule_increments}


def count_alerts_by_reason(bets: DataFrame) -> DataFrame:
    """Count alerts and flagged players per hour and rule combination, with the share of the hour's player windows."""
    counts = (
        evaluate_player_windows(bets)
        .groupBy(utc_hour("window_start").alias("hour_start"), *RULE_FLAGS)
        .agg(
            F.count("*").alias("alert_count"),
            F.count_distinct(F.when(any_rule_flag_set(), F.col("player_id"))).alias(
                "player_count"
            ),
        )
    )
    total_windows = F.sum("alert_count").over(Window.partitionBy("hour_start"))
    return counts.withColumn(
        "window_share", F.col("alert_count") / total_windows
    ).filter(any_rule_flag_set())


def sessionize_alerts(alerts: DataFrame, gap_secs: int = 60) -> DataFrame:
    """Group a player's flagged windows that start at most ``gap_secs`` apart into one case."""
    sum_columns = {**alert_count_increments(), "row_count": F.col("row_count")}
    return sessions(
        alerts, "player_id", "window_start", gap_secs=gap_secs, sums=sum_columns
    ).select(
        "player_id",
        F.col("first_time").alias("episode_start"),
        F.timestamp_seconds(F.unix_seconds("last_time") + WINDOW_SECS).alias(
            "episode_end"
        ),
        *sum_columns,
    )


def get_alert_evidence(bets: DataFrame) -> DataFrame:
    """Return every bet in a flagged player window, unchanged, with the alert's rule flags and row count."""
    alerts = get_flagged_windows(bets).withColumnRenamed("row_count", "alert_rows")
    windowed_bets = _with_window_start(bets.select(*BET_FIELDS, "file_id"))
    return join_totals(windowed_bets, alerts, _ALERT_KEY, "alert_rows").select(
        *windowed_bets.columns, *RULE_FLAGS, "alert_rows"
    )


def enrich_alerts_with_account(bets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enrich alerts with the account state as of window start and the count of bets from outside the home country."""
    bets = drop_nulls(bets, "player_id")
    alerts = materialize(
        get_flagged_windows(bets, F.count("country").alias("located_rows"))
    )
    enriched_alerts = with_account_state(alerts, accounts, "window_start")
    # Pre-aggregate by country so the join is one-to-one regardless of the number of bets in a window.
    country_counts = (
        _with_window_start(drop_nulls(bets, "country"))
        .groupBy(*_ALERT_KEY, F.col("country").alias("home_country"))
        .agg(F.count("*").alias("home_rows"))
    )
    foreign_rows = F.col("located_rows") - F.coalesce("home_rows", F.lit(0))
    return enriched_alerts.join(
        country_counts, [*_ALERT_KEY, "home_country"], "left"
    ).select(
        *_ALERT_KEY,
        *RULE_FLAGS,
        "change_id",
        "home_country",
        "status",
        F.when(F.col("home_country").isNotNull(), foreign_rows).alias("foreign_rows"),
    )


def sample_alerts_for_review(alerts: DataFrame, per_stratum: int = 50) -> DataFrame:
    """Draw a deterministic sample of alerts, stratified by rule combination and weighted to represent all alerts.

    ``ticket`` is a hash of the alert key, and the lowest hashes in each stratum are selected. Spark applies
    the rank limit within each task before the shuffle, so large strata do not cause skew.
    """
    alert_keys = materialize(alerts.select(*_ALERT_KEY, *RULE_FLAGS))
    stratum_sizes = alert_keys.groupBy(*RULE_FLAGS).agg(
        F.count("*").alias("stratum_size")
    )
    key_hash = F.sha2(
        F.concat_ws("|", "player_id", F.unix_seconds("window_start").cast("string")),
        256,
    )
    sampled = (
        alert_keys.withColumn("ticket", key_hash)
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(*RULE_FLAGS).orderBy("ticket")),
        )
        .filter(F.col("_place") <= per_stratum)
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return sampled.join(stratum_sizes, RULE_FLAGS).select(
        *_ALERT_KEY, *RULE_FLAGS, "ticket", "stratum_size", weight.alias("weight")
    )
