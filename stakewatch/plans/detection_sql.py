"""DuckDB reference queries for the detection plans. Emission timestamps are omitted."""

from stakewatch.plans.common_sql import (
    ATTRIBUTED_BETS,
    CLOSED_IN_RUN,
    RULE_FLAG_COLUMNS,
    LABELS,
    LANDED_BETS,
    TIMESTAMPED_BETS,
    closed,
    aggregate_player_windows,
    restart_ctes,
)

_WINDOW_METRIC_COLUMNS = """player_id, window_start, window_end, bets_made_from_countries_count, win, bet, online_time_secs,
    win_bet_ratio"""

_ALERT_COLUMNS = f"""{_WINDOW_METRIC_COLUMNS},
    list_filter([
        CASE WHEN ratio_rule THEN ' win_bet_ratio' END,
        CASE WHEN country_rule THEN 'bet_multiple_countries' END,
        CASE WHEN online_rule THEN 'online_5h' END
    ], lambda label: label IS NOT NULL) AS reasons"""

SUSPICIOUS_ACTIVITY_JOB = f"""
WITH landed AS MATERIALIZED {LANDED_BETS}
SELECT {_ALERT_COLUMNS} FROM {aggregate_player_windows('landed')} WHERE is_alert AND {closed('landed', 5)}"""

SUSPICIOUS_ACTIVITY_RESTART = f"""
WITH {restart_ctes(5)}
SELECT player_id, window_start, row_count, {RULE_FLAG_COLUMNS}, {CLOSED_IN_RUN}
FROM {aggregate_player_windows('kept')} WHERE is_alert AND {closed('landed', 5)}"""

RECOVER_OPEN_WINDOWS = f"""
WITH landed AS MATERIALIZED {LANDED_BETS}
SELECT {_ALERT_COLUMNS} FROM {aggregate_player_windows('landed')} WHERE NOT {closed('landed', 5)}"""

SUSPICIOUS_ACTIVITY_BACKFILL = f"SELECT {_ALERT_COLUMNS} FROM {aggregate_player_windows(TIMESTAMPED_BETS)} WHERE is_alert"

SUSPICIOUS_ACTIVITY_ALL_CURRENCIES = f"SELECT {_ALERT_COLUMNS} FROM {aggregate_player_windows(TIMESTAMPED_BETS, keep_usd=True)} WHERE is_alert"

STREAM_SLIDING_ALERTS = f"""
WITH in_both_windows AS (
    SELECT * FROM {TIMESTAMPED_BETS}
    UNION ALL
    SELECT * REPLACE (window_start - INTERVAL 5 SECOND AS window_start) FROM {TIMESTAMPED_BETS}
)
SELECT {_ALERT_COLUMNS} FROM {aggregate_player_windows('in_both_windows', window_secs=10)} WHERE is_alert AND {closed(TIMESTAMPED_BETS, 5)}"""

PLAYER_WINDOW_TOTALS = f"SELECT {_WINDOW_METRIC_COLUMNS}, row_count FROM {aggregate_player_windows(TIMESTAMPED_BETS)}"

CURRENCY_FIX_ALERT_CHANGES = f"""
SELECT a.player_id, a.window_start, a.win_bet_ratio AS original_ratio, b.win_bet_ratio AS corrected_ratio,
    CASE WHEN b.ratio_rule THEN 'gained' ELSE 'lost' END AS effect
FROM {aggregate_player_windows(TIMESTAMPED_BETS)} a
JOIN {aggregate_player_windows(TIMESTAMPED_BETS, keep_usd=True)} b
    ON a.player_id IS NOT DISTINCT FROM b.player_id AND a.window_start = b.window_start
WHERE a.ratio_rule <> b.ratio_rule"""

ALERT_THRESHOLD_BACKTEST = f"""
WITH windows AS MATERIALIZED {aggregate_player_windows(TIMESTAMPED_BETS)},
settings AS (
    SELECT *, unnest([18000, 36000, 72000]) AS online_limit
    FROM (SELECT *, unnest([1, 2]) AS country_limit FROM (SELECT unnest([0.1, 1, 5, 20]::DOUBLE[]) AS ratio_limit))
)
SELECT ratio_limit, country_limit, online_limit,
    count(window_start) AS alert_count,
    count(DISTINCT player_id) AS player_count,
    count(window_start) / nullif((SELECT count(*) FROM windows), 0) AS alert_share
FROM settings LEFT JOIN windows
    ON round(win_bet_ratio, 9) > ratio_limit
    OR bets_made_from_countries_count > country_limit
    OR online_time_secs > online_limit
GROUP BY ratio_limit, country_limit, online_limit"""

_RULE_SCORE_TEMPLATE = """
SELECT '{name}' AS rule_name,
    count(*) FILTER ({flag} AND label = 'fraud') AS flagged_fraud,
    count(*) FILTER ({flag} AND label = 'clear') AS flagged_clear,
    count(*) FILTER (NOT {flag} AND label = 'fraud') AS unflagged_fraud,
    count(*) FILTER (NOT {flag} AND label = 'clear') AS unflagged_clear,
    flagged_fraud / nullif(flagged_fraud + flagged_clear, 0) AS rule_precision,
    flagged_fraud / nullif(flagged_fraud + unflagged_fraud, 0) AS rule_recall
FROM players"""

ALERT_RULE_PRECISION = f"""
WITH players AS (
    SELECT player_id, label, bool_or(ratio_rule) AS by_ratio, bool_or(country_rule) AS by_country,
        bool_or(online_rule) AS by_online, bool_or(is_alert) AS by_any
    FROM {aggregate_player_windows(ATTRIBUTED_BETS)} JOIN {LABELS} USING (player_id) GROUP BY player_id, label
)""" + " UNION ALL ".join(
    _RULE_SCORE_TEMPLATE.format(name=name, flag=f"by_{name}")
    for name in ("ratio", "country", "online", "any")
)
