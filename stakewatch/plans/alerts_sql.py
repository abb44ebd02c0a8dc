"""DuckDB reference queries for the alert plans."""

from stakewatch.plans.common_sql import (
    ACCOUNTS,
    ALERTS,
    ATTRIBUTED_BETS,
    RULE_FLAG_COLUMNS,
    TIMESTAMPED_BETS,
    closed,
    aggregate_player_windows,
)

_ALERT_COUNT_AGGREGATES = """count(*) AS alert_count, count(*) FILTER (ratio_rule) AS ratio_alerts,
    count(*) FILTER (country_rule) AS country_alerts, count(*) FILTER (online_rule) AS online_alerts"""

_EMITTED_ALERTS = f"(SELECT * FROM {ALERTS} WHERE {closed(ATTRIBUTED_BETS, 5)})"

ALERT_REASON_COUNTS = f"""
WITH windows AS (
    SELECT *, date_trunc('hour', window_start) AS hour_start, count(*) OVER (PARTITION BY hour_start) AS hour_windows
    FROM {aggregate_player_windows(TIMESTAMPED_BETS)}
)
SELECT hour_start, {RULE_FLAG_COLUMNS}, count(*) AS alert_count, count(DISTINCT player_id) AS player_count,
    count(*) / any_value(hour_windows) AS window_share
FROM windows WHERE is_alert GROUP BY hour_start, {RULE_FLAG_COLUMNS}"""

ALERT_EPISODES = f"""
WITH marked AS (
    SELECT *, (window_start - lag(window_start) OVER in_order <= INTERVAL 60 SECOND) IS NOT TRUE AS begins
    FROM {ALERTS} WINDOW in_order AS (PARTITION BY player_id ORDER BY window_start)
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY player_id ORDER BY window_start) AS episode FROM marked)
SELECT player_id, min(window_start) AS episode_start, max(window_end) AS episode_end, {_ALERT_COUNT_AGGREGATES},
    sum(row_count)::BIGINT AS row_count
FROM numbered GROUP BY player_id, episode"""

ALERT_EVIDENCE = f"""
SELECT b.* EXCLUDE (arrived_at), {RULE_FLAG_COLUMNS}, row_count AS alert_rows
FROM {TIMESTAMPED_BETS} b JOIN {aggregate_player_windows(TIMESTAMPED_BETS)} a
    ON b.player_id IS NOT DISTINCT FROM a.player_id AND b.window_start = a.window_start
WHERE is_alert"""

ALERTS_WITH_ACCOUNT = f"""
WITH matched AS (
    SELECT a.player_id, window_start, {RULE_FLAG_COLUMNS}, change_id, home_country, status
    FROM {ALERTS} a LEFT JOIN {ACCOUNTS} c ON a.player_id = c.player_id AND changed_at <= window_start
    QUALIFY row_number() OVER (PARTITION BY a.player_id, window_start ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT player_id, window_start, {RULE_FLAG_COLUMNS}, change_id, home_country, status,
    CASE WHEN home_country IS NOT NULL THEN count(*) FILTER (country <> home_country) END AS foreign_rows
FROM matched JOIN {ATTRIBUTED_BETS} USING (player_id, window_start)
GROUP BY player_id, window_start, {RULE_FLAG_COLUMNS}, change_id, home_country, status"""

ALERT_REVIEW_SAMPLE = f"""
SELECT *, stratum_size / least(stratum_size, 50) AS weight
FROM (
    SELECT player_id, window_start, {RULE_FLAG_COLUMNS}, sha256(player_id || '|' || epoch(window_start)::BIGINT) AS ticket,
        count(*) OVER (PARTITION BY {RULE_FLAG_COLUMNS}) AS stratum_size
    FROM {ALERTS}
)
QUALIFY row_number() OVER (PARTITION BY {RULE_FLAG_COLUMNS} ORDER BY ticket) <= 50"""

_COOLDOWN_CTES = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY window_start) AS alert_no FROM {_EMITTED_ALERTS}
),
following AS MATERIALIZED (
    SELECT a.player_id, a.alert_no, b.alert_no AS next_no
    FROM numbered a ASOF JOIN numbered b
        ON a.player_id = b.player_id AND a.window_start + INTERVAL 300 SECOND <= b.window_start
),
sent AS (
    SELECT player_id, alert_no, 0::BIGINT AS held_back FROM numbered WHERE alert_no = 1
    UNION ALL
    SELECT player_id, next_no, next_no - alert_no - 1 FROM sent JOIN following USING (player_id, alert_no)
)"""

STREAM_ALERT_COOLDOWN = f"""{_COOLDOWN_CTES}
SELECT player_id, window_start, {RULE_FLAG_COLUMNS}, held_back FROM sent JOIN numbered USING (player_id, alert_no)"""

RECOVER_WITHHELD_ALERTS = f"""{_COOLDOWN_CTES}
SELECT player_id, min(window_start) + INTERVAL 300 SECOND AS quiet_until, count(*) - 1 AS held_back
FROM numbered JOIN (SELECT player_id, max(alert_no) AS last_sent FROM sent GROUP BY player_id) USING (player_id)
WHERE alert_no >= last_sent GROUP BY player_id HAVING count(*) > 1"""

STREAM_WATCHLIST_UPSERT = f"""
SELECT player_id, {_ALERT_COUNT_AGGREGATES}, min(window_start) AS first_alert, max(window_start) AS last_alert,
    count(DISTINCT window_start::DATE) AS alert_days
FROM {_EMITTED_ALERTS} GROUP BY player_id"""

STREAM_BETS_AFTER_ALERT = f"""
SELECT a.player_id, a.window_start, bets_made_from_countries_count AS country_count,
    file_id, event_id, event_time, game_name, b.bet, b.win, currency_code
FROM {_EMITTED_ALERTS} a JOIN {ATTRIBUTED_BETS} b
    ON a.player_id = b.player_id AND event_time >= window_end AND event_time < window_end + INTERVAL 60 SECOND
WHERE country_rule"""
