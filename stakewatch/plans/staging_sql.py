"""DuckDB reference queries for the expected output of the staging plans."""

from stakewatch.plans.common_sql import MEASURE_COLUMNS, json_field, parse_json_objects


def _parse_staged_lines(table: str, field_types: dict[str, str]) -> str:
    fields = ", ".join(
        f"{json_field(name, sql_type)} AS {name}"
        for name, sql_type in field_types.items()
    )
    return f"""(
        SELECT {json_field('prev_window.start', 'TIMESTAMP')} AS window_start,
            {json_field('prev_window.end', 'TIMESTAMP')} AS window_end,
            {fields}, {json_field('event_time', 'TIMESTAMP')} AS event_time, file_name, line_no
        FROM {parse_json_objects(table)} WHERE window_start IS NOT NULL AND window_end IS NOT NULL
    )"""


def _latest_per_key(relation: str, key_columns: str) -> str:
    return f"""(
        SELECT * FROM {relation} QUALIFY row_number() OVER (
            PARTITION BY {key_columns} ORDER BY event_time DESC NULLS LAST, file_name DESC, line_no DESC
        ) = 1
    )"""


_MEASURE_SQL_TYPES = {
    name: "BIGINT" if name.endswith("_count") else "DOUBLE"
    for name in MEASURE_COLUMNS.split(", ")
}
_STATS = _parse_staged_lines(
    "game_stat_lines", {"game_name": "VARCHAR", **_MEASURE_SQL_TYPES}
)
_TOTALS = _parse_staged_lines("window_total_lines", {"profit_total": "DOUBLE"})
_LATEST_STATS = _latest_per_key(_STATS, "game_name, window_start, window_end")

STORED_REPORT_JOIN = f"""
SELECT window_start, window_end, game_name, {MEASURE_COLUMNS}, stats.event_time, profit_total
FROM {_STATS} stats JOIN {_TOTALS} totals USING (window_start, window_end)"""

STORED_STATS_UPSERT = f"""
SELECT game_name, window_start, window_end, {MEASURE_COLUMNS}, event_time, file_name FROM {_LATEST_STATS}"""

STORED_REPORT_RECONCILIATION = f"""
WITH summed AS (
    SELECT window_start, window_end, count(*) AS games, sum(profit) AS games_profit FROM {_LATEST_STATS} GROUP BY ALL
)
SELECT window_start, window_end, coalesce(games, 0) AS game_count, games_profit, profit_total,
    CASE
        WHEN games IS NULL THEN 'no_games'
        WHEN line_no IS NULL THEN 'no_total'
        WHEN (games_profit IS NULL) <> (profit_total IS NULL) OR abs(games_profit - profit_total) > 0.005
        THEN 'mismatch'
        ELSE 'ok'
    END AS status
FROM summed FULL JOIN {_latest_per_key(_TOTALS, 'window_start, window_end')} USING (window_start, window_end)"""

STORED_STATS_DAILY_ROLLUP = f"""
SELECT game_name, window_start::DATE AS bet_day, count(*) AS window_count, sum(s.profit) AS profit,
    sum(s.total_bet) / nullif(sum(s.bet_count), 0) AS avg_bet, max(s.max_bet) AS max_bet, min(s.min_bet) AS min_bet,
    coalesce(sum(s.bet_count), 0)::BIGINT AS bet_count, sum(s.total_bet) AS total_bet,
    sum(s.total_win) / nullif(sum(s.win_count), 0) AS avg_win, max(s.max_win) AS max_win, min(s.min_win) AS min_win,
    coalesce(sum(s.win_count), 0)::BIGINT AS win_count, sum(s.total_win) AS total_win
FROM {_LATEST_STATS} s GROUP BY game_name, bet_day"""

STORED_EMISSION_LAG = f"""
WITH lines AS (
    SELECT 'game_stats' AS stage, window_start, window_end, event_time FROM {_STATS}
    UNION ALL
    SELECT 'window_totals', window_start, window_end, event_time FROM {_TOTALS}
),
days AS (
    SELECT stage, window_start::DATE AS bet_day, count(*) AS n,
        list_sort(list(date_diff('second', window_end, event_time))) AS lags
    FROM lines WHERE event_time IS NOT NULL GROUP BY stage, bet_day
)
SELECT stage, bet_day, n AS line_count, lags[1] AS min_lag, lags[(n + 1) // 2] AS median_lag,
    lags[(95 * n + 99) // 100] AS p95_lag, lags[n] AS max_lag,
    len(list_filter(lags, lambda secs: secs > 60)) AS slow_lines
FROM days"""
