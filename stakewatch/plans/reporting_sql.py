"""DuckDB reference queries for the expected output of the reporting plans, excluding emission timestamps."""

from stakewatch.plans.common_sql import (
    CLOSED_IN_RUN,
    LANDED_BETS,
    MEASURE_COLUMNS,
    MONEY_AGGREGATES,
    BET_COLUMNS,
    TIMESTAMPED_BETS,
    closed,
    convert_to_usd,
    build_game_report,
    restart_ctes,
)

GAME_REPORT_JOB = f"""
WITH landed AS MATERIALIZED {LANDED_BETS}
SELECT * FROM {build_game_report('landed')} WHERE {closed('landed', 10)}"""

GAME_STATS_TO_JSON = f"SELECT game_name, window_start, window_end, {MEASURE_COLUMNS} FROM ({GAME_REPORT_JOB})"

WINDOW_TOTALS_TO_JSON = f"""
SELECT window_start, window_end, sum(profit) AS profit_total FROM ({GAME_REPORT_JOB}) GROUP BY ALL"""

GAME_REPORT_RESTART = f"""
WITH {restart_ctes(10)}
SELECT window_start, game_name, bet_count, total_bet, profit, profit_total, {CLOSED_IN_RUN}
FROM {build_game_report('kept')} WHERE {closed('landed', 10)}"""

RECOVER_UNFINISHED_REPORT = f"""
WITH {restart_ctes(10)}
SELECT *, NOT {closed('landed', 10)} AS was_open
FROM {build_game_report('kept')} WHERE (window_end <= (SELECT reached FROM first_front)) IS NOT TRUE"""

GAME_REPORT_BACKFILL = f"SELECT * FROM {build_game_report(TIMESTAMPED_BETS)}"

STREAM_REPORT_ALL_CURRENCIES = f"SELECT * FROM {build_game_report(TIMESTAMPED_BETS, keep_usd=True)} WHERE {closed(TIMESTAMPED_BETS, 10)}"

STREAM_LATE_DATA = f"""
WITH delivered AS (
    SELECT *, window_start + INTERVAL 5 SECOND AS window_end,
        max(event_time) OVER (ORDER BY arrived_at::DATE GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM {convert_to_usd(TIMESTAMPED_BETS, keep_usd=False)}
)
SELECT window_start, window_end, count(*) AS row_count, sum(win - bet) AS profit_total
FROM delivered
WHERE (front IS NULL OR window_end > front - INTERVAL 10 SECOND) AND {closed(TIMESTAMPED_BETS, 10)}
GROUP BY window_start, window_end"""

_LANDED_BY_DAY = f"""(
    SELECT *, window_start + INTERVAL 5 SECOND AS window_end,
        max(event_time) OVER (ORDER BY arrived_at::DATE GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM {LANDED_BETS}
)"""

STREAM_DROPPED_BETS = f"""
SELECT stage, {BET_COLUMNS}, window_end, front - to_seconds(wait) AS closed_up_to
FROM (SELECT *, unnest(['detector', 'game_stats']) AS stage, unnest([5, 10]) AS wait FROM {_LANDED_BY_DAY})
WHERE window_end <= closed_up_to"""

LATE_BET_REPORT_CORRECTIONS = f"""
WITH landed AS (
    SELECT * EXCLUDE (window_end), (window_end <= front - INTERVAL 10 SECOND) IS TRUE AS is_late FROM {_LANDED_BY_DAY}
)
SELECT * FROM {build_game_report('landed', extra=', bool_or(is_late) AS is_revised')}
WHERE window_start IN (SELECT window_start FROM landed WHERE is_late)"""

_DELIVERY_AGGREGATES = ", count(DISTINCT arrived_at::DATE) AS deliveries, max(arrived_at::DATE) AS last_delivery"

INCREMENTAL_REPORT_MERGE = f"""
SELECT game_name, window_start, {MEASURE_COLUMNS}, deliveries, last_delivery FROM {build_game_report(TIMESTAMPED_BETS, extra=_DELIVERY_AGGREGATES)}"""

STREAM_LIVE_GAME_TOTALS = f"""
SELECT game_name, date_trunc('hour', event_time) AS hour_start, count(*) AS row_count, sum(bet) AS total_bet,
    sum(win) AS total_win, max(win) AS max_win, sum(win - bet) AS profit, max(event_time) AS last_bet_time
FROM {convert_to_usd(TIMESTAMPED_BETS)} GROUP BY game_name, hour_start"""

REAL_MONEY_REPORT = f"""
WITH real_bets AS (
    SELECT DISTINCT {BET_COLUMNS}, window_start FROM {TIMESTAMPED_BETS} WHERE game_name IS NULL OR game_name NOT ILIKE '%-demo'
)
SELECT *, sum(profit) OVER (PARTITION BY window_start) AS profit_total
FROM (SELECT window_start, game_name, count(*) AS row_count, {MONEY_AGGREGATES} FROM {convert_to_usd('real_bets')} GROUP BY 1, 2)"""

TOP_GAMES_PER_WINDOW = f"""
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY round(total_bet, 6) DESC, game_name NULLS LAST)::INT AS place,
    game_name, total_bet, total_bet / sum(total_bet) OVER (PARTITION BY window_start) AS stake_share,
    profit, profit_total
FROM {build_game_report(TIMESTAMPED_BETS)} WHERE round(total_bet, 6) > 0 QUALIFY place <= 3"""
