"""DuckDB reference queries for the expected output of the game plans."""

from stakewatch.plans.common_sql import (
    ARCHIVE,
    ATTRIBUTED_BETS,
    MONEY_AGGREGATES,
    TIMESTAMPED_BETS,
    convert_to_usd,
    to_utc,
)

GAME_REPORT_DATED_RATES = f"""
WITH rates AS (
    SELECT currency_code, {to_utc('valid_from')} AS valid_from, divisor FROM fx_rates WHERE divisor > 0
    QUALIFY row_number() OVER (PARTITION BY currency_code, valid_from ORDER BY rate_id DESC) = 1
),
priced AS (
    SELECT game_name, event_time, CASE WHEN b.currency_code = 'USD' THEN 1 ELSE divisor END AS rate,
        b.bet / rate AS bet, b.win / rate AS win
    FROM {TIMESTAMPED_BETS} b ASOF LEFT JOIN rates r ON b.currency_code = r.currency_code AND event_time >= valid_from
)
SELECT game_name, event_time::DATE AS bet_day, count(*) AS row_count, count(*) - count(rate) AS unconverted_rows,
    {MONEY_AGGREGATES}
FROM priced GROUP BY game_name, bet_day"""

PROFIT_ROLLUP = f"""
SELECT
    CASE grouping(bet_day, game_name, country)
        WHEN 0 THEN 'day_game_country' WHEN 1 THEN 'day_game' WHEN 3 THEN 'day'
        WHEN 5 THEN 'game' WHEN 6 THEN 'country' ELSE 'all'
    END AS grain,
    bet_day, game_name, country, count(*) AS row_count, count(DISTINCT player_id) AS player_count, {MONEY_AGGREGATES}
FROM (SELECT *, event_time::DATE AS bet_day FROM {convert_to_usd(TIMESTAMPED_BETS)})
GROUP BY GROUPING SETS ((bet_day, game_name, country), (bet_day, game_name), (bet_day), (game_name), (country), ())
HAVING count(*) > 0"""

RUNNING_GAME_PROFIT = f"""
WITH windows AS (
    SELECT game_name, window_start, sum(win - bet) AS profit
    FROM {convert_to_usd(TIMESTAMPED_BETS)} WHERE bet IS NOT NULL AND win IS NOT NULL GROUP BY game_name, window_start
)
SELECT *, max(running_profit) OVER (PARTITION BY game_name, window_start::DATE ORDER BY window_start) AS peak_profit
FROM (
    SELECT *, sum(profit) OVER (PARTITION BY game_name, window_start::DATE ORDER BY window_start) AS running_profit
    FROM windows
)"""

GAME_PAYOUT_ANOMALIES = f"""
WITH hours AS (
    SELECT game_name, date_trunc('hour', event_time) AS hour_start, count(*) AS row_count, sum(win) / sum(bet) AS payout
    FROM {convert_to_usd(TIMESTAMPED_BETS)} WHERE game_name IS NOT NULL AND bet > 0 AND win IS NOT NULL
    GROUP BY game_name, hour_start HAVING count(*) >= 10
)
SELECT h.game_name, h.hour_start, h.row_count, h.payout, count(e.payout) AS baseline_hours,
    avg(e.payout) AS baseline_mean,
    CASE WHEN count(e.payout) >= 5 AND stddev_samp(e.payout) > 1e-9
        THEN (h.payout - avg(e.payout)) / stddev_samp(e.payout) END AS z_score,
    coalesce(z_score > 3, false) AS anomalous
FROM hours h LEFT JOIN hours e
    ON h.game_name = e.game_name AND e.hour_start < h.hour_start AND e.hour_start >= h.hour_start - INTERVAL 72 HOUR
GROUP BY h.game_name, h.hour_start, h.row_count, h.payout"""

GAME_RETURN_CHECK = f"""
WITH played AS (
    SELECT game_name, count(*) AS n, sum(bet) AS total_bet, sum(win) AS total_win
    FROM {convert_to_usd('bets')} WHERE bet > 0 AND win IS NOT NULL AND game_name NOT LIKE '%-demo' GROUP BY game_name
)
SELECT coalesce(p.game_name, g.game_name) AS game_name, family, target_return, coalesce(n, 0) AS row_count,
    total_bet, total_win, total_win / total_bet AS observed_return,
    CASE
        WHEN g.game_name IS NULL THEN 'unlisted'
        WHEN n IS NULL THEN 'unplayed'
        WHEN target_return IS NULL THEN 'no_target'
        WHEN round(observed_return - target_return, 9) > 0.05 THEN 'high'
        WHEN round(observed_return - target_return, 9) < -0.05 THEN 'low'
        ELSE 'ok'
    END AS status
FROM played p FULL JOIN games g ON p.game_name = g.game_name"""

GAME_NAME_VARIANTS = f"""
WITH proper AS (SELECT unnest([game_name, game_name || '-demo']) AS name FROM games),
played AS (SELECT game_name, count(*) AS row_count, sum(bet) AS total_bet FROM {convert_to_usd('bets')} GROUP BY game_name)
SELECT game_name, min(name) AS proper_name, row_count, total_bet
FROM played JOIN proper ON lower(nfc_normalize(trim(game_name, ' '))) = lower(nfc_normalize(trim(name, ' ')))
WHERE game_name NOT IN (SELECT name FROM proper) GROUP BY game_name, row_count, total_bet"""

STREAM_STAKE_LIMIT_BREACHES = f"""
SELECT file_id, event_id, event_time, player_id, game_name, bet AS stake,
    CASE WHEN round(bet, 6) > max_stake THEN max_stake ELSE min_stake END AS stake_limit,
    CASE WHEN round(bet, 6) > max_stake THEN 'above_max' ELSE 'below_min' END AS breach
FROM {convert_to_usd(ARCHIVE)} JOIN games USING (game_name)
WHERE bet > 0 AND (round(bet, 6) > max_stake OR round(bet, 6) < min_stake)"""

DEMO_CONVERSION = f"""
WITH firsts AS (
    SELECT regexp_replace(game_name, '-demo$', '') AS base_game, player_id,
        min(event_time) FILTER (game_name LIKE '%-demo') AS first_demo,
        date_diff('second', first_demo, min(event_time) FILTER (game_name NOT LIKE '%-demo')) AS wait_secs
    FROM {ATTRIBUTED_BETS} WHERE game_name IS NOT NULL GROUP BY base_game, player_id
)
SELECT base_game, count(*) AS starters, count(*) FILTER (wait_secs <= 604800) AS converters,
    converters / starters AS conversion_rate, avg(wait_secs) FILTER (wait_secs <= 604800) AS mean_wait_secs
FROM firsts WHERE first_demo IS NOT NULL AND (wait_secs IS NULL OR wait_secs > 0) GROUP BY base_game"""
