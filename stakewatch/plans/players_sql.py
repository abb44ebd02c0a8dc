"""DuckDB reference queries for the expected output of the player plans."""

from stakewatch.plans.common_sql import (
    ACCOUNTS,
    ATTRIBUTED_BETS,
    MONEY_AGGREGATES,
    BET_COLUMNS,
    closed,
    convert_to_usd,
    dollars,
)

_BETS_IN_USD = convert_to_usd(ATTRIBUTED_BETS)

COUNTRY_HOPS = f"""
WITH places AS (
    SELECT DISTINCT player_id, event_time, upper(trim(country, ' ')) AS to_country
    FROM {ATTRIBUTED_BETS} WHERE regexp_full_match(country, ' *[A-Za-z][A-Za-z] *')
)
SELECT player_id, event_time, lag(to_country) OVER in_order AS from_country, to_country,
    date_diff('second', lag(event_time) OVER in_order, event_time) AS gap_secs
FROM places WINDOW in_order AS (PARTITION BY player_id ORDER BY event_time, to_country)
QUALIFY from_country <> to_country AND gap_secs <= 60"""

TRAILING_HOUR_RATIO = f"""
WITH counted AS (SELECT * FROM {_BETS_IN_USD} WHERE bet > 0 AND win IS NOT NULL)
SELECT w.player_id, w.window_start, count(*) AS hour_rows, sum(bet) AS hour_bet, sum(win) AS hour_win,
    sum(win) / sum(bet) AS hour_ratio
FROM (SELECT DISTINCT player_id, window_start, window_start + INTERVAL 5 SECOND AS window_end FROM counted) w
JOIN counted b ON w.player_id = b.player_id AND event_time >= window_end - INTERVAL 1 HOUR AND event_time < window_end
GROUP BY w.player_id, w.window_start"""

STAKE_SPIKES = f"""
SELECT *, stake / previous_mean AS multiple
FROM (
    SELECT player_id, row_number() OVER in_order AS bet_no, event_time, bet AS stake,
        avg(bet) OVER (in_order ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS previous_mean
    FROM {_BETS_IN_USD} WHERE bet > 0 WINDOW in_order AS (PARTITION BY player_id ORDER BY event_time, bet)
)
WHERE bet_no > 20 AND round(multiple, 9) > 10"""

WIN_STREAKS = f"""
WITH numbered AS (
    SELECT *, win > bet AS won, row_number() OVER (PARTITION BY player_id ORDER BY event_time, win > bet) AS bet_no
    FROM (SELECT DISTINCT {BET_COLUMNS} FROM {ATTRIBUTED_BETS} WHERE bet > 0 AND win IS NOT NULL)
),
wins AS (SELECT *, bet_no - row_number() OVER (PARTITION BY player_id ORDER BY bet_no) AS run FROM numbered WHERE won)
SELECT player_id, min(bet_no) AS first_bet_no, count(*) AS streak_length,
    min(event_time) AS streak_start, max(event_time) AS streak_end
FROM wins GROUP BY player_id, run HAVING count(*) >= 5"""

IMPROBABLE_WINNERS = f"""
WITH counted AS (
    SELECT player_id, win > bet AS won, avg((win > bet)::INTEGER) OVER (PARTITION BY game_name) AS chance
    FROM (SELECT DISTINCT {BET_COLUMNS} FROM {ATTRIBUTED_BETS} WHERE bet > 0 AND win IS NOT NULL AND game_name IS NOT NULL)
),
players AS (
    SELECT player_id, count(*) AS n, count(*) FILTER (won) AS k, sum(chance) AS e,
        CASE WHEN k <= e THEN 0 WHEN k = n THEN k * ln(k / e) ELSE k * ln(k / e) + (n - k) * ln((n - k) / (n - e)) END
            AS surprise
    FROM counted GROUP BY player_id
),
ranked AS (
    SELECT *, exp(-surprise) AS p, 0.01::DOUBLE * row_number() OVER (ORDER BY surprise DESC) / count(*) OVER () AS bar
    FROM players
)
SELECT player_id, n AS bet_count, k AS won_bets, e AS expected_wins, surprise,
    coalesce(p <= (SELECT max(bar) FROM ranked WHERE p <= bar), false) AS flagged
FROM ranked"""

MACHINE_PACED_PLAYERS = f"""
WITH gaps AS (
    SELECT player_id,
        date_diff('second', lag(event_time) OVER (PARTITION BY player_id ORDER BY event_time), event_time) AS secs
    FROM (SELECT DISTINCT player_id, event_time FROM {ATTRIBUTED_BETS})
),
counts AS (SELECT player_id, secs, count(*) AS times FROM gaps WHERE secs <= 60 GROUP BY player_id, secs),
usual AS (
    SELECT player_id, sum(times) OVER (PARTITION BY player_id)::BIGINT AS gap_count,
        secs AS usual_gap_secs, times AS usual_gap_count
    FROM counts QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY times DESC, secs) = 1
)
SELECT *, usual_gap_count / gap_count AS regularity FROM usual
WHERE gap_count >= 30 AND 5 * usual_gap_count >= 4 * gap_count"""

BLOCKED_ACCOUNT_BETS = f"""
WITH states AS (
    SELECT * FROM {ACCOUNTS} WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT change_id, s.player_id, status, count(*) AS row_count, min(event_time) AS first_bet_time,
    max(event_time) AS last_bet_time, sum(bet) AS total_bet
FROM {_BETS_IN_USD} b ASOF JOIN states s ON b.player_id = s.player_id AND event_time >= changed_at
WHERE status IN ('suspended', 'self_excluded', 'closed')
GROUP BY change_id, s.player_id, status"""

UNREGISTERED_PLAY = f"""
SELECT player_id,
    CASE WHEN changes IS NULL THEN 'no_account' WHEN opened_at IS NULL THEN 'undated_account'
        ELSE 'before_opening' END AS reason,
    opened_at, count(*) AS row_count, min(event_time) AS first_bet_time,
    max(event_time) AS last_bet_time, sum({dollars("bet")}) AS total_bet
FROM {ATTRIBUTED_BETS}
LEFT JOIN (SELECT player_id, min(changed_at) AS opened_at, count(*) AS changes FROM {ACCOUNTS} GROUP BY player_id)
    USING (player_id)
WHERE bet > 0 AND (game_name IS NULL OR game_name NOT LIKE '%-demo') AND (opened_at IS NULL OR event_time < opened_at)
GROUP BY ALL"""

PLAYER_SUMMARY = f"""
WITH favourites AS (
    SELECT player_id, game_name AS favourite_game FROM {ATTRIBUTED_BETS} WHERE game_name IS NOT NULL
    GROUP BY player_id, game_name
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, game_name) = 1
)
SELECT player_id, count(*) AS row_count, min(event_time) AS first_bet_time, max(event_time) AS last_bet_time,
    count(DISTINCT event_time::DATE) AS active_days, list_sort(list_distinct(list(country))) AS countries,
    favourite_game, count(*) FILTER (game_name LIKE '%-demo') AS demo_rows, {MONEY_AGGREGATES},
    CASE WHEN round(sum(bet), 6) > 0 THEN sum(win) / sum(bet) END AS win_bet_ratio
FROM {_BETS_IN_USD} LEFT JOIN favourites USING (player_id) GROUP BY player_id, favourite_game"""

TOP_WINNERS = f"""
WITH players AS (
    SELECT event_time::DATE AS bet_day, player_id, count(*) AS row_count, {MONEY_AGGREGATES},
        sum(sum(bet)) OVER (PARTITION BY bet_day) AS day_bet
    FROM {_BETS_IN_USD}
    WHERE bet IS NOT NULL AND win IS NOT NULL AND (game_name IS NULL OR game_name NOT LIKE '%-demo')
    GROUP BY bet_day, player_id
)
SELECT bet_day, row_number() OVER (PARTITION BY bet_day ORDER BY round(profit, 6) DESC, player_id)::INT AS place,
    player_id, row_count, total_bet, profit, CASE WHEN day_bet > 0 THEN total_bet / day_bet END AS stake_share
FROM players WHERE round(profit, 6) > 0 QUALIFY place <= 10"""

STREAM_PLAYER_SESSIONS = f"""
WITH marked AS (
    SELECT *, (event_time - lag(event_time) OVER in_order <= INTERVAL 1800 SECOND) IS NOT TRUE AS begins
    FROM {_BETS_IN_USD} WINDOW in_order AS (PARTITION BY player_id ORDER BY event_time)
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY player_id ORDER BY event_time) AS session FROM marked)
SELECT player_id, min(event_time) AS session_start, max(event_time) AS last_bet_time,
    date_diff('second', session_start, last_bet_time) AS duration_secs, duration_secs > 18000 AS over_5h,
    count(*) AS row_count, count(DISTINCT country) AS country_count, sum(bet) AS total_bet
FROM numbered GROUP BY player_id, session HAVING {closed(ATTRIBUTED_BETS, 1805, 'last_bet_time')}"""
