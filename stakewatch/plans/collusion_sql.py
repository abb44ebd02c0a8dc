"""Brute-force DuckDB reference queries for the collusion plans."""

from stakewatch.plans.common_sql import ATTRIBUTED_BETS, LABELS

MIRROR_BET_PAIRS = f"""
WITH moves AS (SELECT DISTINCT player_id, event_time, game_name, currency_code, bet FROM {ATTRIBUTED_BETS} WHERE bet > 0)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS mirrored_bets,
    count(DISTINCT date_trunc('hour', event_time)) AS hour_count, count(DISTINCT game_name) AS game_count,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM moves a JOIN moves b USING (event_time, game_name, currency_code, bet)
WHERE a.player_id < b.player_id GROUP BY player_a, player_b HAVING hour_count >= 3"""

_LINK_CTES = f"""
pairs AS MATERIALIZED ({MIRROR_BET_PAIRS}),
links AS MATERIALIZED (
    SELECT player_a AS player_id, player_b AS partner FROM pairs UNION ALL SELECT player_b, player_a FROM pairs
)"""

MIRROR_BET_RINGS = f"""
WITH RECURSIVE {_LINK_CTES},
reached AS (
    SELECT player_id, player_id AS other FROM links
    UNION
    SELECT r.player_id, l.partner FROM reached r JOIN links l ON r.other = l.player_id
),
members AS (SELECT player_id, min(other) AS ring_id, count(*) AS ring_size FROM reached GROUP BY player_id),
degrees AS (SELECT player_id, count(*) AS player_links FROM links GROUP BY player_id)
SELECT player_id, ring_id, ring_size, (sum(player_links) OVER (PARTITION BY ring_id) // 2)::BIGINT AS ring_links,
    player_links
FROM members JOIN degrees USING (player_id)"""

FRAUD_RISK_PROPAGATION = f"""
WITH RECURSIVE {_LINK_CTES},
players AS MATERIALIZED (
    SELECT DISTINCT player_id, coalesce(label = 'fraud', false) AS known_fraud
    FROM links LEFT JOIN {LABELS} USING (player_id)
),
risks AS (
    SELECT 0 AS step, player_id, known_fraud, known_fraud::DOUBLE AS risk FROM players
    UNION ALL
    SELECT r.step + 1, p.player_id, p.known_fraud, 0.15 * p.known_fraud::DOUBLE + 0.85 * avg(r.risk)
    FROM risks r JOIN links l ON r.player_id = l.partner JOIN players p ON p.player_id = l.player_id
    WHERE r.step < 20 GROUP BY r.step, p.player_id, p.known_fraud
)
SELECT player_id, known_fraud, risk FROM risks WHERE step = 20"""
