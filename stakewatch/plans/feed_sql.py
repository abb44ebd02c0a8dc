"""DuckDB reference queries for the feed plans."""

from stakewatch.plans.common_sql import (
    ARCHIVE,
    BET_SQL_TYPES,
    LANDED_BETS,
    BET_COLUMNS,
    PARSED_LINES,
    TIMESTAMPED_BETS,
    dollars,
    parse_json_objects,
    aggregate_player_windows,
    to_utc,
    window_start_of,
)

EXPORT_BETS_JSON = f"""
SELECT * REPLACE (
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time,
    CASE WHEN regexp_full_match(player_id, '[0-9]{{1,18}}') THEN player_id::BIGINT END AS player_id
)
FROM (SELECT {BET_COLUMNS} FROM {ARCHIVE})"""

_HAS_TYPE_MISMATCH = " OR ".join(
    f"({name} IS NULL AND json_type(doc, '$.{name}') <> 'NULL')"
    for name in BET_SQL_TYPES
)

LOAD_BET_LINES = f"""
SELECT file_name, line_no,
    CASE WHEN doc IS NULL THEN 'broken' WHEN {_HAS_TYPE_MISMATCH} THEN 'mistyped' ELSE 'ok' END AS status, {BET_COLUMNS}
FROM {PARSED_LINES}"""

CONVERT_CURRENCY = f"""
SELECT file_id, event_id, event_time, player_id,
    {dollars('a.bet', keep_usd=False)} AS bet, {dollars('a.win', keep_usd=False)} AS win,
    CASE WHEN a.currency_code = 'EUR' THEN 'USD' END AS currency_code,
    {dollars('a.bet')} AS bet_all, {dollars('a.win')} AS win_all,
    CASE WHEN a.currency_code IN ('EUR', 'USD') THEN 'USD' END AS currency_all
FROM {ARCHIVE} a"""

MERGE_LANDED_BETS = f"""
SELECT * FROM (SELECT {BET_COLUMNS}, min(arrived_at) AS arrived_at FROM {LANDED_BETS} GROUP BY ALL) landed
ANTI JOIN {ARCHIVE} held ON {' AND '.join(f'landed.{name} IS NOT DISTINCT FROM held.{name}' for name in BET_SQL_TYPES)}"""

VALIDATE_BETS = f"""
SELECT *, list_filter([
    CASE WHEN event_time IS NULL THEN 'no_time' END,
    CASE WHEN player_id IS NULL OR trim(player_id, ' ') = '' THEN 'no_player' END,
    CASE WHEN game_name IS NULL OR trim(game_name, ' ') = '' THEN 'no_game' END,
    CASE WHEN bet IS NULL OR win IS NULL THEN 'no_amount' END,
    CASE WHEN bet < 0 THEN 'negative_bet' END,
    CASE WHEN online_time_secs < 0 THEN 'negative_online' END,
    CASE WHEN currency_code IS NULL OR currency_code NOT IN ('EUR', 'USD') THEN 'unknown_currency' END,
    CASE WHEN country IS NULL OR NOT regexp_full_match(country, '[A-Z][A-Z]') THEN 'bad_country' END,
    CASE WHEN event_time > arrived_at THEN 'future_time' END
], lambda failed: failed IS NOT NULL) AS failed_checks
FROM {ARCHIVE} WHERE len(failed_checks) > 0"""

STREAM_DEDUP_BETS = f"SELECT DISTINCT {BET_COLUMNS} FROM {TIMESTAMPED_BETS}"

FEED_SCHEMA_DRIFT = f"""
WITH objects AS (
    SELECT doc, {to_utc('arrived_at')} AS arrival, arrival::DATE AS arrival_day,
        count(*) OVER (PARTITION BY arrival_day) AS day_objects
    FROM {parse_json_objects('bet_lines')} WHERE doc IS NOT NULL
),
fields AS (SELECT *, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS written_as FROM objects)
SELECT arrival_day, field_name,
    CASE
        WHEN written_as = 'VARCHAR' THEN 'string'
        WHEN written_as IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(written_as)
    END AS json_type,
    count(*) AS line_count, count(*) / any_value(day_objects) AS line_share, min(arrival) AS first_arrival,
    field_name IN ({', '.join(f"'{name}'" for name in BET_SQL_TYPES)}) AS declared
FROM fields GROUP BY 1, 2, 3"""

RESENT_FILES = f"""
WITH files AS (
    SELECT file_id, min(arrived_at) AS arrival, count(*) AS row_count,
        list_sort(list(json_array({BET_COLUMNS})::VARCHAR)) AS content
    FROM {TIMESTAMPED_BETS} GROUP BY file_id
)
SELECT file_id, first_value(file_id) OVER copies AS original_file_id, row_count,
    date_diff('microsecond', first_value(arrival) OVER copies, arrival) / 1e6 AS delay_secs
FROM files WINDOW copies AS (PARTITION BY content ORDER BY arrival, file_id) QUALIFY file_id <> original_file_id"""

MISSING_EVENT_IDS = """
WITH ids AS (
    SELECT *, lag(event_id) OVER (PARTITION BY file_id ORDER BY event_id) AS previous
    FROM (SELECT DISTINCT file_id, event_id FROM bets WHERE event_id IS NOT NULL)
),
files AS (SELECT file_id, count(*) - count(event_id) AS unnumbered_rows FROM bets GROUP BY file_id)
SELECT file_id, previous + 1 AS first_missing, event_id - 1 AS last_missing,
    event_id - previous - 1 AS missing_count, unnumbered_rows
FROM ids JOIN files USING (file_id) WHERE event_id - previous > 1"""

FEED_SILENCES = f"""
SELECT *, date_diff('second', silence_start, silence_end) AS silence_secs,
    date_diff('second', {window_start_of('silence_start')}, {window_start_of('silence_end')}) // 5 - 1 AS empty_windows
FROM (
    SELECT lag(event_time) OVER (ORDER BY event_time) AS silence_start, event_time AS silence_end
    FROM (SELECT DISTINCT event_time FROM {TIMESTAMPED_BETS})
)
WHERE silence_secs > 60"""

FEED_RUSHES = f"""
WITH seconds AS (SELECT date_trunc('second', event_time) AS moment, count(*) AS n FROM {TIMESTAMPED_BETS} GROUP BY moment),
busy AS (
    SELECT date_trunc('minute', moment) AS minute_start, sum(n) AS minute_rows, max(n) AS peak
    FROM seconds GROUP BY minute_start
    QUALIFY minute_rows > 10 * median(minute_rows) OVER (PARTITION BY minute_start::DATE)
),
marked AS (
    SELECT *, minute_start - INTERVAL 1 MINUTE IS DISTINCT FROM lag(minute_start) OVER (ORDER BY minute_start) AS begins
    FROM busy
)
SELECT min(minute_start) AS rush_start, max(minute_start) + INTERVAL 1 MINUTE AS rush_end,
    sum(minute_rows)::BIGINT AS row_count, max(peak) AS peak_per_second
FROM (SELECT *, sum(begins::INT) OVER (ORDER BY minute_start) AS rush FROM marked) GROUP BY rush"""

REPEATED_BET_ALERT_CHANGES = f"""
WITH once_each AS (SELECT DISTINCT {BET_COLUMNS}, window_start FROM {TIMESTAMPED_BETS})
SELECT raw.player_id, raw.window_start, CASE WHEN raw.is_alert THEN 'spurious' ELSE 'missed' END AS effect,
    raw.row_count, raw.row_count - clean.row_count AS repeated_rows
FROM {aggregate_player_windows(TIMESTAMPED_BETS)} raw
JOIN {aggregate_player_windows('once_each')} clean
    ON raw.player_id IS NOT DISTINCT FROM clean.player_id AND raw.window_start = clean.window_start
WHERE raw.is_alert <> clean.is_alert"""

WINDOW_CLOSING_DELAY = f"""
WITH windows AS (SELECT DISTINCT window_start, window_start + INTERVAL 5 SECOND AS window_end FROM {TIMESTAMPED_BETS}),
onwards AS (SELECT DISTINCT event_time, min(arrived_at) OVER (ORDER BY event_time DESC) AS first_arrival FROM {TIMESTAMPED_BETS}),
delays AS (
    SELECT window_start, date_diff('microsecond', window_end, first_arrival) / 1e6 AS delay_secs
    FROM windows ASOF LEFT JOIN onwards ON window_end + INTERVAL 5 SECOND <= event_time
)
SELECT date_trunc('hour', window_start) AS hour_start, count(*) AS window_count,
    count(*) - count(delay_secs) AS open_windows, avg(delay_secs) AS mean_delay_secs, max(delay_secs) AS max_delay_secs
FROM delays GROUP BY hour_start"""

_BETS_WITH_LATENESS = f"""(
    SELECT *, date_diff(
        'second',
        window_start + INTERVAL 5 SECOND,
        max(event_time) OVER (ORDER BY arrived_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ) AS overdue_secs
    FROM {TIMESTAMPED_BETS}
)"""

LATENESS_ALLOWANCE_LOSS = f"""
SELECT allowance_secs, (SELECT count(*) FROM {TIMESTAMPED_BETS}) AS row_count, count(window_start) AS lost_rows,
    count(window_start) / nullif((SELECT count(*) FROM {TIMESTAMPED_BETS}), 0) AS lost_share,
    count(DISTINCT window_start) AS windows_hit
FROM (SELECT unnest([0, 5, 10, 30, 60, 300, 3600, 86400]) AS allowance_secs)
LEFT JOIN {_BETS_WITH_LATENESS} ON overdue_secs >= allowance_secs
GROUP BY allowance_secs"""

CLOCK_LEAD_LOSS = f"""
WITH limits AS (SELECT unnest([0, 1, 2, 5, 60, NULL]) AS max_lead_secs), judged AS (
    SELECT *, coalesce(epoch_us(event_time) - epoch_us(arrived_at) > max_lead_secs * 1000000, false) AS is_ahead,
        coalesce(overdue_secs >= 5, false) AS was_late
    FROM {_BETS_WITH_LATENESS}, limits
), guarded AS (
    SELECT max_lead_secs, is_ahead, was_late, coalesce(
        max(CASE WHEN NOT is_ahead THEN event_time END) OVER (
            PARTITION BY max_lead_secs ORDER BY arrived_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) >= window_start + INTERVAL 10 SECOND,
        false
    ) AS is_late
    FROM judged
)
SELECT limits.max_lead_secs, count(is_ahead) AS row_count, count(*) FILTER (is_ahead) AS ahead_rows,
    count(*) FILTER (NOT is_ahead AND is_late) AS late_rows,
    count(*) FILTER (NOT is_ahead AND NOT is_late AND was_late) AS rescued_rows
FROM limits LEFT JOIN guarded ON limits.max_lead_secs IS NOT DISTINCT FROM guarded.max_lead_secs
GROUP BY limits.max_lead_secs"""

LATE_DATA_ALERT_CHANGES = f"""
WITH in_time AS (SELECT * FROM {_BETS_WITH_LATENESS} WHERE overdue_secs IS NULL OR overdue_secs < 5)
SELECT whole.player_id, whole.window_start, CASE WHEN whole.is_alert THEN 'missed' ELSE 'spurious' END AS effect,
    whole.row_count, whole.row_count - coalesce(live.row_count, 0) AS late_rows
FROM {aggregate_player_windows(TIMESTAMPED_BETS)} whole
LEFT JOIN {aggregate_player_windows('in_time')} live
    ON whole.player_id IS NOT DISTINCT FROM live.player_id AND whole.window_start = live.window_start
WHERE whole.is_alert <> coalesce(live.is_alert, false)"""

BET_DISTRIBUTION_DRIFT = f"""
WITH fields AS (
    SELECT event_time::DATE AS bet_day, unnest([
        {{'field_name': 'bet', 'number': round({dollars("bet")}, 6) + 0.0, 'text': NULL}},
        {{'field_name': 'win', 'number': round({dollars("win")}, 6) + 0.0, 'text': NULL}},
        {{'field_name': 'online_time_secs', 'number': online_time_secs::DOUBLE, 'text': NULL}},
        {{'field_name': 'game_name', 'number': NULL, 'text': game_name}},
        {{'field_name': 'country', 'number': NULL, 'text': country}},
        {{'field_name': 'currency_code', 'number': NULL, 'text': currency_code}}
    ], recursive := true) FROM {TIMESTAMPED_BETS}
), counts AS (
    SELECT days.bet_day, field_name, number, text, count(*) FILTER (fields.bet_day = days.bet_day) AS own,
        count(*) FILTER (fields.bet_day < days.bet_day) AS earlier
    FROM (SELECT DISTINCT bet_day FROM fields) days JOIN fields ON days.bet_day - fields.bet_day BETWEEN 0 AND 7
    GROUP BY ALL
), totals AS (
    SELECT bet_day, field_name, sum(own)::BIGINT AS row_count,
        coalesce(sum(own) FILTER (number IS NOT NULL OR text IS NOT NULL), 0)::BIGINT AS day_values,
        coalesce(sum(earlier) FILTER (number IS NOT NULL OR text IS NOT NULL), 0)::BIGINT AS baseline_values
    FROM counts GROUP BY ALL
), gaps AS (
    SELECT bet_day, field_name, text, abs(
        sum(own) OVER up_to / nullif(day_values, 0) - sum(earlier) OVER up_to / nullif(baseline_values, 0)) AS gap
    FROM counts JOIN totals USING (bet_day, field_name) WHERE number IS NOT NULL OR text IS NOT NULL
    WINDOW up_to AS (PARTITION BY bet_day, field_name, text ORDER BY number)
)
SELECT * FROM totals LEFT JOIN (
    SELECT bet_day, field_name, CASE WHEN count(text) > 0 THEN sum(gap) / 2 ELSE max(gap) END AS distance
    FROM gaps GROUP BY bet_day, field_name
) USING (bet_day, field_name)"""

COMPACT_LANDED_FILES = f"""
SELECT file_name, min({to_utc("arrived_at")})::DATE AS arrival_day, count(*) AS line_count,
    sum(strlen(line) + 1)::BIGINT AS byte_count, sha256(string_agg(line || chr(10), '' ORDER BY line_no)) AS checksum
FROM bet_lines GROUP BY file_name"""

ERASE_CLOSED_ACCOUNTS = f"""
WITH accounts AS (
    SELECT trim(player_id, ' ') AS bare_id, status FROM player_accounts WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bare_id ORDER BY changed_at DESC, change_id DESC) = 1
), verdicts AS (
    SELECT trim(player_id, ' ') AS bare_id, verdict FROM player_reviews WHERE verdict IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bare_id ORDER BY reviewed_at DESC, review_id DESC) = 1
), leaving AS (
    SELECT bare_id FROM accounts LEFT JOIN verdicts USING (bare_id)
    WHERE status = 'closed' AND verdict IS DISTINCT FROM 'fraud'
)
SELECT archive.* REPLACE (
    if(bare_id IS NULL, player_id, NULL) AS player_id, if(bare_id IS NULL, country, NULL) AS country
), bare_id IS NOT NULL AS erased
FROM {ARCHIVE} archive LEFT JOIN leaving ON trim(player_id, ' ') = bare_id"""
