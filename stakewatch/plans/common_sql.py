"""Shared SQL fragments for the DuckDB reference queries.

The queries define the expected output of each plan and favor clarity over scalability. They expect
each input table to be registered as a view of the same name, and return timezone-naive UTC timestamps.
"""


def to_utc(column: str) -> str:
    """Return SQL that converts ``column`` to a naive UTC timestamp, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({column}))"


def window_start_of(timestamp: str) -> str:
    """Return SQL for the start of the five-second tumbling window containing ``timestamp``."""
    return f"time_bucket(INTERVAL 5 SECOND, {timestamp})"


def dollars(amount: str, keep_usd: bool = True) -> str:
    """Return SQL that converts ``amount`` to USD."""
    usd_branch = f"WHEN 'USD' THEN {amount}" if keep_usd else ""
    return f"CASE currency_code WHEN 'EUR' THEN {amount} / 1.1::DOUBLE {usd_branch} END"


def convert_to_usd(source: str, keep_usd: bool = True) -> str:
    """Return a subquery over ``source`` with ``bet`` and ``win`` converted to USD."""
    return f"(SELECT * REPLACE ({dollars('bet', keep_usd)} AS bet, {dollars('win', keep_usd)} AS win) FROM {source})"


def closed(
    source: str, watermark_delay_secs: int, window_end: str = "window_end"
) -> str:
    """Return a predicate that is true if the final watermark of ``source`` has reached ``window_end``."""
    return f"{window_end} <= (SELECT max(event_time) FROM {source}) - INTERVAL {watermark_delay_secs} SECOND"


BET_COLUMNS = "event_id, event_time, player_id, bet, game_name, country, win, online_time_secs, currency_code"
RULE_FLAG_COLUMNS = "ratio_rule, country_rule, online_rule"
MONEY_AGGREGATES = (
    "sum(bet) AS total_bet, sum(win) AS total_win, sum(win - bet) AS profit"
)

ARCHIVE = f"(SELECT * REPLACE ({to_utc('event_time')} AS event_time, {to_utc('arrived_at')} AS arrived_at) FROM bets)"
TIMESTAMPED_BETS = f"(SELECT *, {window_start_of('event_time')} AS window_start FROM {ARCHIVE} WHERE event_time IS NOT NULL)"
ATTRIBUTED_BETS = f"(SELECT * FROM {TIMESTAMPED_BETS} WHERE player_id IS NOT NULL)"

ACCOUNTS = (
    f"(SELECT * REPLACE ({to_utc('changed_at')} AS changed_at) FROM player_accounts)"
)
LABELS = """(
    SELECT player_id, verdict AS label FROM player_reviews WHERE verdict IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)"""


def parse_json_objects(table: str) -> str:
    """Return a subquery that adds ``doc`` to ``table``: the line if it is a valid JSON object, otherwise null."""
    return f"""(
        SELECT *, CASE WHEN json_valid(line) AND starts_with(ltrim(line), '{{') THEN line END AS doc FROM {table}
    )"""


def json_field(path: str, sql_type: str) -> str:
    """Return SQL that extracts ``path`` from ``doc`` as ``sql_type``, or null if it is missing or has the wrong type."""
    type_expr = f"json_type(doc, '$.{path}')"
    value_expr = f"json_extract_string(doc, '$.{path}')"
    if sql_type == "TIMESTAMP":
        date_pattern = r"\d{4}-\d\d-\d\d"
        time_pattern = r"\d\d:\d\d:\d\d"
        return rf"""CASE
            WHEN regexp_full_match({value_expr}, '{date_pattern} {time_pattern}') THEN try_cast({value_expr} AS TIMESTAMP)
            WHEN regexp_full_match({value_expr}, '{date_pattern}T{time_pattern}(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN {to_utc(f'try_cast({value_expr} AS TIMESTAMPTZ)')}
            WHEN regexp_full_match({value_expr}, '{date_pattern}T\d\d:\d\d(Z|[+-]\d\d:\d\d)')
            THEN {to_utc(f"try_cast({value_expr}[:16] || ':00' || {value_expr}[17:] AS TIMESTAMPTZ)")} END"""
    integer_types = "'BIGINT', 'UBIGINT'"
    accepted_types = {
        "BIGINT": integer_types,
        "DOUBLE": f"{integer_types}, 'DOUBLE'",
        "VARCHAR": "'VARCHAR'",
    }[sql_type]
    if path == "player_id":
        accepted_types += f", {integer_types}"
    return f"CASE WHEN {type_expr} IN ({accepted_types}) THEN try_cast({value_expr} AS {sql_type}) END"


BET_SQL_TYPES = {
    "event_id": "BIGINT",
    "event_time": "TIMESTAMP",
    "player_id": "VARCHAR",
    "bet": "DOUBLE",
    "game_name": "VARCHAR",
    "country": "VARCHAR",
    "win": "DOUBLE",
    "online_time_secs": "BIGINT",
    "currency_code": "VARCHAR",
}

PARSED_LINES = f"""(
    SELECT file_name, line_no, {to_utc('arrived_at')} AS arrived_at, doc,
        {', '.join(f'{json_field(name, sql_type)} AS {name}' for name, sql_type in BET_SQL_TYPES.items())}
    FROM {parse_json_objects('bet_lines')}
)"""
LANDED_BETS = f"(SELECT *, {window_start_of('event_time')} AS window_start FROM {PARSED_LINES} WHERE event_time IS NOT NULL)"


def restart_ctes(watermark_delay_secs: int) -> str:
    """Return the CTEs for a stop-and-restart scenario.

    ``landed`` holds the parsed bets, ``first_front`` the watermark at the end of the first run, and
    ``kept`` the rows that are not dropped as late after the restart.
    """
    return f"""
        landed AS MATERIALIZED (SELECT *, arrived_at < TIMESTAMP '2025-03-15 18:00:00' AS in_first_run FROM {LANDED_BETS}),
        first_front AS (
            SELECT max(event_time) - INTERVAL {watermark_delay_secs} SECOND AS reached FROM landed WHERE in_first_run
        ),
        kept AS (
            SELECT * FROM landed
            WHERE in_first_run OR (window_start + INTERVAL 5 SECOND <= (SELECT reached FROM first_front)) IS NOT TRUE
        )"""


CLOSED_IN_RUN = "CASE WHEN window_end <= (SELECT reached FROM first_front) THEN 1 ELSE 2 END AS closed_in_run"


def aggregate_player_windows(
    source: str, keep_usd: bool = False, window_secs: int = 5
) -> str:
    """Return a subquery with the detector metrics and rule flags per player and ``window_start`` of ``source``."""
    return f"""(
        SELECT *,
            CASE WHEN round(bet, 6) <> 0 THEN win / bet END AS win_bet_ratio,
            coalesce(round(win_bet_ratio, 9) > 0.1, false) AS ratio_rule,
            bets_made_from_countries_count > 1 AS country_rule,
            coalesce(online_time_secs > 18000, false) AS online_rule,
            ratio_rule OR country_rule OR online_rule AS is_alert
        FROM (
            SELECT player_id, window_start, window_start + INTERVAL {window_secs} SECOND AS window_end,
                count(DISTINCT country) AS bets_made_from_countries_count,
                sum({dollars('win', keep_usd)}) AS win,
                sum({dollars('bet') if keep_usd else 'bet'}) AS bet,
                sum(online_time_secs)::BIGINT AS online_time_secs,
                count(*) AS row_count
            FROM {source} GROUP BY player_id, window_start
        )
    )"""


ALERTS = f"(SELECT * FROM {aggregate_player_windows(ATTRIBUTED_BETS)} WHERE is_alert)"

MEASURE_COLUMNS = "profit, avg_bet, max_bet, min_bet, bet_count, total_bet, avg_win, max_win, min_win, win_count, total_win"


def build_game_report(source: str, keep_usd: bool = False, extra: str = "") -> str:
    """Return a subquery with the report measures and ``profit_total`` per game and ``window_start`` of ``source``."""
    return f"""(
        SELECT *, sum(profit) OVER (PARTITION BY window_start) AS profit_total
        FROM (
            SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, game_name,
                sum(win - bet) AS profit,
                avg(bet) AS avg_bet, max(bet) AS max_bet, min(bet) AS min_bet,
                count(bet) AS bet_count, sum(bet) AS total_bet,
                avg(win) AS avg_win, max(win) AS max_win, min(win) AS min_win,
                count(win) AS win_count, sum(win) AS total_win {extra}
            FROM {convert_to_usd(source, keep_usd)} GROUP BY window_start, game_name
        )
    )"""
