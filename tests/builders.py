"""Test input. Every bet, player and damaged line in here is made up for the tests."""

import json
import random
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stakewatch.schemas import BET_FIELDS

MIDNIGHT = datetime(2025, 3, 15, tzinfo=timezone.utc)
HOUR, DAY = 3_600, 86_400

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_INT = pa.int64()
_REAL = pa.float64()
_LINE_SCHEMA = {"file_name": _TEXT, "line_no": _INT, "line": _TEXT}
SCHEMAS = {
    "bets": {
        **dict(
            zip(
                BET_FIELDS,
                [_INT, _TIME, _TEXT, _REAL, _TEXT, _TEXT, _REAL, _INT, _TEXT],
            )
        ),
        "file_id": _INT,
        "arrived_at": _TIME,
    },
    "bet_lines": {
        "file_name": _TEXT,
        "line_no": _INT,
        "arrived_at": _TIME,
        "line": _TEXT,
    },
    "game_stat_lines": _LINE_SCHEMA,
    "window_total_lines": _LINE_SCHEMA,
    "player_accounts": {
        "change_id": _INT,
        "player_id": _TEXT,
        "changed_at": _TIME,
        "home_country": _TEXT,
        "status": _TEXT,
    },
    "player_reviews": {
        "review_id": _INT,
        "player_id": _TEXT,
        "reviewed_at": _TIME,
        "verdict": _TEXT,
    },
    "games": {
        "game_name": _TEXT,
        "family": _TEXT,
        "min_stake": _REAL,
        "max_stake": _REAL,
        "target_return": _REAL,
    },
    "fx_rates": {
        "rate_id": _INT,
        "currency_code": _TEXT,
        "valid_from": _TIME,
        "divisor": _REAL,
    },
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Set Spark session configs for the duration of a ``with`` block, then unset them."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def at(secs: float) -> datetime:
    """Return the timestamp ``secs`` seconds after ``MIDNIGHT``, the base time for all tests."""
    return MIDNIGHT + timedelta(seconds=secs)


def secs_of(time: datetime) -> float:
    """Return the seconds since ``MIDNIGHT`` (inverse of ``at``). Also accepts Spark's naive local datetimes."""
    return time.timestamp() - MIDNIGHT.timestamp()


def bet(secs: float | None = 0, **overrides) -> dict:
    """Build an archived bet record that triggers no rule by default, with ``overrides`` applied."""
    defaults = {
        "event_id": 0,
        "event_time": None if secs is None else at(secs),
        "player_id": "7",
        "bet": 10.0,
        "game_name": "poker",
        "country": "FR",
        "win": 0.0,
        "online_time_secs": 0,
        "currency_code": "EUR",
        "file_id": 1,
        "arrived_at": at((secs or 0) + 2),
    }
    return defaults | overrides


def arrow(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name].items()))


def frame(spark: SparkSession, rows: list[dict], table_name: str = "bets") -> DataFrame:
    return spark.createDataFrame(arrow(table_name, rows))


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def to_feed_line(row: dict) -> str:
    """Serialize a bet as a JSON line in the feed's format."""
    fields = {name: row[name] for name in BET_FIELDS if row[name] is not None}
    if "event_time" in fields:
        fields["event_time"] = f"{row['event_time']:%Y-%m-%d %H:%M:%S}"
    if fields.get("player_id", "").isdigit():
        fields["player_id"] = int(fields["player_id"])
    return json.dumps(fields)


def land(landing_dir: Path, rows: list[dict]) -> None:
    """Atomically write a new file of bets to a stream's landing directory."""
    landing_dir.mkdir(exist_ok=True)
    temp_file = landing_dir / ".writing"
    temp_file.write_text("".join(f"{to_feed_line(row)}\n" for row in rows))
    temp_file.rename(landing_dir / f"{len(list(landing_dir.iterdir())):04}_events.txt")


_PLAYERS = ["1"] * 5 + ["20", "31", "42", "53", "64", "guest-75", " 86", "", "é9"]


def _generate_edge_case_bets(rng: random.Random) -> list[dict]:
    # Cluster events around day, hour and ten-minute boundaries, and the point where the restart tests stop.
    boundaries = [
        -DAY,
        -HOUR,
        0,
        600,
        HOUR,
        12 * HOUR,
        18 * HOUR,
        DAY,
        DAY + 1_800,
        DAY + 3_605,
    ]
    boundaries += [hour * HOUR for hour in range(2, 9)]
    rows = []
    for _ in range(2_500):
        secs = rng.choice(boundaries) + rng.choice(
            [rng.randint(-6, 6), rng.randint(-130, 130)]
        )
        stake = rng.choices([1.0, 1.1, 2.0, 0.0, -1.0, 90.0], [8, 3, 4, 1, 1, 0.3])[0]
        row = bet(
            secs,
            event_id=rng.choice([rng.randint(0, 12), rng.randint(65_530, 65_540)]),
            player_id=rng.choice(_PLAYERS),
            bet=stake,
            game_name=rng.choice(
                ["poker"] * 6
                + ["faro", "faro-demo", "Faro-DEMO", "poker-demo", "-demo", " ", "星"]
            ),
            country=rng.choice(["FR"] * 8 + ["US", "fr", " US ", "España", "", "FR\n"]),
            win=rng.choice([0.0, 0.0, stake, 0.11, 3.0, 3.0, 5.5, -2.0]),
            online_time_secs=rng.choice([0, 10, 10, -1, 9_000, 18_001]),
            currency_code=rng.choice(["EUR"] * 6 + ["USD"] * 3 + ["GBP", "eur", ""]),
            file_id=rng.randint(1, 400),
            arrived_at=at(
                secs + rng.choices([2, 2.5, -3, 12, 70, DAY], [20, 5, 1, 2, 1, 1])[0]
            ),
        )
        rows.append(row | {name: None for name in BET_FIELDS if rng.random() < 0.03})
    rows += [
        bet(20 * HOUR + 7 * step, player_id="robot", file_id=500, event_id=step)
        for step in range(40)
    ]
    rows += [
        bet(2 * HOUR + 1_800 * step, player_id="marathon", file_id=501)
        for step in range(12)
    ]
    rows += [
        bet(-DAY + 500, player_id="53", game_name="keno-demo"),
        bet(900, player_id="53", game_name="keno"),
    ]
    rows += [bet(602, player_id="20", bet=0.5)] * 60 + rng.sample(rows, 80)
    redelivered = [row for row in rows if row["file_id"] < 6]
    rows += [
        row | {"file_id": row["file_id"] + 1_000, "arrived_at": at(DAY + 5_000)}
        for row in redelivered
    ]
    return rows + [bet(None) | dict.fromkeys(BET_FIELDS)]


def _maybe_corrupt_line(rng: random.Random, line: str) -> str:
    """Corrupt about 10% of lines with a simulated writer error, such as truncation or a wrong type."""
    corrupted_lines = [
        line[: rng.randrange(1, len(line))],
        "",
        "WARN writer restarted",
        "{}",
        line.replace('"bet": ', '"bet": "1.5", "stake": '),
        line.replace('"country": ', '"country": 33, "land": '),
        line.replace('"event_time": "2025', '"event_time": "soon", "was": "2025'),
        line.replace(
            "{", '{"client": {"bet": [1, null]}, "vip": true, "note": null, ', 1
        ),
    ]
    return rng.choice(corrupted_lines) if len(line) > 2 and rng.random() < 0.1 else line


def _generate_edge_case_staging(rng: random.Random, with_games: bool) -> list[dict]:
    rows = []
    for line_no in range(300 if with_games else 70):
        start = at(rng.choice([-DAY, 0]) + 5 * rng.randint(-10, 10))
        tz = timezone(timedelta(hours=rng.choice([0, 3, -6])))
        bounds = {
            "start": start,
            "end": start + timedelta(seconds=rng.choice([5] * 9 + [10])),
        }
        fields = {
            "event_time": f"{start + timedelta(seconds=rng.choice([-1, 20, 20, 90])):%Y-%m-%d %H:%M:%S}"
        }
        if with_games:
            amount = float(rng.randint(1, 3))
            fields |= {
                "game_name": rng.choice(["poker", "faro"]),
                "profit": amount,
                "bet_count": 2,
            }
            fields |= {
                "total_bet": amount,
                "max_bet": amount,
                "min_bet": -amount,
                "win_count": 0,
            }
        else:
            fields["profit_total"] = float(rng.randint(2, 5))
        fields = {name: value for name, value in fields.items() if rng.random() > 0.1}
        window = {
            name: time.astimezone(tz).isoformat()
            for name, time in bounds.items()
            if rng.random() > 0.03
        }
        line = _maybe_corrupt_line(rng, json.dumps({"prev_window": window, **fields}))
        rows.append(
            {"file_name": f"part-{line_no % 4}.json", "line_no": line_no, "line": line}
        )
    return rows


def _to_records(table_name: str, *rows: tuple) -> list[dict]:
    return [dict(zip(SCHEMAS[table_name], row)) for row in rows]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    bets = _generate_edge_case_bets(rng)
    feed_bets = rng.sample(bets, 300) + _generate_edge_case_bets(rng)[:900]
    lines = [
        (
            f"{row['file_id']}.txt",
            line_no,
            row["arrived_at"],
            _maybe_corrupt_line(rng, to_feed_line(row)),
        )
        for line_no, row in enumerate(feed_bets)
    ]
    stat_lines = _generate_edge_case_staging(rng, with_games=True)
    total_lines = _generate_edge_case_staging(rng, with_games=False)
    account_choices = (
        _PLAYERS[:-2],
        [None, at(-9 * DAY), at(0), at(0), at(600), at(HOUR + 3), at(DAY)],
        ["FR", "US", None],
        ["active", "active", "suspended", "self_excluded", "closed", None],
    )
    accounts = [
        (change_id, *map(rng.choice, account_choices))
        for change_id in rng.sample(range(100), 40)
    ]
    review_choices = (
        [*_PLAYERS, "robot", "absent"],
        [at(3 * DAY), at(4 * DAY)],
        ["fraud", "clear", None],
    )
    reviews = [(review_id, *map(rng.choice, review_choices)) for review_id in range(30)]
    return {
        "bets": bets,
        "bet_lines": _to_records("bet_lines", *lines),
        "game_stat_lines": stat_lines,
        "window_total_lines": total_lines,
        "player_accounts": _to_records("player_accounts", *accounts),
        "player_reviews": _to_records("player_reviews", *reviews),
        "games": _to_records(
            "games",
            ("poker", "cards", 1.0, 50.0, 0.95),
            ("faro", None, None, 1.0, None),
            ("星", "reels", 1.5, None, 9.0),
            ("never played", "dice", 1.0, 2.0, 0.9),
        ),
        "fx_rates": _to_records(
            "fx_rates",
            (1, "EUR", at(-9 * DAY), 1.1),
            (5, "EUR", at(600), 1.2),
            (3, "EUR", at(600), 1.3),
            (6, "EUR", at(HOUR), 0.0),
            (7, "GBP", at(0), 0.8),
            (8, "GBP", at(2 * HOUR), None),
            (9, "USD", at(0), 2.0),
        ),
    }
