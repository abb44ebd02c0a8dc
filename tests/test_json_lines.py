"""Tests for reading and writing the JSON Lines feed. All lines, valid and malformed, are synthetic."""

import json

import pytest

from stakewatch.operators import delivery, ingest
from stakewatch.schemas import BET_FIELDS, STAGED_WINDOW_TOTAL_SCHEMA
from stakewatch.sources.json_lines import parse_lines, read_json, read_lines, write_feed
from stakewatch.sources.stored import read_current
from tests.builders import at, bet, to_feed_line, frame, secs_of, settings

MIDNIGHT = at(0).timestamp()

# Raw line -> (expected status, expected non-null fields), with timestamps in epoch seconds.
LINES = {
    '{"event_id": 1, "bet": 2, "player_id": 12}': (
        "ok",
        {"event_id": 1, "bet": 2.0, "player_id": "12"},
    ),
    ' { "player_id" : "guest-1", "win": -1.5e2 } ': (
        "ok",
        {"player_id": "guest-1", "win": -150.0},
    ),
    '{"player_id": 12345678901234567890}': (
        "ok",
        {"player_id": "12345678901234567890"},
    ),
    '{"game_name": "a\\"\\u00e9 ", "country": ""}': (
        "ok",
        {"game_name": 'a"é ', "country": ""},
    ),
    '{"event_time": "2025-03-15 00:00:07"}': ("ok", {"event_time": MIDNIGHT + 7}),
    '{"event_time": "2025-03-15T03:00:00.000+03:00"}': ("ok", {"event_time": MIDNIGHT}),
    '{"event_time": "2025-03-15T00:00:00Z"}': ("ok", {"event_time": MIDNIGHT}),
    '{"event_time": "2025-03-15T01:00+01:00"}': ("ok", {"event_time": MIDNIGHT}),
    '{"Bet": 1, "client": {"bet": 2}, "country": null, "win": null}': ("ok", {}),
    "{}": ("ok", {}),
    '{"bet": "7.5", "win": 1}': ("mistyped", {"win": 1.0}),
    '{"bet": "NaN"}': ("mistyped", {}),
    '{"bet": ""}': ("mistyped", {}),
    '{"win": true}': ("mistyped", {}),
    '{"win": {"amount": 1}, "event_id": 2}': ("mistyped", {"event_id": 2}),
    '{"online_time_secs": 12.5, "event_id": 3}': ("mistyped", {"event_id": 3}),
    '{"country": 33, "game_name": "33"}': ("mistyped", {"game_name": "33"}),
    '{"player_id": 1.5}': ("mistyped", {}),
    '{"player_id": 12.0}': ("mistyped", {}),
    '{"player_id": 1234567890.0}': ("mistyped", {}),
    '{"event_time": "2025-02-30 00:00:00"}': ("mistyped", {}),
    '{"event_time": "14/03/2025 00:05"}': ("mistyped", {}),
    '{"event_time": "2025"}': ("mistyped", {}),
    '{"event_time": ""}': ("mistyped", {}),
    '{"event_time": 1741996800}': ("mistyped", {}),
    '{"event_id": 4, "bet": "x", "game_name": "pok': ("broken", {}),
    '{"event_id": 5, "bet": 1.5': ("broken", {}),
    "{'event_id': 6}": ("broken", {}),
    "WARN writer {7} restarted": ("broken", {}),
    "null": ("broken", {}),
    "  ": ("broken", {}),
    "": ("broken", {}),
}


def non_null_fields(row):
    fields = {name: row[name] for name in BET_FIELDS if row[name] is not None}
    return {
        name: value.timestamp() if name == "event_time" else value
        for name, value in fields.items()
    }


def make_bet_lines_df(spark, lines):
    rows = [
        {"file_name": "a.txt", "line_no": n, "arrived_at": at(n), "line": line}
        for n, line in enumerate(lines, 1)
    ]
    return frame(spark, rows, "bet_lines")


def test_parse_lines_enforces_strict_types(spark):
    parsed = parse_lines(make_bet_lines_df(spark, LINES)).collect()
    assert {row.line: (row.status, non_null_fields(row)) for row in parsed} == LINES


def test_read_json_matches_parse_lines_for_any_file_extension(spark, tmp_path):
    (tmp_path / "feed.anything").write_text("\n".join(LINES), encoding="utf-8")
    actual = [non_null_fields(row) for row in read_json(spark, str(tmp_path)).collect()]
    assert [fields for fields in actual if fields] == [
        fields for _, fields in LINES.values() if fields
    ]


def test_nested_window_bounds_are_parsed_as_timestamps(spark):
    line = '{"prev_window": {"start": "2025-03-15T03:00:05.000+03:00", "end": "never"}, "profit_total": -907.3}'
    row = parse_lines(
        make_bet_lines_df(spark, [line]), STAGED_WINDOW_TOTAL_SCHEMA
    ).first()
    assert (secs_of(row.prev_window.start), row.prev_window.end, row.profit_total) == (
        5,
        None,
        -907.3,
    )


def test_load_quarantines_invalid_lines_with_file_name_and_line_number(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text('{"bet": 1}\r\n\n{"bet": "x", "win": 2}\n')
    (tmp_path / "in" / "b.txt").write_text("junk")
    bets, quarantine = ingest.load_lines(
        read_lines(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    assert sorted((row.line_no, row.bet, row.win) for row in bets.collect()) == [
        (1, 1.0, None),
        (3, None, 2.0),
    ]
    assert sorted(map(tuple, quarantine.collect())) == [
        ("a.txt", 2, "broken", ""),
        ("a.txt", 3, "mistyped", '{"bet": "x", "win": 2}'),
        ("b.txt", 1, "broken", "junk"),
    ]
    assert read_current(spark, str(tmp_path / "out"), only=["quarantine"]).count() == 3


def test_exported_bets_match_feed_format_and_round_trip(spark, tmp_path):
    rows = [
        bet(61, bet=0.1 + 0.2, game_name='星 "x"\n', country=" fr"),
        bet(None, bet=None),
    ]
    write_feed(frame(spark, rows), str(tmp_path / "feed"))
    lines = [
        line
        for part in sorted(tmp_path.glob("feed/part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]
    assert [json.loads(line) for line in lines] == [
        json.loads(to_feed_line(row)) for row in rows
    ]
    assert (
        read_json(spark, str(tmp_path / "feed"))
        .exceptAll(frame(spark, rows).select(*BET_FIELDS))
        .isEmpty()
    )


@pytest.mark.parametrize("player", ["guest-1", " 12", "12\n", "-1", "1" * 19, "١٢", ""])
def test_export_omits_player_ids_that_are_not_plain_integers(spark, tmp_path, player):
    write_feed(frame(spark, [bet(player_id=player)]), str(tmp_path / "feed"))
    assert read_json(spark, str(tmp_path / "feed")).first().player_id is None


def test_schema_drift_reports_raw_json_types_and_counts_empty_objects(spark):
    objects = [
        '{"bet": "1", "x": [1], "y": {"bet": 1}}',
        '{"bet": 1.5, "x": null, "y": false}',
        "{}",
        '{"bet": 2}',
    ]
    drift_df = delivery.profile_schema_drift(
        make_bet_lines_df(spark, [*objects, '{"bet": 1', "3"])
    )
    actual = {
        (row.field_name, row.json_type): row.line_share for row in drift_df.collect()
    }
    seen_once = [
        ("bet", "string"),
        ("x", "array"),
        ("y", "object"),
        ("x", "null"),
        ("y", "boolean"),
    ]
    assert actual == {("bet", "number"): 0.5, **dict.fromkeys(seen_once, 0.25)}


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    texts = [f"line\r{i}" if i % 7 else "" for i in range(500)]
    (tmp_path / "large.txt").write_bytes("\r\n".join(texts).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = read_lines(spark, str(tmp_path)).select("line_no", "line").collect()
    assert sorted(map(tuple, lines)) == list(enumerate(texts, 1))
