"""Tests that clock skew and configuration changes do not corrupt streaming state."""

import os

import pytest

from stakewatch.cli import main
from stakewatch.operators.lateness import compute_clock_skew_limit_loss
from stakewatch.sources.json_lines import stream_json
from stakewatch.streaming.detector import flag_stream
from stakewatch.streaming.guard import ClockSkewGuard
from stakewatch.streaming.late import BetSourceReader, LateDataAudit
from stakewatch.streaming.sinks import to_table
from tests.builders import DAY, at, bet, to_feed_line, frame, secs_of
from tests.streams import win

# Each file's rows, keyed by arrival time in seconds. The last file is a copy that kept its original modification time.
ROWS_BY_ARRIVAL_SECS = {
    2: [win(0), win(7), win(8), win(365 * DAY), win(None)],
    12: [win(3), win(10)],
    100: [win(99)],
    101: [win(11), win(100)],
    20: [win(50)],
}


def write_file_arriving_at(folder, secs, rows):
    temp_file = folder / ".writing"
    temp_file.write_text("".join(f"{to_feed_line(row)}\n" for row in rows))
    os.utime(temp_file, (at(secs).timestamp(),) * 2)
    temp_file.rename(folder / f"{secs}.txt")


def test_counted_late_and_quarantined_bets_match_batch_prediction(bench):
    guard = ClockSkewGuard(5)
    quarantine_path = str(bench.root / "ahead")
    bets_stream = stream_json(bench.spark, str(bench.folder), origin=True)
    job = [
        to_table(
            flag_stream(guard.trusted(bets_stream)), bench.output, bench.checkpoint
        )
    ]
    audit = LateDataAudit(
        {bench.checkpoint: [BetSourceReader(read=guard.read)]}, str(bench.root / "late")
    )
    for secs, rows in [*ROWS_BY_ARRIVAL_SECS.items(), (200, [bet(200)])]:
        write_file_arriving_at(bench.folder, secs, rows)
        bench.run(job)
    audit.catch_up(bench.spark)
    bench.run(guard.job(bets_stream, bench.state, quarantine_path))

    assert bench.rows("window_start", "row_count") == [
        (0, 2),
        (5, 1),
        (10, 1),
        (95, 1),
        (100, 1),
    ]
    assert [
        secs_of(row.event_time)
        for row in audit.read_ledger(bench.spark, bench.checkpoint).collect()
    ] == [11]
    quarantined = sorted(
        (secs_of(row.event_time), row.file_name)
        for row in bench.spark.read.parquet(quarantine_path).collect()
    )
    assert quarantined == [(8, "2.txt"), (50, "20.txt"), (365 * DAY, "2.txt")]

    archive_df = frame(
        bench.spark,
        [
            row | {"arrived_at": at(secs)}
            for secs, rows in ROWS_BY_ARRIVAL_SECS.items()
            for row in rows
        ],
    )
    assert compute_clock_skew_limit_loss(archive_df, [5, None]).collect() == [
        (5, 10, 3, 1, 4),
        (None, 10, 0, 6, 0),
    ]


def test_detect_command_keeps_alerting_after_far_future_event(bench, monkeypatch):
    monkeypatch.setattr("stakewatch.cli.build_session", lambda _: bench.spark)
    for secs, rows in ((1, [bet(365 * DAY)]), (500, [win(10), win(20), bet(500)])):
        write_file_arriving_at(bench.folder, secs, rows)
        main(
            [
                "detect",
                str(bench.folder),
                "--state",
                bench.state,
                "--output",
                bench.output,
                "--once",
                "--max-lead=0",
            ]
        )
    table_paths = f"{bench.output}/alerts", f"{bench.state}/ahead"
    assert [bench.spark.read.parquet(path).count() for path in table_paths] == [2, 1]


def test_disabled_guard_adds_no_stage_and_negative_limit_raises(bench):
    assert ClockSkewGuard(None).job(bench.bets, bench.state, bench.output) == []
    with pytest.raises(ValueError, match="negative"):
        ClockSkewGuard(-1)
