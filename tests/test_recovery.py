"""Tests for recovering state from a stopped detector, report or cooldown query."""

import random

import pytest

from stakewatch.operators.detector import (
    CountryCountMethod,
    Rule,
    aggregate_player_windows,
)
from stakewatch.operators.report import build_game_report
from stakewatch.streaming.cooldown import cooldown_job
from stakewatch.streaming.detector import detector_job, flag_stream
from stakewatch.streaming.recovery import (
    recover_suppressed_alerts,
    recover_report,
    recover_windows,
)
from tests.builders import bet, frame, secs_of
from tests.streams import StreamHarness, win


@pytest.fixture
def bench(spark, tmp_path):
    """Return a harness with no Spark config overrides, since recovery must apply its own."""
    return StreamHarness(spark, tmp_path)


def collect_recovered_windows(bench):
    rows = recover_windows(bench.spark, bench.state, str(bench.root / "open")).collect()
    return {(row.player_id, secs_of(row.window_start)): tuple(row[3:]) for row in rows}


def test_recovers_open_windows_from_state_only_and_leaves_checkpoint_resumable(bench):
    def read_checkpoint_files():
        # Skip snapshot files, which Spark may write in the background at any time.
        files = (file for file in (bench.root / "state").rglob("*") if file.is_file())
        return {
            file: file.read_bytes()
            for file in files
            if "zip" not in file.name and "sst" not in file.name
        }

    multi_country_bets = [
        bet(97, player_id="8", country=f"land {i}", bet=None, win=None)
        for i in range(300)
    ]
    unattributed_bet = bet(
        100, player_id=None, country=None, currency_code="USD", online_time_secs=18_001
    )
    job = detector_job(bench.bets, bench.state, bench.output)
    bench.run(
        job,
        [win(94), bet(95, win=2.2)],
        [*multi_country_bets, unattributed_bet, bet(99, bet=0.0)],
    )
    for file in bench.folder.iterdir():
        file.write_text("")
    files_before = read_checkpoint_files()
    assert collect_recovered_windows(bench) == {
        ("7", 95): (1, 2.0, 10.0, 0, 0.2, [" win_bet_ratio"]),
        ("8", 95): (300, None, None, 0, None, ["bet_multiple_countries"]),
        (None, 100): (0, None, 10.0, 18_001, None, ["online_5h"]),
    }
    assert read_checkpoint_files() == files_before

    bench.run(job, [bet(500)])
    assert bench.rows("window_start") == [(90,), (95,), (95,), (100,)]
    assert collect_recovered_windows(bench) == {("7", 500): (1, 0.0, 10.0, 0, 0.0, [])}


def test_missing_checkpoint_raises_but_empty_state_returns_no_rows(bench):
    with pytest.raises(FileNotFoundError):
        collect_recovered_windows(bench)
    bench.run(detector_job(bench.bets, bench.state))
    assert collect_recovered_windows(bench) == {}


def test_recovered_approximate_country_counts_match_detector(bench):
    bets = [
        bet(player_id=str(count), country=f"land {i}")
        for count in (1, 2, 40, 300)
        for i in range(count)
    ]
    bets.append(bet(player_id="0", country=None))
    bench.run(
        detector_job(bench.bets, bench.state, countries=CountryCountMethod.ESTIMATED),
        bets,
    )
    expected = aggregate_player_windows(
        frame(bench.spark, bets), countries=CountryCountMethod.ESTIMATED
    ).collect()
    assert {key: row[:3] for key, row in collect_recovered_windows(bench).items()} == {
        (row[0], 0): row[2:5] for row in expected
    }


def test_rejects_incompatible_state_schema(bench):
    rules = [Rule("busy", "many_bets", "row_count", 20)]
    bench.run(detector_job(bench.bets, bench.state, rules=rules), [bet(0)])
    with pytest.raises(ValueError, match="standard figures"):
        collect_recovered_windows(bench)


def owed(bench, emitted=None):
    return recover_report(bench.spark, bench.state, str(bench.root / "owed"), emitted)


def test_every_alert_is_sent_or_counted_in_a_notification_or_still_suppressed(bench):
    def collect_suppressed_alerts():
        rows = recover_suppressed_alerts(
            bench.spark, bench.state, str(bench.root / "withheld")
        ).collect()
        return sorted(
            (row.player_id, secs_of(row.quiet_until), row.held_back) for row in rows
        )

    job = cooldown_job(flag_stream(bench.bets), bench.state, bench.output, buckets=2)
    assert collect_suppressed_alerts() == []
    times_by_player = {
        "7": [0, 5, 300, 305, 310],
        "8": [10, 20],
        "9": [15],
        "10": [0, 5, 400],
    }
    bench.run(
        job,
        [
            *(
                win(secs, player_id=player)
                for player, times in times_by_player.items()
                for secs in times
            ),
            bet(900),
        ],
    )
    assert collect_suppressed_alerts() == [("7", 600, 2), ("8", 310, 1)]
    assert sum(1 + suppressed for (suppressed,) in bench.rows("held_back")) + 3 == sum(
        map(len, times_by_player.values())
    )

    bench.run(job, [win(1_000, player_id="8"), bet(2_000)])
    assert collect_suppressed_alerts() == [("7", 600, 2)]
    assert bench.rows("window_start", "held_back")[-1] == (1_000, 1)
