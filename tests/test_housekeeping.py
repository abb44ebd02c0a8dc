"""Tests for landed-file compaction, closed-account erasure and distribution drift. All rows are synthetic."""

import hashlib
from datetime import date

import pyarrow.parquet as pq
import pytest

from stakewatch.operators import drift, housekeeping
from stakewatch.sources.stored import read_current, replace_table
from tests.builders import DAY, at, bet, frame, settings


def lines(spark, file_name, *texts, secs=0):
    rows = [
        {
            "file_name": file_name,
            "line_no": 10 * i,
            "arrived_at": at(secs + i),
            "line": text,
        }
        for i, text in enumerate(texts)
    ]
    return frame(spark, rows[::-1], "bet_lines")


def test_compaction_rerun_archives_only_new_files(spark, tmp_path):
    first_df = lines(spark, "a", "é ", "", "x", secs=-1)
    second_df = lines(spark, "b", *["y"] * 5)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        for landed_df in (
            first_df,
            first_df.union(second_df),
            first_df.union(second_df),
        ):
            manifest = housekeeping.compact_landed(
                landed_df, str(tmp_path), lines_per_file=2
            )
    assert sorted(map(tuple, manifest.collect())) == [
        (
            "a",
            date(2025, 3, 14),
            3,
            7,
            hashlib.sha256("é \n\nx\n".encode()).hexdigest(),
        ),
        ("b", date(2025, 3, 15), 5, 10, hashlib.sha256(b"y\n" * 5).hexdigest()),
    ]
    assert len(list(tmp_path.glob("run-*"))) == 2
    assert len(list(tmp_path.glob("run-*/lines/arrival_day=2025-03-15/*.parquet"))) == 3


def test_archive_that_fails_verification_is_not_published(spark, tmp_path, monkeypatch):
    join_totals = housekeeping.join_totals
    monkeypatch.setattr(
        housekeeping,
        "join_totals",
        lambda *args: join_totals(*args).filter("line != 'lost'"),
    )
    with pytest.raises(housekeeping.VerificationError):
        housekeeping.compact_landed(lines(spark, "a", "kept", "lost"), str(tmp_path))
    assert housekeeping.read_manifest(spark, str(tmp_path)).isEmpty()


def test_erases_only_closed_accounts_not_marked_as_fraud(spark, tmp_path):
    changes = [
        ("closed", 1, "closed"),
        (" reopened", 2, "active"),
        ("reopened", 1, "closed"),
        ("undated", None, "closed"),
    ]
    changes += [
        ("fraud", 1, "closed"),
        ("cleared", 1, "active"),
        ("cleared", 1, "closed"),
    ]
    accounts = [
        {
            "change_id": i,
            "player_id": player,
            "changed_at": secs and at(secs),
            "status": status,
        }
        for i, (player, secs, status) in enumerate(changes)
    ]
    verdicts = [
        ("fraud ", "fraud"),
        ("fraud", None),
        ("cleared", "fraud"),
        ("cleared", "clear"),
    ]
    reviews = [
        {"review_id": n, "player_id": p, "reviewed_at": at(0), "verdict": v}
        for n, (p, v) in enumerate(verdicts)
    ]
    players_to_erase = housekeeping.find_players_to_erase(
        frame(spark, accounts, "player_accounts"),
        frame(spark, reviews, "player_reviews"),
    )
    player_ids = [" closed ", "closed", "cleared", "reopened", "undated", "fraud", None]
    bets = frame(
        spark,
        [
            bet(None if i == 1 else 0, event_id=i, player_id=player)
            for i, player in enumerate(player_ids)
        ],
    )
    for _ in range(2):
        result_df = housekeeping.erase_players(bets, players_to_erase, str(tmp_path))
    actual = [
        (row.player_id, row.country, row.erased, row.bet)
        for row in result_df.orderBy("event_id").collect()
    ]
    assert actual == [(None, None, True, 10.0)] * 3 + [
        (player, "FR", False, 10.0) for player in player_ids[3:]
    ]
    audit_df = spark.read.json(str(tmp_path / "audit")).select(
        "erased_players", "erased_rows", "rows"
    )
    assert list(map(tuple, audit_df.collect())) == [(2, 3, 7)] * 2


def test_failed_erasure_is_not_published_and_audit_lists_superseded_folders(
    spark, tmp_path, monkeypatch
):
    bets = frame(spark, [bet(player_id=player) for player in "abc"])
    root = str(tmp_path)
    housekeeping.erase_players(bets, bets.filter("player_id = 'a'"), root)
    with monkeypatch.context() as patch:
        patch.setattr(
            housekeeping,
            "replace_table",
            lambda df, *a, **k: replace_table(df.limit(2), *a, **k),
        )
        with pytest.raises(housekeeping.VerificationError):
            housekeeping.erase_players(bets, bets, root)
    assert {row.player_id for row in read_current(spark, f"{root}/bets").collect()} == {
        None,
        "b",
        "c",
    }

    housekeeping.erase_players(bets, bets.filter("player_id < 'c'"), root)
    first_audit, second_audit = (
        spark.read.json(f"{root}/audit").orderBy("erased_players").collect()
    )
    players_by_file = {
        file: pq.ParquetFile(file).read()["player_id"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    }
    folders_with_b = {
        str(file.parent)
        for file, player_ids in players_by_file.items()
        if "b" in player_ids
    }
    assert first_audit.superseded_folders == []
    assert folders_with_b and folders_with_b <= set(second_audit.superseded_folders)


def test_drift_baseline_is_exactly_the_previous_seven_days(spark):
    def make_daily_bets(day_offset, stakes, **fields):
        return [
            bet(day_offset * DAY, bet=stake, currency_code="USD", win=None, **fields)
            for stake in stakes
        ]

    bets = (
        make_daily_bets(0, [99.0])
        + make_daily_bets(1, [1.0, 2.0, 3.0, 4.0])
        + make_daily_bets(8, [2.0])
        + make_daily_bets(8, [5.0], country="US")
    )
    rows = (
        drift.compute_distribution_drift(frame(spark, bets))
        .filter("bet_day = '2025-03-23'")
        .collect()
    )
    assert {row.field_name: tuple(row[2:]) for row in rows} == {
        "bet": (2, 2, 4, 0.5),
        "win": (2, 0, 0, None),
        "online_time_secs": (2, 2, 4, 0.0),
        "game_name": (2, 2, 4, 0.0),
        "country": (2, 2, 4, 0.5),
        "currency_code": (2, 2, 4, 0.0),
    }
