"""Tests for the game report and its persisted tables, using hand-computed expected values."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stakewatch.functions.clock import flatten_window
from stakewatch.functions.money import EUR_AND_USD
from stakewatch.operators import report, revised_report
from stakewatch.plans.detection import suspicious_activity_backfill
from stakewatch.plans.reporting import game_report_backfill
from stakewatch.schemas import MEASURE_FIELDS
from stakewatch.sources.generator import generate_random_bets
from stakewatch.sources.stored import read_current
from tests.builders import DAY, at, bet, frame, secs_of, write_tables


def collect_by_game(df):
    return {row.game_name: row for row in df.collect()}


def test_converts_currency_before_summing(spark):
    row = report.build_game_report(frame(spark, [bet(bet=186.51, win=6.4)])).first()
    assert (row.total_bet, row.total_win, row.profit) == (
        169.55454545454543,
        5.818181818181818,
        -163.73636363636362,
    )


def test_game_without_eur_bets_has_row_with_null_measures(spark):
    bets = frame(
        spark,
        [bet(bet=11.0, win=22.0), bet(game_name="faro", currency_code="USD", win=4.0)],
    )
    faro = collect_by_game(report.build_game_report(bets))["faro"]
    assert {name: faro[name] for name in MEASURE_FIELDS if faro[name] is not None} == {
        "bet_count": 0,
        "win_count": 0,
    }
    assert faro.profit_total == pytest.approx(10)
    assert collect_by_game(report.build_game_report(bets, EUR_AND_USD))[
        "faro"
    ].profit_total == pytest.approx(4)


def test_rows_with_null_amount_count_toward_totals_but_not_profit(spark):
    bets = frame(
        spark, [bet(bet=1.1, win=3.3), bet(bet=11.0, win=None), bet(bet=None, win=-1.1)]
    )
    row = report.build_game_report(bets).first()
    assert (
        row.profit,
        row.total_bet,
        row.total_win,
        row.min_win,
        row.avg_bet,
    ) == pytest.approx((2, 11, 2, -1, 5.5))
    assert (row.bet_count, row.win_count) == (2, 2)


def test_report_totals_match_window_totals_computed_from_bets(spark):
    bets = generate_random_bets(spark, 3_000)
    totals = {
        row.window.start: row.profit_total
        for row in report.window_totals(bets).collect()
    }
    for row in report.build_game_report(bets).collect():
        assert row.profit_total == pytest.approx(totals[row.window_start])
        assert (
            row.bet_count == 0
            or row.min_bet - 1e-9 <= row.avg_bet <= row.max_bet + 1e-9
        )


def test_joining_stored_stats_and_totals_matches_report(spark):
    bets = frame(
        spark,
        [bet(0, bet=1.1), bet(1, bet=2.2, game_name=None), bet(5, currency_code="USD")],
    )
    stats_df = flatten_window(report.game_stats(bets)).withColumn(
        "event_time", F.lit(at(20))
    )
    totals_df = flatten_window(report.window_totals(bets)).withColumn(
        "event_time", F.lit(at(99))
    )
    joined_df = report.join_window_totals(stats_df, totals_df)
    assert set(joined_df.drop("event_time").collect()) == set(
        report.build_game_report(bets).collect()
    )
    assert {secs_of(row.event_time) for row in joined_df.collect()} == {20}


@pytest.mark.parametrize(
    "backfill", [game_report_backfill, suspicious_activity_backfill]
)
def test_backfill_overwrites_previous_output(spark, tmp_path_factory, backfill):
    output_dir = str(tmp_path_factory.mktemp("table"))
    old_data_dir = write_tables(
        tmp_path_factory.mktemp("before"),
        {"bets": [bet(0, win=9.0), bet(DAY, win=9.0)]},
    )
    new_data_dir = write_tables(
        tmp_path_factory.mktemp("after"), {"bets": [bet(10, win=9.0)]}
    )
    assert backfill(spark, old_data_dir, output_dir).count() == 2
    assert backfill(spark, new_data_dir, output_dir).count() == 1
    assert read_current(spark, output_dir).count() == 1


@pytest.mark.parametrize("fold_every", [1, 2, 10])
def test_merging_deliveries_is_idempotent_and_order_independent(
    spark, tmp_path, fold_every
):
    first = [bet(0, bet=1.1), bet(0, game_name=None)]
    second = [bet(1, bet=3.3, arrived_at=at(DAY)), bet(DAY)]
    for delivery in (second, first, second, first + second):
        revised_report.merge_delivery(frame(spark, delivery), str(tmp_path), fold_every)
    stored_df = revised_report.read_report(spark, str(tmp_path))
    assert stored_df.count() == 3
    revised_row = collect_by_game(stored_df.filter("bet_day = '2025-03-15'"))["poker"]
    assert (
        revised_row.bet_count,
        revised_row.avg_bet,
        revised_row.max_bet,
    ) == pytest.approx((2, 2, 3))
    assert [day.day for day in revised_row.delivered_on] == [15, 16]


def test_late_bet_writes_one_row_and_interrupted_compaction_does_not_double_count(
    spark, tmp_path
):
    revised_report.merge_delivery(
        frame(spark, [bet(5 * step) for step in range(300)]),
        str(tmp_path),
        fold_every=1,
    )
    # Simulate a crash after compaction but before its completion marker is written.
    (tmp_path / "_folded" / "delivery=2025-03-15").rmdir()
    files_before = set(tmp_path.rglob("*.parquet"))
    revised_report.merge_delivery(
        frame(spark, [bet(0, arrived_at=at(DAY))]), str(tmp_path)
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.rglob("*.parquet")) - files_before
        )
        == 1
    )
    assert revised_report.read_report(spark, str(tmp_path)).agg(
        F.count("*"), F.sum("bet_count")
    ).first() == (300, 301)


def test_corrections_cover_all_games_in_windows_with_late_bets(spark):
    on_time_bets = [bet(0, bet=1.1), bet(0, bet=2.2, game_name="faro"), bet(5)]
    late_bets = [bet(1, bet=3.3), bet(2, bet=1.1, game_name=None), bet(10, bet=1.1)]
    rows = report.corrections(
        flatten_window(report.game_stats(frame(spark, on_time_bets))),
        frame(spark, late_bets),
    ).collect()
    actual = {
        (secs_of(r.window_start), r.game_name): (
            r.bet_count,
            round(r.profit_total),
            r.is_revised,
        )
        for r in rows
    }
    assert actual == {
        (0, "poker"): (2, -7, True),
        (0, "faro"): (1, -7, False),
        (0, None): (1, -7, True),
        (10, "poker"): (1, -1, True),
    }
