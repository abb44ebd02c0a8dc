"""Tests that compare sketch-based estimates with exact results."""

import math
import random
from collections import defaultdict

import pytest

from stakewatch.operators import sketches
from stakewatch.plans import detection, games, players
from stakewatch.plans.common_sql import (
    ATTRIBUTED_BETS,
    TIMESTAMPED_BETS,
    convert_to_usd,
    aggregate_player_windows,
)
from stakewatch.plans.detection_sql import SUSPICIOUS_ACTIVITY_JOB
from tests.builders import DAY, bet, frame
from tests.compare import run_sql


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, query):
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def assert_near_rank(estimate, sorted_values, quantile, rank_tolerance):
    """Assert that ``estimate`` is in ``sorted_values``, within ``max(1, rank_tolerance)`` ranks of the exact quantile."""
    ranks = [
        rank
        for rank, value in enumerate(sorted_values, 1)
        if math.isclose(value, estimate, rel_tol=1e-12)
    ]
    assert min(
        abs(rank - math.ceil(round(quantile * len(sorted_values), 9))) for rank in ranks
    ) <= max(1, rank_tolerance)


def test_country_estimates_are_within_tolerance_and_multi_country_flag_is_exact(
    spark, data_dir
):
    estimated = detection.approx_player_countries(spark, data_dir)
    estimated = estimated.selectExpr(
        "player_id", "unix_seconds(window_start)", *estimated.columns[2:]
    ).collect()
    columns = (
        "player_id, epoch(window_start), row_count, bets_made_from_countries_count"
    )
    expected = exact(
        data_dir, f"SELECT {columns} FROM {aggregate_player_windows(TIMESTAMPED_BETS)}"
    )
    expected = {(player, start): rest for player, start, *rest in expected}
    assert len(estimated) == len(expected)
    within_tolerance = []
    for player, start, row_count, estimate, is_multi_country in estimated:
        expected_row_count, country_count = expected[player, start]
        assert (row_count, is_multi_country) == (expected_row_count, country_count > 1)
        assert abs(estimate - country_count) <= (
            max(2, 0.2 * country_count) if is_multi_country else 0
        )
        within_tolerance += (
            [abs(estimate - country_count) <= 0.1 * country_count]
            if is_multi_country
            else []
        )
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_country_estimate_ignores_duplicates_and_row_order(spark):
    rows = [bet(country=f"place {i}") for i in range(3_000)]
    shuffled = random.Random(0).sample(rows * 2, 6_000)
    first, second = (
        sketches.estimate_country_counts(frame(spark, bets)).first()[3]
        for bets in (rows, shuffled)
    )
    assert first == second == pytest.approx(3_000, rel=0.1)


def test_sketch_detector_has_high_recall_and_no_false_positives(spark, sample_dir):
    alerts_df = detection.suspicious_activity_estimated(spark, sample_dir)
    actual = set(
        map(
            tuple,
            alerts_df.selectExpr("player_id", "unix_seconds(window_start)").collect(),
        )
    )
    expected = set(
        exact(
            sample_dir,
            f"SELECT player_id, epoch(window_start) FROM ({SUSPICIOUS_ACTIVITY_JOB})",
        )
    )
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected)


def test_daily_and_weekly_active_player_estimates_are_within_tolerance(spark, data_dir):
    expected = exact(
        data_dir,
        f"""WITH days AS (
            SELECT game_name, event_time::DATE AS bet_day, player_id, count(*) AS n FROM {ATTRIBUTED_BETS} GROUP BY ALL
        )
        SELECT d.game_name, d.bet_day, sum(n) FILTER (p.bet_day = d.bet_day)::BIGINT,
            count(*) FILTER (p.bet_day = d.bet_day), count(DISTINCT player_id)
        FROM (SELECT DISTINCT game_name, bet_day FROM days) d
        JOIN days p ON d.game_name IS NOT DISTINCT FROM p.game_name AND p.bet_day BETWEEN d.bet_day - 6 AND d.bet_day
        GROUP BY ALL""",
    )
    estimated = {
        (game, day): rest
        for game, day, *rest in games.approx_active_players(spark, data_dir).collect()
    }
    assert len(estimated) == len(expected)
    for game, day, row_count, *player_counts in expected:
        assert estimated[game, day][0] == row_count
        assert estimated[game, day][1:] == pytest.approx(player_counts, rel=0.05, abs=1)


def test_weekly_active_players_counts_distinct_players_over_calendar_days(spark):
    rows = [
        bet(0, player_id=""),
        bet(6 * DAY, player_id=""),
        bet(6 * DAY, player_id="b"),
        bet(13 * DAY, player_id="c"),
    ]
    active_df = sketches.estimate_active_players(
        sketches.build_daily_player_sketches(frame(spark, rows))
    ).orderBy("bet_day")
    assert [(row.day_players, row.week_players) for row in active_df.collect()] == [
        (1, 1),
        (2, 2),
        (1, 1),
    ]


def test_amount_quantiles_are_within_rank_tolerance(spark, data_dir):
    amounts = defaultdict(list)
    for measure in ("bet", "win"):
        query = f"SELECT game_name, {measure} FROM {convert_to_usd('bets')} WHERE {measure} IS NOT NULL ORDER BY 2"
        for game, amount in exact(data_dir, query):
            amounts[game, measure].append(amount)
    estimated = games.approx_stake_quantiles(spark, data_dir).collect()
    assert len(estimated) == 3 * len(amounts)
    for game, measure, percentile, count, estimate in estimated:
        assert count == len(amounts[game, measure])
        assert_near_rank(
            estimate, amounts[game, measure], percentile / 100, count / 200
        )


def test_rule_thresholds_are_within_rank_tolerance(spark, data_dir):
    estimated = detection.approx_rule_limits(spark, data_dir).collect()
    assert len(estimated) == 6
    for rule, metric in (("ratio", "win_bet_ratio"), ("online", "online_time_secs")):
        query = f"SELECT {metric} FROM {aggregate_player_windows(TIMESTAMPED_BETS)} WHERE {metric} IS NOT NULL ORDER BY 1"
        values = [value for (value,) in exact(data_dir, query)]
        for _, per_mille, count, threshold in (
            row for row in estimated if row.rule_name == rule
        ):
            assert count == len(values)
            assert_near_rank(threshold, values, 1 - per_mille / 1_000, count / 5_000)


def test_finds_all_heavy_hitters_across_batches(spark, data_dir):
    counts = exact(
        data_dir,
        f"SELECT event_time::DATE, player_id, count(*) FROM {ATTRIBUTED_BETS} GROUP BY ALL",
    )
    daily_totals = defaultdict(int)
    for day, _, row_count in counts:
        daily_totals[day] += row_count
    heavy_hitters = {
        (day, player): rest
        for day, player, *rest in players.approx_heavy_players(
            spark, data_dir
        ).collect()
    }
    assert heavy_hitters
    for day, player, row_count in counts:
        if (day, player) in heavy_hitters:
            assert row_count >= 0.005 * daily_totals[day]
            assert heavy_hitters[day, player] == [
                pytest.approx(row_count, abs=0.005 * daily_totals[day]),
                daily_totals[day],
            ]
        else:
            assert row_count < 0.01 * daily_totals[day]
