"""Small synthetic test cases with hand-computed results, covering ties, nulls and boundary values."""

import json
from datetime import date, datetime

from stakewatch.operators import (
    delivery,
    games,
    lateness,
    players,
    staging,
    triage,
    tuning,
)
from stakewatch.operators.detector import get_flagged_windows
from tests.builders import DAY, HOUR, at, bet, frame, secs_of


def collect_sorted_rows(df, *columns):
    def normalize(value):
        return (
            secs_of(value)
            if isinstance(value, datetime)
            else round(value, 6) if isinstance(value, float) else value
        )

    rows = [
        tuple(map(normalize, row))
        for row in df.select(*(columns or df.columns)).collect()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def make_usd_bet(secs, stake=10.0, win=0.0, **fields):
    return bet(secs, bet=stake, win=win, currency_code="USD", **fields)


def table(spark, table_name, columns, *rows):
    return frame(spark, [dict(zip(columns.split(), row)) for row in rows], table_name)


def make_accounts_df(spark, *changes):
    rows = [
        (change_id, player_id, None if secs is None else at(secs), home_country, status)
        for change_id, (player_id, secs, home_country, status) in enumerate(changes)
    ]
    return table(
        spark,
        "player_accounts",
        "change_id player_id changed_at home_country status",
        *rows,
    )


def make_game_stat_lines_df(spark, *records):
    def to_json_line(start, stamp=None, **fields):
        window = {"start": at(start).isoformat(), "end": at(start + 5).isoformat()}
        return json.dumps(
            {
                "prev_window": window,
                "event_time": stamp and at(stamp).isoformat(),
                **fields,
            }
        )

    return table(
        spark,
        "game_stat_lines",
        "file_name line_no line",
        *(("f", n, to_json_line(**record)) for n, record in enumerate(records)),
    )


def test_historical_rates_use_latest_restatement_and_skip_zero_rates(spark):
    rates = [
        (1, "GBP", at(10), 4.0),
        (2, "GBP", at(10), 2.0),
        (3, "GBP", at(20), 0.0),
        (4, "GBP", at(30), 5.0),
    ]
    rates_df = table(
        spark, "fx_rates", "rate_id currency_code valid_from divisor", *rates
    )
    bets = [bet(secs, currency_code="GBP") for secs in (9, 10, 29, 30, 9 * DAY)] + [
        make_usd_bet(0)
    ]
    report_df = games.build_daily_report_at_historical_rates(
        frame(spark, bets), rates_df
    )
    assert collect_sorted_rows(
        report_df, "row_count", "unconverted_rows", "total_bet"
    ) == [(1, 0, 2.0), (5, 1, 22.0)]


def test_payout_baseline_lookback_is_exactly_72_hours(spark):
    bets = [
        make_usd_bet(hour * HOUR, win=win)
        for hour, win in [(0, 90.0), (1, 10.0), (2, 30.0), (73, 100.0)]
    ]
    scores_df = games.score_payout_anomalies(
        frame(spark, bets), min_rows=1, min_hours=2
    )
    assert collect_sorted_rows(
        scores_df,
        "hour_start",
        "baseline_hours",
        "baseline_mean",
        "z_score",
        "anomalous",
    )[-1] == (73 * HOUR, 2, 2.0, 5.656854, True)


def test_running_profit_resets_daily(spark):
    bets = [
        make_usd_bet(0, win=40.0),
        make_usd_bet(5),
        make_usd_bet(6, win=None),
        make_usd_bet(DAY),
    ]
    assert collect_sorted_rows(
        games.running_profit(frame(spark, bets)),
        "window_start",
        "running_profit",
        "peak_profit",
    ) == [(0, 30, 30), (5, 20, 30), (DAY, -10, -10)]


def test_rollup_distinguishes_null_country_from_subtotal(spark):
    rollup_df = games.profit_rollup(
        frame(
            spark,
            [
                make_usd_bet(0, country=None),
                make_usd_bet(0),
                make_usd_bet(0, player_id="8"),
            ],
        )
    )
    assert collect_sorted_rows(
        rollup_df.filter("grain IN ('country', 'all')"),
        "grain",
        "country",
        "row_count",
        "player_count",
    ) == [("all", None, 3, 2), ("country", "FR", 2, 2), ("country", None, 1, 1)]


def test_return_to_player_and_stake_limits_are_inclusive(spark):
    game_rows = [
        ("edge", 1.0, 10.0, 0.9),
        ("high", 11.0, None, 0.9),
        ("idle", 1.0, 2.0, 0.9),
        ("free", 1.0, 9.0, None),
    ]
    games_df = table(
        spark, "games", "game_name min_stake max_stake target_return", *game_rows
    )
    wins = {"edge": 9.5, "high": 9.6, "free": 0.0, "other": 0.0, "idle-demo": 0.0}
    bets_df = frame(
        spark, [make_usd_bet(0, win=win, game_name=name) for name, win in wins.items()]
    )
    assert dict(
        collect_sorted_rows(
            games.check_return_to_player(bets_df, games_df), "game_name", "status"
        )
    ) == {
        "edge": "ok",
        "high": "high",
        "idle": "unplayed",
        "free": "no_target",
        "other": "unlisted",
    }
    assert collect_sorted_rows(
        games.find_stake_limit_breaches(bets_df, games_df),
        "game_name",
        "stake_limit",
        "breach",
    ) == [("free", 9, "above_max"), ("high", 11, "below_min")]


def test_name_matching_normalizes_case_whitespace_and_unicode_form_but_not_accents(
    spark,
):
    names = ["écarté", "ÉCARTÉ ", "écarté-demo", "ecarte", None]
    variants_df = games.find_game_name_variants(
        frame(spark, [make_usd_bet(0, game_name=name) for name in names]),
        table(spark, "games", "game_name", ["écarté"]),
    )
    assert collect_sorted_rows(variants_df, "game_name", "proper_name") == [
        (names[2], "écarté-demo"),
        (names[1], "écarté"),
    ]


def test_late_bet_is_dropped_once_watermark_reaches_window_end(spark):
    bets = [
        bet(10, arrived_at=at(11)),
        bet(0, arrived_at=at(11)),
        bet(1, win=99.0, arrived_at=at(12)),
        bet(5, arrived_at=at(12)),
    ]
    loss_df = lateness.compute_watermark_loss(frame(spark, bets), (0, 5, 6))
    assert collect_sorted_rows(
        loss_df, "allowance_secs", "lost_rows", "windows_hit"
    ) == [(0, 2, 2), (5, 1, 1), (6, 0, 0)]
    assert collect_sorted_rows(
        lateness.find_late_data_alert_changes(frame(spark, bets))
    ) == [("7", 0, "missed", 2, 1)]


def test_window_closes_on_first_arrival_that_advances_watermark_to_window_end(spark):
    bets = [
        bet(0),
        bet(9, arrived_at=at(9)),
        bet(10, arrived_at=at(50)),
        bet(14, arrived_at=at(17)),
    ]
    assert collect_sorted_rows(
        lateness.compute_window_closing_delay(frame(spark, bets))
    ) == [(0, 3, 2, 12, 12)]


def test_feed_gap_must_exceed_one_minute(spark):
    assert collect_sorted_rows(
        delivery.find_feed_gaps(frame(spark, [bet(0), bet(60), bet(121), bet(None)]))
    ) == [(60, 121, 61, 11)]


def test_traffic_spike_must_exceed_ten_times_median_per_minute_count(spark):
    bets_per_minute = [1, 1, 10, 1, 11, 12, 1, 1, 1]
    bets = [
        bet(60 * minute + i % 2)
        for minute, count in enumerate(bets_per_minute)
        for i in range(count)
    ]
    assert collect_sorted_rows(delivery.find_traffic_spikes(frame(spark, bets))) == [
        (240, 360, 23, 6)
    ]


def test_duplicates_can_cause_spurious_and_missed_alerts(spark):
    bets = (
        [bet(0, online_time_secs=10_000)] * 2
        + [bet(5)] * 3
        + [bet(6, bet=1.0, win=2.2)]
    )
    assert collect_sorted_rows(
        delivery.find_duplicate_bet_alert_changes(frame(spark, bets))
    ) == [
        ("7", 0, "spurious", 2, 1),
        ("7", 5, "missed", 4, 2),
    ]


def test_reconciliation_distinguishes_missing_total_from_null_total(spark):
    stats_df = make_game_stat_lines_df(
        spark,
        *({"start": start, "profit": 1.0} for start in (0, 5, 10, 15)),
        {"start": 0, "stamp": 9, "profit": 2.0},
    )
    totals_df = make_game_stat_lines_df(
        spark,
        {"start": 0, "profit_total": 2.004},
        {"start": 10},
        {"start": 15, "profit_total": 1.006},
        {"start": 20},
    )
    assert collect_sorted_rows(
        staging.reconcile(stats_df, totals_df), "window_start", "game_count", "status"
    ) == [
        (0, 1, "ok"),
        (5, 1, "no_total"),
        (10, 1, "mismatch"),
        (15, 1, "mismatch"),
        (20, 0, "no_games"),
    ]


def test_daily_mean_is_weighted_and_slow_emission_lag_must_exceed_one_minute(spark):
    base_record = {
        "start": 0,
        "stamp": 65,
        "bet_count": 1,
        "total_bet": 10.0,
        "avg_bet": 10.0,
    }
    stats_df = make_game_stat_lines_df(
        spark,
        base_record,
        base_record
        | {"start": 5, "stamp": 71, "bet_count": 3, "total_bet": 6.0, "avg_bet": 2.0},
        {"start": 10},
    )
    assert collect_sorted_rows(
        staging.compute_daily_rollup(staging.current_stats(stats_df)),
        "window_count",
        "bet_count",
        "avg_bet",
    ) == [(3, 4, 4)]
    assert collect_sorted_rows(
        staging.compute_emission_lag(stats_df, make_game_stat_lines_df(spark))
    ) == [("game_stats", date(2025, 3, 15), 2, 60, 60, 61, 61, 1)]


def test_alerts_exactly_one_minute_apart_are_sessionized_together(spark):
    bets_df = frame(
        spark, [*(bet(secs, win=99.0) for secs in (0, 60, 125)), bet(126), bet(300)]
    )
    assert collect_sorted_rows(
        triage.sessionize_alerts(get_flagged_windows(bets_df)),
        "episode_start",
        "episode_end",
        "alert_count",
        "row_count",
    ) == [(0, 65, 2, 2), (125, 130, 1, 2)]
    assert collect_sorted_rows(
        triage.get_alert_evidence(bets_df), "event_time", "alert_rows"
    ) == [(0, 1), (60, 1), (125, 2), (126, 2)]
    assert collect_sorted_rows(
        triage.count_alerts_by_reason(bets_df),
        "alert_count",
        "player_count",
        "window_share",
    ) == [(3, 1, 0.75)]
    assert (
        collect_sorted_rows(
            triage.sample_alerts_for_review(get_flagged_windows(bets_df), 2),
            "stratum_size",
            "weight",
        )
        == [(3, 1.5)] * 2
    )


def test_alert_is_joined_to_account_as_of_window_start(spark):
    accounts_df = make_accounts_df(
        spark,
        ("7", 5, "FR", "active"),
        ("7", 5, "US", "suspended"),
        ("7", 6, "FR", "closed"),
    )
    bets_df = frame(
        spark, [bet(0, win=99.0), bet(7), bet(8, country="US"), bet(9, country=None)]
    )
    assert collect_sorted_rows(
        triage.enrich_alerts_with_account(bets_df, accounts_df),
        "window_start",
        "status",
        "foreign_rows",
    ) == [(0, None, None), (5, "suspended", 1)]
    assert collect_sorted_rows(
        players.find_blocked_account_bets(bets_df, accounts_df),
        "change_id",
        "row_count",
        "first_bet_time",
    ) == [(2, 3, 7)]


def test_rule_tuning(spark):
    bets_df = frame(
        spark,
        [
            bet(0, win=11.0),
            bet(0, player_id="8", win=1.1),
            make_usd_bet(0, win=99.0, player_id="9"),
        ],
    )
    backtest_df = tuning.backtest_thresholds(bets_df, (0.1, 1.0), (1,), (18_000,))
    assert collect_sorted_rows(
        backtest_df, "ratio_limit", "alert_count", "alert_share"
    ) == [(0.1, 1, 0.333333), (1.0, 0, 0)]
    assert collect_sorted_rows(tuning.find_conversion_alert_changes(bets_df)) == [
        ("8", 0, 0.1, 0.11, "gained"),
        ("9", 0, None, 9.9, "gained"),
    ]
    reviews = [
        (1, "7", at(0), "clear"),
        (2, "7", at(0), "fraud"),
        (3, "8", at(0), "fraud"),
        (4, "8", at(9), None),
    ]
    reviews_df = table(
        spark, "player_reviews", "review_id player_id reviewed_at verdict", *reviews
    )
    metrics_by_rule = {
        row[0]: row[1:]
        for row in collect_sorted_rows(tuning.rule_precision(bets_df, reviews_df))
    }
    assert (metrics_by_rule["any"], metrics_by_rule["online"]) == (
        (1, 0, 1, 0, 1, 0.5),
        (0, 0, 2, 0, None, 0),
    )


def test_country_hops_include_one_minute_gap_and_normalize_country_codes(spark):
    locations = [(0, "FR"), (1, " fr"), (2, "France"), (61, "US"), (122, "FR")]
    assert collect_sorted_rows(
        players.country_hops(
            frame(spark, [bet(secs, country=country) for secs, country in locations])
        )
    ) == [("7", 61, "FR", "US", 60)]


def test_trailing_hour_excludes_window_exactly_one_hour_earlier(spark):
    ratios_df = players.trailing_hour_ratio(
        frame(
            spark,
            [make_usd_bet(0, win=30.0), make_usd_bet(HOUR - 5), make_usd_bet(HOUR)],
        )
    )
    assert collect_sorted_rows(
        ratios_df, "window_start", "hour_rows", "hour_ratio"
    ) == [(0, 1, 3), (HOUR - 5, 2, 1.5), (HOUR, 2, 0)]


def test_stake_spike_requires_full_history_and_must_exceed_ten_times_rolling_mean(
    spark,
):
    stakes = [1.0, 50.0, 1.0, 1.0, 10.0, 0.0, 55.5]
    spikes_df = players.stake_spikes(
        frame(spark, [make_usd_bet(secs, stake) for secs, stake in enumerate(stakes)]),
        history=2,
    )
    assert collect_sorted_rows(spikes_df, "bet_no", "stake", "previous_mean") == [
        (6, 55.5, 5.5)
    ]


def test_win_streaks_order_losses_before_wins_within_same_second(spark):
    bets = [
        make_usd_bet(secs, win=win)
        for secs, win in [
            (0, 11.0),
            (1, 11.0),
            (1, 10.0),
            (2, 11.0),
            (2, 11.0),
            (3, 12.0),
        ]
    ]
    assert collect_sorted_rows(players.win_streaks(frame(spark, bets), 2)) == [
        ("7", 3, 3, 1, 3)
    ]


def test_betting_pace_breaks_mode_ties_by_shortest_gap(spark):
    bets = [bet(secs) for secs in (0, 60, 120, 122, 124, 124, 185)]
    assert collect_sorted_rows(players.betting_pace(frame(spark, bets))) == [
        ("7", 4, 2, 2, 0.5)
    ]


def test_top_winners_breaks_ties_by_player_id(spark):
    bets = [make_usd_bet(0, win=30.0, player_id=player_id) for player_id in "ba"] + [
        make_usd_bet(0, 20.0, 20.0),
        make_usd_bet(0, win=99.0, game_name="x-demo"),
    ]
    assert collect_sorted_rows(
        players.top_winners(frame(spark, bets)), "place", "player_id", "stake_share"
    ) == [(1, "a", 0.25), (2, "b", 0.25)]


def test_demo_conversion_window_is_seven_days_inclusive(spark):
    conversion_delays = {"a": 7 * DAY, "b": 7 * DAY + 1, "c": 0}
    bets = [
        row
        for player_id, delay_secs in conversion_delays.items()
        for row in (
            bet(0, player_id=player_id, game_name="poker-demo"),
            bet(delay_secs, player_id=player_id),
        )
    ]
    assert collect_sorted_rows(players.compute_demo_conversion(frame(spark, bets))) == [
        ("poker", 2, 1, 0.5, 7 * DAY)
    ]


def test_unregistered_play_reports_reason_and_excludes_demo_and_zero_stake_bets(spark):
    accounts_df = make_accounts_df(
        spark, ("early", 10, "FR", "active"), ("undated", None, "FR", "active")
    )
    bets = [
        make_usd_bet(9, player_id="early"),
        make_usd_bet(10, player_id="early"),
        make_usd_bet(0, player_id="undated"),
        make_usd_bet(0, player_id="none"),
    ]
    bets += [
        make_usd_bet(0, 0.0, player_id="idle"),
        make_usd_bet(0, player_id="demo", game_name="poker-demo"),
    ]
    assert collect_sorted_rows(
        players.find_unregistered_play(frame(spark, bets), accounts_df),
        "player_id",
        "reason",
        "row_count",
    ) == [
        ("early", "before_opening", 1),
        ("none", "no_account", 1),
        ("undated", "undated_account", 1),
    ]
