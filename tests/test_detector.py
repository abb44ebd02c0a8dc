"""Tests for the detector's rules, using hand-computed expected results."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from stakewatch.functions.clock import flatten_window
from stakewatch.functions.money import EUR_AND_USD, CurrencyConversion, convert_to_usd
from stakewatch.operators.detector import (
    COUNTRY_RULE,
    RULES,
    CountryCountMethod,
    Rule,
    alerts_with_reasons,
    get_flagged_windows,
    aggregate_player_windows,
)
from stakewatch.streaming.detector import with_emission_time
from tests.builders import at, bet, frame, secs_of

RATIO = " win_bet_ratio"
COUNTRY = "bet_multiple_countries"
ONLINE = "online_5h"
USD = {"currency_code": "USD", "country": "US"}

# Case name -> (one player's bets in one window, expected reasons by default, expected reasons with USD kept).
CASES = {
    "ratio at the limit": ([{"win": 1.1}], [], [RATIO]),
    "ratio at the limit but for noise": ([{"bet": 1.0, "win": 0.11}] * 3, [], [RATIO]),
    "ratio above the limit": ([{"win": 1.2}], [RATIO], [RATIO]),
    "stake is not converted": ([{"win": 1.05}], [], [RATIO]),
    "jackpot in USD": ([{"win": 1_000.0, **USD}], [], [RATIO]),
    "currency in lower case": ([{"win": 1_000.0, "currency_code": "eur"}], [], []),
    "zero stake": ([{"bet": 0.0, "win": 5.0}], [], []),
    "stakes that cancel": (
        [{"bet": 0.1, "win": 5.0}, {"bet": 0.2}, {"bet": -0.3}],
        [],
        [],
    ),
    "time at the limit": ([{"online_time_secs": 9_000, **USD}] * 2, [], []),
    "time above the limit": (
        [{"online_time_secs": secs, **USD} for secs in (9_000, 9_001)],
        [ONLINE],
        [ONLINE],
    ),
    "two countries": ([USD, {**USD, "country": "UK"}], [COUNTRY], [COUNTRY]),
    "two spellings": ([{}, {"country": "fr"}], [COUNTRY], [COUNTRY]),
    "missing country": ([{}, {"country": None}], [], []),
    "all three": (
        [
            {"win": 50.0, "online_time_secs": 10_000},
            {"online_time_secs": 10_000, **USD},
        ],
        [RATIO, COUNTRY, ONLINE],
        [RATIO, COUNTRY, ONLINE],
    ),
}


@pytest.fixture(scope="module")
def cases(spark):
    return frame(
        spark,
        [
            bet(player_id=name, **fields)
            for name, (bets, _, _) in CASES.items()
            for fields in bets
        ],
    )


def reasons_by_player(windows, rules=RULES):
    return dict(
        alerts_with_reasons(windows, rules).select("player_id", "reasons").collect()
    )


@pytest.mark.parametrize("countries", CountryCountMethod)
def test_alert_reasons(cases, countries):
    expected = {name: reasons for name, (_, reasons, _) in CASES.items() if reasons}
    assert (
        reasons_by_player(aggregate_player_windows(cases, countries=countries))
        == expected
    )


def test_only_approximate_count_can_undercount_countries(spark):
    bets = frame(spark, [bet(country="ES"), bet(country="KR")])
    alerting_methods = {
        method
        for method in CountryCountMethod
        if reasons_by_player(aggregate_player_windows(bets, countries=method))
    }
    assert alerting_methods == {CountryCountMethod.EXACT, CountryCountMethod.UP_TO_TWO}


def test_alert_reasons_with_usd_kept(cases):
    expected = {name: reasons for name, (_, _, reasons) in CASES.items() if reasons}
    assert (
        reasons_by_player(aggregate_player_windows(cases, conversion=EUR_AND_USD))
        == expected
    )


def test_supports_custom_rules(cases):
    row_count_rule = Rule("busy", "three_bets", "row_count", 2)
    expected = {
        name: ["three_bets"] for name, (bets, _, _) in CASES.items() if len(bets) == 3
    }
    assert (
        reasons_by_player(aggregate_player_windows(cases), [row_count_rule])
        == expected
        != {}
    )


def test_higher_country_limit_uses_uncapped_distinct_count(spark):
    bets = frame(
        spark,
        [bet(country=code) for code in ("FR", "US", "DE")]
        + [bet(5), bet(5, country="US")],
    )
    (alert,) = get_flagged_windows(
        bets, rules=[replace(COUNTRY_RULE, limit=2)]
    ).collect()
    assert secs_of(alert.window_start) == 0


def test_aggregates_mixed_currency_window(spark):
    rows = [
        bet(
            0,
            bet=10.75,
            win=100.5,
            country="UK",
            currency_code="USD",
            online_time_secs=1_800,
        ),
        bet(2, bet=10.75, win=-1_000.5, online_time_secs=1_800, **USD),
        bet(4, bet=10.75, win=100.5, online_time_secs=1_800),
    ]
    metric_cols = [
        "bets_made_from_countries_count",
        "win",
        "bet",
        "online_time_secs",
        "win_bet_ratio",
    ]
    bets = frame(spark, rows)
    assert aggregate_player_windows(bets).select(*metric_cols).first() == pytest.approx(
        (3, 91.363636, 32.25, 5_400, 2.832981)
    )
    with_usd = (
        aggregate_player_windows(bets, conversion=EUR_AND_USD)
        .select(*metric_cols)
        .first()
    )
    assert with_usd == pytest.approx((3, -808.636364, 31.272727, 5_400, -25.857558))


def test_windows_are_half_open_and_skip_null_event_times(spark):
    bets = frame(
        spark, [bet(-1), bet(0), bet(4), bet(5), bet(None), bet(5, player_id=None)]
    )
    actual = {
        (row.player_id, secs_of(row.window.start)): row.row_count
        for row in aggregate_player_windows(bets).collect()
    }
    assert actual == {("7", -5): 1, ("7", 0): 2, ("7", 5): 1, (None, 5): 1}


def test_conversion_updates_currency_code_of_converted_rows(spark):
    bets = frame(
        spark,
        [bet(bet=3.0, currency_code=code) for code in ("EUR", "USD", " EUR", None)],
    )

    def collect_converted(keep_usd):
        return (
            convert_to_usd(bets, CurrencyConversion(keep_usd, 1.5))
            .select("bet", "currency_code")
            .collect()
        )

    assert collect_converted(keep_usd=False) == [(2.0, "USD")] + [(None, None)] * 3
    assert (
        collect_converted(keep_usd=True)
        == [(2.0, "USD"), (3.0, "USD")] + [(None, None)] * 2
    )


def test_emission_time_is_formatted_as_utc_string(spark):
    alerts = flatten_window(
        alerts_with_reasons(aggregate_player_windows(frame(spark, [bet(win=9.0)])))
    )
    assert (
        with_emission_time(alerts, F.lit(at(75.9))).first().event_time
        == "2025-03-15 00:01:15"
    )
