"""Tests that the generated feed has the expected distributions and is deterministic for a given seed."""

import math
import time

import pytest

from stakewatch.plans.feed import generate_bets
from stakewatch.sources.generator import (
    GAMES,
    generate_random_bet_stream,
    generate_random_bets,
)
from stakewatch.sources.json_lines import read_json
from stakewatch.sources.tables import read_table
from stakewatch.streaming.run import running
from stakewatch.streaming.sinks import to_feed


@pytest.fixture(scope="module")
def bets(spark, sample_dir):
    return generate_bets(spark, sample_dir).orderBy("event_id").toArrow().to_pandas()


def test_generates_one_complete_row_per_archived_bet(spark, sample_dir, bets):
    assert bets["event_id"].tolist() == list(
        range(read_table(spark, sample_dir, "bets").count())
    )
    assert not bets.isna().any().any()


def test_event_times_follow_feed_schedule(bets):
    assert bets["event_time"][0].isoformat() == "2025-01-01T00:00:00+00:00"
    offsets = (bets["event_time"] - bets["event_time"][0]).dt.total_seconds()
    assert offsets[:11].tolist() == [0, 1, 2, 3, 4, 2, 3, 4, 5, 6, 4]


def test_categorical_columns_match_expected_frequencies(bets):
    expected = [
        (bets["player_id"], dict.fromkeys(map(str, range(10)), 0.1)),
        (bets["game_name"].str.removesuffix("-demo"), dict.fromkeys(GAMES, 1 / 8)),
        (bets["game_name"].str.endswith("-demo"), {True: 0.1, False: 0.9}),
        (bets["country"] + bets["currency_code"], {"USUSD": 0.5, "FREUR": 0.5}),
    ]
    for values, shares in expected:
        actual = values.value_counts(normalize=True).to_dict()
        assert actual.keys() == shares.keys()
        for value, share in shares.items():
            assert actual[value] == pytest.approx(
                share, abs=4 * math.sqrt(share * (1 - share) / len(bets))
            )


@pytest.mark.parametrize(
    ("field", "low", "high"),
    [("bet", 10, 200), ("win", 1, 10), ("online_time_secs", 0, 4_999)],
)
def test_amounts_are_uniform_and_rounded(bets, field, low, high):
    values = bets[field]
    assert values.between(low, high).all() and (values.round(2) == values).all()
    assert values.mean() == pytest.approx(
        (low + high) / 2, abs=4 * (high - low) / math.sqrt(12 * len(bets))
    )


def test_random_columns_are_uncorrelated(bets):
    samples = bets[["bet", "win", "online_time_secs"]].assign(
        player=bets["player_id"].astype(int),
        in_us=bets["country"] == "US",
        previous_bet=bets["bet"].shift(),
    )
    correlations = samples.corr().abs().to_numpy()
    assert correlations[correlations < 1].max() < 4 / math.sqrt(len(bets))


def test_output_depends_on_seed_but_not_on_partitioning(spark):
    def generate_rows(seed, partitions):
        return sorted(
            generate_random_bets(spark, 200, seed=seed, partitions=partitions).collect()
        )

    assert generate_rows(1, 1) == generate_rows(1, 7) != generate_rows(2, 7)


def test_stream_generates_same_bets_as_batch_with_wall_clock_times(spark, tmp_path):
    start_time = time.time()
    feed_path = str(tmp_path / "feed")
    with running(
        spark,
        to_feed(
            generate_random_bet_stream(spark, 50, seed=3),
            feed_path,
            f"{feed_path}/_generator",
        ),
    ) as (query,):
        while query.isActive and not any(
            progress.numInputRows for progress in query.recentProgress
        ):
            time.sleep(0.2)
    written_df = read_json(spark, feed_path)
    assert all(
        start_time - 1 <= row.event_time.timestamp() <= time.time()
        for row in written_df.collect()
    )
    expected = (
        generate_random_bets(spark, written_df.count(), seed=3)
        .drop("event_time")
        .collect()
    )
    assert sorted(written_df.drop("event_time").collect()) == expected != []
