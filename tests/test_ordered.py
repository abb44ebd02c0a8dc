"""Block-wise operators compared with plain Python loops, using tiny blocks to exercise block boundaries."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from stakewatch.operators import ordered, players
from tests.builders import bet, frame


@pytest.fixture(scope="module")
def points():
    """Return sorted (key, position, value) tuples, skewed so that one hot key holds most of them."""
    rng = random.Random(3)
    rows_per_key = {"hot": 300, "sparse": 25, "single": 1}
    return [
        (key, position, rng.choice([None, *range(-5, 6)]))
        for key, row_count in rows_per_key.items()
        for position in sorted(rng.sample(range(-200, 400), row_count))
    ]


@pytest.fixture(scope="module")
def rows(spark, points):
    return spark.createDataFrame(points, "key string, position long, value long")


def values_in_range(points, key, low, high):
    return [
        value
        for row_key, pos, value in points
        if row_key == key and low <= pos <= high and value is not None
    ]


@pytest.mark.parametrize("block_size", [10, 37, 10_000])
def test_rolling_sums(rows, points, block_size):
    def rolling_sum(window_spec):
        return {
            "recent": F.coalesce(
                F.sum("value").over(window_spec.rangeBetween(-10, 0)), F.lit(0)
            )
        }

    result = ordered.with_rolling_columns(
        rows, ["key"], F.col("position"), rolling_sum, reach=10, block_size=block_size
    )
    expected = [
        (key, pos, sum(values_in_range(points, key, pos - 10, pos)))
        for key, pos, _ in points
    ]
    assert sorted(map(tuple, result.drop("value").collect())) == sorted(expected)


def test_rejects_block_size_smaller_than_lookback(rows):
    with pytest.raises(ValueError):
        ordered.with_rolling_columns(
            rows, ["key"], F.col("position"), lambda _: {}, reach=10, block_size=9
        )


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_cumulative_sum_and_max_over_preceding_rows(rows, points, block_size):
    block = F.floor(F.col("position") / block_size)
    value = F.col("value")
    result = ordered.with_cumulative_aggregates(
        rows,
        ["key"],
        ["position"],
        block,
        sums={"total": value},
        maxima={"peak": value},
    )
    preceding_values = {
        (key, pos): values_in_range(points, key, -999, pos - 1)
        for key, pos, _ in points
    }
    actual = {
        (row.key, row.position): (row.total, row.peak) for row in result.collect()
    }
    assert actual == {
        point: (sum(values), max(values, default=None))
        for point, values in preceding_values.items()
    }


@pytest.mark.parametrize("block_secs", [3, 50])
def test_as_of_join(spark, rows, points, block_secs):
    rng = random.Random(4)
    keys = ["hot", "sparse", "idle"]
    times = [None, *range(-100, 300, 25)]
    states = ["a", "b", None]
    changes = [
        (rng.choice(keys), rng.choice(times), change_id, rng.choice(states))
        for change_id in range(60)
    ]
    changelog_df = spark.createDataFrame(
        changes, "key string, at long, id long, state string"
    )
    result = ordered.as_of_join(
        rows.withColumn("time", F.timestamp_seconds("position")),
        changelog_df.withColumn("at", F.timestamp_seconds("at")),
        key="key",
        event_time="time",
        change_time="at",
        change_order="id",
        block_secs=block_secs,
    )

    def get_latest_change(key, position):
        candidates = [
            (ts, *rest)
            for row_key, ts, *rest in changes
            if row_key == key and ts is not None and ts <= position
        ]
        return max(candidates, default=(None, None, None))[1:]

    assert result.count() == len(points)
    assert {
        (row.key, row.position): (row.id, row.state) for row in result.collect()
    } == {
        (key, position): get_latest_change(key, position) for key, position, _ in points
    }


@pytest.mark.parametrize(("gap_secs", "block_secs"), [(3, 20), (30, 7), (4, 10_000)])
def test_sessionization(rows, points, gap_secs, block_secs):
    events_df = rows.withColumn("time", F.timestamp_seconds("position"))
    result = ordered.sessions(
        events_df,
        "key",
        "time",
        gap_secs=gap_secs,
        sums={"n": F.lit(1)},
        block_secs=block_secs,
    )
    expected = []
    for key, group in groupby(points, lambda point: point[0]):
        sessions = []
        for _, position, _ in group:
            if not sessions or position - sessions[-1][-1] > gap_secs:
                sessions.append([])
            sessions[-1].append(position)
        expected += [
            (key, session[0], session[-1], len(session)) for session in sessions
        ]
    actual_df = result.select(
        "key", F.unix_seconds("first_time"), F.unix_seconds("last_time"), "n"
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_detects_stake_spikes_around_long_run_of_identical_bets(spark):
    usd = {"currency_code": "USD"}
    rows = (
        [bet(0, bet=1.0, **usd)] * 500
        + [bet(9_000, bet=100.0, **usd)] * 70
        + [bet(9_001, bet=1_001.0, **usd)]
    )
    spikes = players.stake_spikes(frame(spark, rows)).orderBy("bet_no").collect()
    assert [(row.bet_no, row.previous_mean) for row in spikes] == [
        (501, 1.0),
        (502, 5.95),
        (571, 100.0),
    ]
