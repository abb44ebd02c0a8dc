"""Tests for pairing a player's consecutive bets, as used by the country hop and betting pace operators."""

import random

import pytest
from pyspark.sql import functions as F

from stakewatch.operators import ordered, players
from tests.builders import HOUR
from tests.test_collusion import count_shuffled_rows


@pytest.mark.parametrize("within_secs", [60, 5_000])
def test_consecutive_events_are_exact_across_time_buckets_and_at_subsecond_precision(
    spark, within_secs
):
    rng = random.Random(4)
    secs = [
        hour * HOUR + rng.randrange(-90, 90) for hour in range(-2, 3) for _ in range(6)
    ] + [0, HOUR]
    micros = [sec * 10**6 + offset for sec in secs for offset in (0, 250_000)]
    events = [
        (rng.choice("ab"), rng.choice(micros), rng.randrange(4)) for _ in range(150)
    ] * 2
    events_df = spark.createDataFrame(events, "key string, micros long, kind int")
    events_df = events_df.withColumn("time", F.timestamp_micros("micros"))
    result_df = ordered.find_close_consecutive_events(
        events_df, "key", "time", within_secs, tie_break=F.col("kind"), tie_bits=2
    )
    sorted_events = sorted(set(events))
    expected = [
        (key, time, gap, tie_break, prev_tie_break)
        for (prev_key, prev_time, prev_tie_break), (key, time, tie_break) in zip(
            sorted_events, sorted_events[1:]
        )
        if key == prev_key
        and (gap := time // 10**6 - prev_time // 10**6) <= within_secs
    ]
    assert sorted(
        result_df.withColumn("time", F.unix_micros("time")).collect()
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("operator", "rows"), [(players.country_hops, 19_990), (players.betting_pace, 10)]
)
def test_bets_are_grouped_by_hour_before_shuffle(spark, operator, rows):
    bets_df = spark.range(20_000, numPartitions=4).select(
        (F.col("id") % 10).cast("string").alias("player_id"),
        F.timestamp_seconds("id").alias("event_time"),
        F.when(F.col("id") % 20 < 10, "fr").otherwise(" DE").alias("country"),
    )
    result_df = operator(bets_df)
    assert len(result_df.collect()) == rows
    assert count_shuffled_rows(result_df) < 1_000
