"""Tests for the notification cooldown: emitted alerts, retained state and state writes per micro-batch."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from stakewatch.operators.detector import RULE_FLAGS
from stakewatch.streaming import cooldown
from stakewatch.streaming.detector import flag_stream
from stakewatch.streaming.sinks import to_table
from tests.builders import bet
from tests.streams import win


def build_cooldown_stages(bench, buckets):
    flags = [F.lit(True).alias(flag) for flag in RULE_FLAGS]
    alerts = bench.bets.select(
        "player_id", F.col("event_time").alias("window_start"), *flags
    )
    return [
        to_table(
            cooldown.apply_cooldown(alerts, buckets=buckets),
            bench.output,
            bench.checkpoint,
        )
    ]


def read_state_player_ids(bench):
    state_df = (
        bench.spark.read.format("statestore")
        .option("stateVarName", "players")
        .load(bench.checkpoint)
    )
    return sorted(
        row.player_id for row in state_df.select("user_map_key.player_id").collect()
    )


def test_cooldown_state_and_bucket_count_persist_across_restart(bench):
    for event_secs, buckets in (
        ([0, 100, 200], 3),
        ([295, 300, 595, 900, 2_000], None),
    ):
        job = cooldown.cooldown_job(
            flag_stream(bench.bets), bench.state, bench.output, buckets=buckets
        )
        bench.run(job, [win(secs) for secs in event_secs])
    assert bench.rows("window_start", "held_back") == [(0, 0), (300, 3), (900, 1)]
    with pytest.raises(ValueError, match="started with buckets=3"):
        cooldown.cooldown_job(
            flag_stream(bench.bets), bench.state, bench.output, buckets=4
        )


def test_idle_players_are_evicted_unless_they_have_suppressed_alerts(bench):
    initial_bets = [bet(0, player_id=str(player)) for player in range(250)]
    bench.run(
        build_cooldown_stages(bench, 1),
        [*initial_bets, bet(5), bet(5, player_id=None)],
        [bet(300, player_id="new")],
    )
    assert read_state_player_ids(bench) == ["7", "new"]


def test_batch_writes_state_only_for_updated_players(bench):
    initial_bets = [
        bet(secs, player_id=str(player)) for player in range(5_000) for secs in (0, 5)
    ]
    bench.run(
        build_cooldown_stages(bench, 2),
        initial_bets,
        [bet(1_000, player_id=str(player)) for player in range(10)],
    )
    first_bytes, second_bytes = (
        sum(log.stat().st_size for log in bench.root.rglob(f"{version}.changelog"))
        for version in (1, 2)
    )
    assert len(read_state_player_ids(bench)) == 5_000
    assert second_bytes < 2_000 < first_bytes / 10


def test_output_matches_sequential_reference_across_batches_and_replay(bench):
    rng = random.Random(40)
    alerts = sorted(
        {
            (5 * rng.randrange(600), str(rng.choice([0] * 15 + list(range(30)))))
            for _ in range(700)
        }
    )
    expected = []
    cooldown_until = {}
    suppressed_counts = {}
    for secs, player in alerts:
        if secs < cooldown_until.get(player, 0):
            suppressed_counts[player] += 1
        else:
            expected.append((secs, player, suppressed_counts.get(player, 0)))
            cooldown_until[player], suppressed_counts[player] = secs + 300, 0

    time_ranges = itertools.pairwise([0, 100, 350, 400, 700, 1_900, 2_150, 3_000])
    files = [
        [bet(secs, player_id=player) for secs, player in alerts if start <= secs < end]
        for start, end in time_ranges
    ]
    for rows in files:
        rng.shuffle(rows)
    bench.run(build_cooldown_stages(bench, 4), *files[:4])
    bench.forget_last_commit(batch=3)
    bench.run(build_cooldown_stages(bench, 4), *files[4:])
    assert bench.rows("window_start", "player_id", "held_back") == expected
