"""Tests for mirrored-bet detection and the graph algorithms, checked against brute-force results."""

import random
from collections import defaultdict
from itertools import combinations
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from stakewatch.operators import collusion, graph, relational
from tests.builders import HOUR, bet, frame, settings


def brute_force_pairs(rows):
    bet_keys = defaultdict(set)
    for row in rows:
        bet_keys[row["player_id"]].add((row["event_time"], row["bet"]))
    shared_keys = {
        (a, b): bet_keys[a] & bet_keys[b] for a, b in combinations(sorted(bet_keys), 2)
    }
    hour_counts = {
        pair: len({time.replace(second=0) for time, _ in keys})
        for pair, keys in shared_keys.items()
    }
    return {
        pair: (len(shared_keys[pair]), count)
        for pair, count in hour_counts.items()
        if count >= 3
    }


def sum_shuffle_metric(executed_df, metric):
    """Sum a metric over the shuffle exchanges in the DataFrame's last execution."""
    stack = [executed_df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            total += (
                node.metrics().apply(metric).value()
                if node.nodeName() == "Exchange"
                else 0
            )
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def count_shuffled_rows(executed_df):
    """Count the shuffle records written in the DataFrame's last execution."""
    return sum_shuffle_metric(executed_df, "shuffleRecordsWritten")


@pytest.mark.parametrize("small_crowd", [0, 8, 1_000])
def test_pairs_match_brute_force_for_every_search_strategy(spark, small_crowd):
    rng = random.Random(5)
    stakes = [1.0] * 6 + [2.0, 3.0]
    rows = [
        bet(
            HOUR * rng.randrange(7) + rng.choice([0, 0, 1]),
            player_id=f"p{player}",
            bet=rng.choice(stakes),
        )
        for player in range(90)
        for _ in range(rng.choice([3, 4, 5, 8]) if player > 1 else 150)
    ]
    actual = collusion.find_mirror_pairs(frame(spark, rows), small_crowd).collect()
    expected = brute_force_pairs(rows)
    assert len(actual) == len(expected) > 100
    assert {
        (row.player_a, row.player_b): (row.mirrored_bets, row.hour_count)
        for row in actual
    } == expected


def test_hot_keys_are_searched_without_generating_all_pairs(spark):
    # 60,000 players share two bet keys, which would yield 1.8 billion pairs; each third key has only two players.
    player = F.floor(F.col("id") / 3)
    step = F.col("id") % 3
    bets = spark.range(180_000).select(
        player.cast("string").alias("player_id"),
        F.timestamp_seconds(step * HOUR).alias("event_time"),
        F.lit("poker").alias("game_name"),
        F.lit("EUR").alias("currency_code"),
        F.when(step == 1, F.floor(player / 2) + 2)
        .otherwise(1)
        .cast("double")
        .alias("bet"),
    )
    assert collusion.find_mirror_pairs(bets).count() == 30_000


def test_finds_every_pair_in_a_clique(spark):
    rows = [
        bet(hour * HOUR, player_id=f"ring{player}")
        for player in range(60)
        for hour in range(20)
    ]
    rows += [bet(hour * HOUR, player_id="visitor") for hour in (3, 4)]
    actual = (
        collusion.find_mirror_pairs(frame(spark, rows))
        .groupBy("mirrored_bets")
        .count()
        .collect()
    )
    assert actual == [(20, 60 * 59 // 2)]


def test_finds_every_pair_in_a_clique_above_the_small_group_limit(spark):
    rows = [
        bet(hour * HOUR, player_id=f"ring{player}")
        for player in range(60)
        for hour in range(20)
    ]
    rows += [bet(hour * HOUR, player_id="visitor") for hour in (3, 4)]
    actual = (
        collusion.find_mirror_pairs(frame(spark, rows), collusion.SMALL_CROWD)
        .groupBy("mirrored_bets")
        .count()
        .collect()
    )
    assert actual == [(20, 60 * 59 // 2)]


def test_one_off_matches_in_small_groups_are_not_shuffled_per_pair(spark):
    # In each of four hours, 2,209 players form 47 new groups. Only "twin" matches any player more than once.
    player = F.floor(F.col("id") / 4)
    hour = F.col("id") % 4
    bets = spark.range(4 * 47 * 47).select(
        player.cast("string").alias("player_id"),
        F.timestamp_seconds(hour * HOUR).alias("event_time"),
        F.lit("poker").alias("game_name"),
        F.lit("EUR").alias("currency_code"),
        ((player + hour * F.floor(player / 47)) % 47 + 1.0).alias("bet"),
    )
    bets = bets.union(
        bets.filter("player_id = '0'").withColumn("player_id", F.lit("twin"))
    )
    pairs = collusion.find_mirror_pairs(bets)
    assert [
        (row.player_a, row.player_b, row.hour_count) for row in pairs.collect()
    ] == [("0", "twin", 4)]
    assert count_shuffled_rows(pairs) < bets.count() + 10


def test_shuffle_bytes_per_one_off_match_are_bounded(spark):
    # In each of four hours, 50,000 players form 10,000 new groups of five. Only "twin" matches any player repeatedly.
    player = F.floor(F.col("id") / 4)
    hour = F.col("id") % 4
    bets = spark.range(200_000).select(
        (10_000_000 + player * 7_919 % 1_000_003).cast("string").alias("player_id"),
        F.timestamp_seconds(hour * HOUR).alias("event_time"),
        F.lit("poker").alias("game_name"),
        F.lit("EUR").alias("currency_code"),
        ((player + hour * F.floor(player / 10_000)) % 10_000 + 1.0).alias("bet"),
    )
    pairs = collusion.find_mirror_pairs(
        bets.union(bets.filter("id < 4").withColumn("player_id", F.lit("twin")))
    )
    assert [
        (row.player_a, row.player_b, row.hour_count) for row in pairs.collect()
    ] == [("10000000", "twin", 4)]
    assert sum_shuffle_metric(pairs, "shuffleBytesWritten") < 8 * 400_000


def test_pairs_match_brute_force_with_small_tasks_and_arrow_batches(spark, monkeypatch):
    monkeypatch.setattr(collusion, "_ROWS_PER_TASK", 40)
    rng = random.Random(3)
    rows = [
        bet(
            HOUR * rng.randrange(5) + rng.randrange(2),
            player_id=f"p{player}",
            bet=rng.choice([1.0, 2.0, 3.0]),
        )
        for player in range(25)
        for _ in range(10)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = collusion.find_mirror_pairs(frame(spark, rows)).collect()
        expected = brute_force_pairs(rows)
    assert len(actual) == len(expected) > 30
    assert {
        (row.player_a, row.player_b): (row.mirrored_bets, row.hour_count)
        for row in actual
    } == expected


def test_hot_keys_are_detected_without_shuffling_every_row(spark):
    digest = F.when(F.col("id") <= relational.HOT_KEY_ROWS, -7).otherwise(
        F.xxhash64("id")
    )
    hot_digests = relational.find_hot_digests(
        spark.range(400_000, numPartitions=4).select(digest.alias("digest")), 400_000
    )
    assert hot_digests.collect() == [(-7,)]
    assert count_shuffled_rows(hot_digests) < 10_000


def test_pairs_match_brute_force_with_skewed_players_and_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(relational, "HOT_KEY_ROWS", 25)
    rng = random.Random(8)
    rows = [
        bet(
            HOUR * rng.randrange(6) + rng.choice([0, 0, 1, 2]),
            player_id=f"p{player}",
            bet=rng.choice([1.0, 2.0]),
        )
        for player in range(40)
        for _ in range(rng.choice([3, 5, 8]) if player % 13 else 60)
    ]
    actual = collusion.find_mirror_pairs(frame(spark, rows)).collect()
    expected = brute_force_pairs(rows)
    assert len(actual) == len(expected) > 50
    assert {
        (row.player_a, row.player_b): (row.mirrored_bets, row.hour_count)
        for row in actual
    } == expected


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = [f"{i:03}" for i in random.Random(6).sample(range(1_000), 400)]
    chain = nodes[:300]
    star = nodes[300:395]
    cycle = nodes[395:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star[1:]],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    actual = graph.connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect()
    assert sorted(actual) == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    )


def test_diffusion_runs_exactly_the_requested_steps(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("b", "d"), ("x", "y")]
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    values = initial = {node: float(node == "a") for node in adjacency}
    for _ in range(7):
        values = {
            node: 0.2 * initial[node] + 0.8 * fmean(map(values.get, neighbors))
            for node, neighbors in adjacency.items()
        }
    seeds_df = spark.createDataFrame([("a",), ("unlinked",)], "node string")
    result_df = graph.diffuse(
        spark.createDataFrame(edges, "a string, b string"),
        seeds_df,
        steps=7,
        damping=0.8,
    )
    assert {row.node: row.value for row in result_df.collect()} == pytest.approx(values)


@pytest.mark.parametrize("steps", [0, 1, 6])
def test_diffusion_leaf_values_match_per_node_computation(spark, steps):
    edges = [("hub", f"leaf{i}") for i in range(7)] + [
        ("hub", "b"),
        ("b", "c"),
        ("x", "y"),
        ("p", "q"),
    ]
    edges += [("r", "q")]
    seeds = ["leaf0", "leaf1", "b", "x"]
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    values = initial = {node: float(node in seeds) for node in adjacency}
    for _ in range(steps):
        values = {
            node: 0.2 * initial[node] + 0.8 * fmean(map(values.get, neighbors))
            for node, neighbors in adjacency.items()
        }
    seeds_df = spark.createDataFrame([(seed,) for seed in seeds * 2], "node string")
    edges_df = spark.createDataFrame(edges, "a string, b string")
    actual = graph.diffuse(edges_df, seeds_df, steps=steps, damping=0.8).collect()
    assert sorted((row.node, row.is_seed) for row in actual) == sorted(
        (node, node in seeds) for node in values
    )
    assert {row.node: row.value for row in actual} == pytest.approx(values, abs=1e-12)


def test_diffusion_does_not_shuffle_leaves_at_every_step(spark):
    edges_df = spark.range(1, 5_001).select(
        F.lit(0).cast("long").alias("a"), F.col("id").alias("b")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = graph.diffuse(
            edges_df, spark.range(1).toDF("node"), steps=4, damping=0.5
        )
        assert {row.value for row in result_df.collect()} == {0.6875, 0.3125}
    assert count_shuffled_rows(result_df) < 5_100
