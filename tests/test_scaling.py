"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from stakewatch.operators.relational import (
    broadcast_if_small,
    join_totals,
    skew_safe_join,
)
from stakewatch.plans import catalogue
from stakewatch.sources.json_lines import parse_lines
from stakewatch.sources.tables import read_table
from tests.builders import settings

PLANS = catalogue()


def get_final_plan(spark, capsys, df):
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_skewed_partition_is_split_when_joining_rows_to_their_aggregates(spark, capsys):
    df = spark.range(60_000, numPartitions=8).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("key")
    )
    skew_join_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_config):
        joined_df = skew_safe_join(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(spark, capsys, joined_df)
        assert joined_df.count() == 60_000


def test_hot_key_rows_are_not_shuffled(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 1_000)
    df = spark.range(90_000, numPartitions=8).select(key.alias("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_totals(df, df.groupBy("key").count(), ["key"], "count")
        partition_counts = (
            joined_df.groupBy("count", F.spark_partition_id())
            .agg(F.count("*").alias("rows"))
            .collect()
        )
    assert sum(row.rows for row in partition_counts) == 90_000
    assert [row.rows for row in partition_counts if row["count"] == 30_000] == [
        3_750
    ] * 8


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(100, True), (99, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, capsys, max_rows, is_broadcast
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(1_000).join(
            broadcast_if_small(spark.range(100), max_rows), "id"
        )
        assert (
            "BroadcastHashJoin" in get_final_plan(spark, capsys, joined_df)
        ) == is_broadcast


@pytest.mark.parametrize(
    "name",
    [
        "player_window_totals",
        "top_games_per_window",
        "alert_threshold_backtest",
        "alert_episodes",
        "country_hops",
        "stake_spikes",
        "win_streaks",
        "trailing_hour_ratio",
        "missing_event_ids",
        "feed_silences",
        "profit_rollup",
    ],
)
def test_archive_is_scanned_once_with_column_pruning(spark, capsys, odd_dir, name):
    plan = get_final_plan(spark, capsys, PLANS[name](spark, odd_dir))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert "arrived_at" not in scanned_columns
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize("name", ["top_winners", "alert_review_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, capsys, odd_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_final_plan(spark, capsys, PLANS[name](spark, odd_dir)),
    )


def test_json_is_parsed_once_regardless_of_downstream_filters(spark, capsys, odd_dir):
    bets = parse_lines(read_table(spark, odd_dir, "bet_lines")).filter(
        "bet > 1 AND status = 'ok' AND country = 'FR'"
    )
    assert get_final_plan(spark, capsys, bets).count("from_json") == 1
