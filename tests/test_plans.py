"""Every plan compared with its reference SQL on typical, edge-case and empty tables."""

import pytest

from stakewatch.functions.clock import event_window
from stakewatch.operators import relational
from stakewatch.plans import catalogue
from stakewatch.sources.tables import read_table, table_path
from stakewatch.streaming import replay
from stakewatch.streaming.detector import with_event_watermark
from stakewatch.streaming.sinks import for_each_batch
from tests.builders import DAY, settings
from tests.compare import assert_same_rows, run_sql, get_reference_sql

PLANS = catalogue()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, sample_dir, name):
    expected = run_sql(sample_dir, get_reference_sql(PLANS[name]))
    assert expected.num_rows > 0
    assert_same_rows(PLANS[name](spark, sample_dir), expected)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql_on_edge_cases_with_hot_keys_and_multiple_batches(
    spark, odd_dir, name, monkeypatch
):
    monkeypatch.setattr(relational, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(relational, "MAX_HOT_KEYS", 20)
    expected = run_sql(odd_dir, get_reference_sql(PLANS[name]))
    assert expected.num_rows > 0
    with settings(spark, {replay.SLICE_SETTING: str(DAY)}):
        assert_same_rows(PLANS[name](spark, odd_dir), expected)


def test_replay_creates_one_delivery_per_time_slice(spark, sample_dir):
    assert (
        len(replay.replay_archive_in_time_order(spark, sample_dir)[1].deliveries) == 3
    )
    assert (
        len(replay.replay_archive_in_time_order(spark, sample_dir, DAY)[1].deliveries)
        >= 14
    )


def test_time_ordered_replay_runs_one_batch_per_slice_plus_a_final_batch(
    spark, sample_dir, tmp_path
):
    bets, archive = replay.replay_archive_in_time_order(
        spark, sample_dir, columns=["event_time"]
    )
    counts_df = with_event_watermark(bets).groupBy(event_window()).count()
    batch_sizes = []
    replay.run_replays(
        [
            for_each_batch(
                counts_df,
                str(tmp_path),
                lambda batch_df, _: batch_sizes.append(batch_df.count()),
            )
        ],
        archive,
    )
    assert [size > 0 for size in batch_sizes] == [False, True, True, True]


@pytest.mark.parametrize(
    "name", ["stream_alert_cooldown", "stored_stats_upsert", "suspicious_activity_job"]
)
def test_plan_reads_multi_file_tables(spark, odd_dir, tmp_path, name):
    for table in ("bets", "bet_lines", "game_stat_lines"):
        read_table(spark, odd_dir, table).repartition(3).write.parquet(
            table_path(str(tmp_path), table)
        )
    # Small Arrow batches also split a high-volume player's alerts into several chunks for the cooldown.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            PLANS[name](spark, str(tmp_path)),
            run_sql(odd_dir, get_reference_sql(PLANS[name])),
        )


@pytest.mark.parametrize("name", PLANS)
def test_plan_runs_on_empty_tables(spark, empty_dir, name):
    result = PLANS[name](spark, empty_dir)
    reference_sql = get_reference_sql(PLANS[name])
    if reference_sql:
        assert_same_rows(result, run_sql(empty_dir, reference_sql))
    else:
        assert result.isEmpty()
