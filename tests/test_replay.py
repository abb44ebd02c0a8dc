"""Tests for replaying archives whose time slices are too large for a single micro-batch."""

import pytest

from stakewatch.plans import catalogue, feed, feed_sql
from stakewatch.sources import folders
from stakewatch.streaming import replay
from tests.builders import DAY, bet, settings, write_tables
from tests.compare import assert_same_rows, run_sql, get_reference_sql

# Limit micro-batches to about 100 rows.
SMALL_BATCH_CONFIG = {
    replay.ROWS_PER_CORE_SETTING: "100",
    "spark.sql.shuffle.partitions": "1",
}


@pytest.fixture
def small_batches(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with settings(spark, SMALL_BATCH_CONFIG):
        yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.parametrize("rows", [300, 1_500])
def test_batch_size_stays_bounded_as_archive_grows(
    spark, tmp_path, small_batches, rows
):
    bets = [bet(secs) for secs in range(rows)] + [
        bet(None),
        bet(-9 * DAY),
        bet(9 * DAY),
    ]
    _, archive = replay.replay_archive_in_time_order(
        spark, write_tables(tmp_path, {"bets": bets})
    )
    batch_dfs = (spark.read.parquet(archive.land(name)) for name in archive.deliveries)
    batch_event_times = [
        [row.event_time for row in batch_df.collect()] for batch_df in batch_dfs
    ]
    assert max(map(len, batch_event_times)) <= 115
    assert all(
        max(earlier) < min(later)
        for earlier, later in zip(batch_event_times, batch_event_times[1:])
    )
    assert spark.read.parquet(archive.source).count() == len(bets)


def test_deduplicates_across_slices_split_by_row_count(spark, tmp_path, small_batches):
    data_dir = write_tables(
        tmp_path, {"bets": [bet(i // 4, event_id=i % 3) for i in range(300)]}
    )
    assert_same_rows(
        feed.stream_dedup_bets(spark, data_dir),
        run_sql(data_dir, feed_sql.STREAM_DEDUP_BETS),
    )


@pytest.mark.parametrize("name", ["stream_sliding_alerts", "stream_bets_after_alert"])
@pytest.mark.parametrize(("per_second", "is_on_heap"), [(1, True), (50, False)])
def test_uses_on_heap_state_store_only_when_peak_load_fits(
    spark, tmp_path, small_batches, monkeypatch, name, per_second, is_on_heap
):
    bets = [bet(i // per_second, country="FR" if i % 7 else "US") for i in range(320)]
    data_dir = write_tables(tmp_path, {"bets": [*bets, bet(999)]})
    plan = catalogue()[name]
    monkeypatch.setattr(folders, "shared_root", lambda _: str(tmp_path / "shared"))
    assert_same_rows(plan(spark, data_dir), run_sql(data_dir, get_reference_sql(plan)))
    assert any((tmp_path / "shared").rglob("*.delta")) == is_on_heap
