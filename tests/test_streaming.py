"""Tests for window finalization, checkpoint recovery and state size, with input streamed one file at a time."""

import json
import re
import time
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stakewatch.operators.detector import get_flagged_windows
from stakewatch.plans.reporting import stream_live_monitoring
from stakewatch.sources.json_lines import stream_json
from stakewatch.streaming import followup
from stakewatch.streaming.detector import alert_stream, detector_job, flag_stream
from stakewatch.streaming.monitor import run_until_stopped
from stakewatch.streaming.run import STREAM_DEFAULTS
from stakewatch.streaming.sinks import for_each_batch, to_json_folder, to_table
from tests.builders import DAY, bet, frame, land, secs_of, settings
from tests.streams import win


@pytest.mark.parametrize(
    ("files", "alerts", "dropped"),
    [
        pytest.param([[0, 4, 5], [30]], [(0, 2), (5, 1)], 0, id="window edges"),
        pytest.param([[0, 9]], [], 0, id="watermark short of the end"),
        pytest.param([[0, 10]], [(0, 1)], 0, id="watermark at the end"),
        pytest.param(
            [[0, 8], [1], [40]],
            [(0, 2), (5, 1)],
            0,
            id="behind the watermark in an open window",
        ),
        pytest.param(
            [[0], [30], [1], [40]], [(0, 1), (30, 1)], 1, id="late for a closed window"
        ),
    ],
)
def test_windows_are_emitted_once_when_watermark_reaches_window_end(
    bench, files, alerts, dropped
):
    job = [to_table(flag_stream(bench.bets), bench.output, bench.checkpoint)]
    progress_log = bench.run(
        job, *[[win(secs) for secs in event_times] for event_times in files]
    )
    assert bench.rows("window_start", "row_count") == alerts
    assert sum(record.dropped_rows for record in progress_log) == dropped


def test_detector_prints_ten_untruncated_rows_and_writes_all_alerts(bench, capsys):
    started_at = datetime.now(timezone.utc).replace(microsecond=0)
    players = [f"{'long-name-' * 5}{i}" for i in range(25)]
    bench.run(
        detector_job(bench.bets, bench.state, bench.output),
        [win(0, player_id=p) for p in players] + [bet(60)],
    )
    assert len(re.findall(r"\|(long-name-){5}\d+ *\|", capsys.readouterr().out)) == 10
    assert bench.rows("player_id") == sorted((player,) for player in players)
    ((emitted_at,),) = set(bench.rows("event_time"))
    assert (
        started_at
        <= datetime.fromisoformat(f"{emitted_at}Z")
        <= datetime.now(timezone.utc)
    )


def test_detector_restores_open_windows_without_reprocessing_files(bench):
    def run_detector(*files):
        return bench.run(
            [to_table(alert_stream(bench.bets), bench.output, bench.checkpoint)], *files
        )

    run_detector([win(0), bet(20, country="US")])
    run_detector([bet(21), bet(60)])
    assert not any(record.input_rows for record in run_detector())
    assert bench.rows("window_start", "reasons") == [
        (0, [" win_bet_ratio"]),
        (20, ["bet_multiple_countries"]),
    ]
    assert bench.state_rows() == 1


@pytest.mark.parametrize("compact_every", [1, 2, 100])
def test_watchlist_upsert_is_idempotent_on_batch_replay(bench, compact_every):
    batches = [
        [win(0), win(0, player_id="8")],
        [win(10), win(DAY)],
        [win(DAY, player_id="9")],
    ]
    for batch_id in (0, 0, 1, 1, 2, 2):
        followup.upsert_watchlist(
            get_flagged_windows(frame(bench.spark, batches[batch_id])),
            batch_id,
            bench.output,
            compact_every,
        )
    watchlist = followup.read_watchlist(bench.spark, bench.output).collect()
    actual = [
        (*row[:3], secs_of(row.first_alert), secs_of(row.last_alert), row.alert_days)
        for row in watchlist
    ]
    assert sorted(actual) == [
        ("7", 3, 3, 0, DAY, 2),
        ("8", 1, 1, 0, 0, 1),
        ("9", 1, 1, DAY, DAY, 1),
    ]


def test_watchlist_upsert_writes_only_players_in_batch(bench):
    for batch_id, rows in enumerate(
        [[win(0, player_id=str(player)) for player in range(500)], [win(10)]]
    ):
        files_before = set(bench.root.rglob("*.parquet"))
        followup.upsert_watchlist(
            get_flagged_windows(frame(bench.spark, rows)), batch_id, bench.output
        )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(bench.root.rglob("*.parquet")) - files_before
        )
        == 1
    )


def test_bets_after_alert_joins_across_batches_and_evicts_expired_state(bench):
    joined_df = followup.bets_after_alert(bench.bets.withColumn("file_id", F.lit(1)))
    files = [
        [bet(0), bet(4, country="US"), bet(5)],
        [bet(30)],
        [bet(64), bet(64), bet(65)],
        [bet(61)],
        [bet(500)],
    ]
    bench.run([to_table(joined_df, bench.output, bench.checkpoint)], *files)
    assert bench.rows("window_start", "event_time") == [
        (0, 5),
        (0, 30),
        (0, 61),
        (0, 64),
        (0, 64),
    ]
    assert [bench.state_rows(joinSide=side) for side in ("left", "right")] == [1, 0]


@pytest.mark.parametrize("are_copies", [False, True])
def test_skewed_join_key_is_spread_across_state_partitions(bench, are_copies):
    for file_index in range(8):
        land(
            bench.folder,
            [
                bet(7, event_id=0 if are_copies else 100 * file_index + i)
                for i in range(100)
            ],
        )
    joined_df = followup.bets_after_alert(bench.bets.withColumn("file_id", F.lit(1)))
    bench.run(
        [to_table(joined_df, bench.output, bench.checkpoint)],
        [bet(0), bet(4, country="US"), bet(12)],
    )
    assert len(bench.rows("event_time")) == 801
    state_df = (
        bench.spark.read.format("statestore")
        .option("joinSide", "left")
        .load(bench.checkpoint)
    )
    assert (
        state_df.groupBy("partition_id").count().agg(F.max("count")).first()[0] <= 403
    )


def test_join_state_groups_bets_by_player_minute_and_spreads_duplicates_across_partitions(
    bench,
):
    for _ in range(8):
        land(bench.folder, [bet(7)] * 300)
    joined_df = followup.bets_after_alert(bench.bets.withColumn("file_id", F.lit(1)))
    bench.run(
        [to_table(joined_df, bench.output, bench.checkpoint)],
        [bet(0), bet(4, country="US"), bet(12)],
    )
    assert len(bench.rows("event_time")) == 2_401
    state_df = (
        bench.spark.read.format("statestore")
        .option("joinSide", "left")
        .load(bench.checkpoint)
    )
    assert state_df.count() <= 25
    assert (
        max(
            count
            for _, count in state_df.groupBy("partition_id")
            .agg(F.sum(F.size("value.bets")))
            .collect()
        )
        <= 1_203
    )


def test_stage_failure_stops_all_queries(bench):
    land(bench.folder, [bet(0)])
    failing_stage = to_table(
        bench.bets.select(F.raise_error("stage broke").cast("int")),
        bench.output,
        bench.checkpoint,
    )
    with pytest.raises(StreamingQueryException, match="stage broke"):
        run_until_stopped(
            bench.spark,
            *detector_job(bench.bets, bench.state),
            failing_stage,
            poll_secs=0.1,
        )
    assert not bench.spark.streams.active


def test_stream_defaults_respect_session_config_and_are_unset_after_run(bench):
    overridden_key, default_key = list(STREAM_DEFAULTS)[1:3]
    with settings(bench.spark, {overridden_key: "false"}):
        bench.run([to_table(bench.bets, bench.output, bench.checkpoint)])
        assert [
            bench.spark.conf.get(key, None) for key in (overridden_key, default_key)
        ] == ["false", None]


def test_trigger_interval_throttles_micro_batches(bench):
    for secs in range(4):
        land(bench.folder, [bet(secs)])
    start_times = []

    def record_start_time(_batch_df, batch_id):
        start_times.append(time.time())
        if batch_id == 3:
            raise RuntimeError("enough")

    stream_df = stream_json(bench.spark, str(bench.folder), maxBytesPerTrigger="1")
    with pytest.raises(StreamingQueryException, match="enough"):
        run_until_stopped(
            bench.spark,
            for_each_batch(stream_df, bench.checkpoint, record_start_time),
            trigger_secs=3,
            poll_secs=0.1,
        )
    # Skip the first batch: a new session can take a full trigger interval to invoke the batch handler.
    assert start_times[3] - start_times[1] > 2


def test_staged_files_expire_from_sink_log_after_retention_period(bench):
    with settings(
        bench.spark, {"spark.sql.streaming.fileSink.log.compactInterval": "2"}
    ):
        for secs in (0, 1):
            time.sleep(3 * secs)
            land(bench.folder, [bet(secs)])
            bench.run(
                [
                    to_json_folder(
                        bench.bets, bench.output, bench.checkpoint, retention_secs=3
                    )
                ]
            )
        assert bench.spark.read.json(bench.output).count() == 1


def test_monitoring_logs_every_batch_of_every_stage(spark, odd_dir):
    stage_logs = stream_live_monitoring(spark, odd_dir).toPandas().groupby("stage")
    assert set(stage_logs.groups) == {
        "detector",
        "game_stats",
        "window_totals",
        "report",
    }
    assert all(
        sorted(batch_ids) == list(range(len(batch_ids)))
        for _, batch_ids in stage_logs["batch_id"]
    )
    assert (
        stage_logs["input_rows"].sum()["detector"]
        == stage_logs["input_rows"].sum()["game_stats"]
        > 1_000
    )
    assert (
        stage_logs["dropped_rows"].sum()["detector"]
        > 0
        == stage_logs["dropped_rows"].sum()["report"]
    )
    assert stage_logs["delay_secs"].max().abs().max() < 7 * DAY
    assert stage_logs["watermark_lag_secs"].max()["detector"] > 0
