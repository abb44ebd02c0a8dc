"""Game report plans: staged streaming, backfills from the archive and incremental table updates."""

import time
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stakewatch.functions.clock import flatten_window, utc_day
from stakewatch.functions.money import EUR_AND_USD
from stakewatch.operators import report, revised_report
from stakewatch.operators.relational import drop_nulls
from stakewatch.operators.staging import with_window_bounds
from stakewatch.plans.detection import DEFAULT_STOP_TIME
from stakewatch.schemas import (
    MEASURE_FIELDS,
    STAGED_GAME_STATS_SCHEMA,
    STAGED_WINDOW_TOTAL_SCHEMA,
)
from stakewatch.sources.folders import create_workspace
from stakewatch.sources.json_lines import read_json, stream_json
from stakewatch.sources.stored import read_current, replace_table
from stakewatch.sources.tables import read_append_table, read_line_table, read_table
from stakewatch.streaming import replay
from stakewatch.streaming.detector import (
    detector_checkpoint,
    detector_source_readers,
    detector_job,
    with_event_watermark,
)
from stakewatch.streaming.late import LateDataAudit
from stakewatch.streaming.monitor import (
    BATCH_METRICS_SCHEMA,
    BatchMetrics,
    QueryMonitor,
)
from stakewatch.streaming.recovery import recover_report
from stakewatch.streaming.report import (
    REPORT_ALLOWANCE_SECS,
    StagedReport,
    direct_report_job,
    hourly_totals,
    live_totals_job,
)
from stakewatch.streaming.run import drain, running
from stakewatch.streaming.sinks import stage_name, to_table

_REPORT_INPUT_COLUMNS = ["event_time", "game_name", "bet", "win", "currency_code"]


def game_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landing directory through the report's three stages and return the joined rows."""
    landing_replay = replay.replay_lines_in_time_order(
        read_line_table(spark, data_dir, "bet_lines")
    )
    staged_report = StagedReport(create_workspace(spark, "report"))
    output = f"{staged_report.state_dir}/report"
    replay.run_replays(
        staged_report.job(stream_json(spark, landing_replay.source), output),
        landing_replay,
    )
    return read_append_table(spark, output, staged_report.rows(spark).schema)


def game_stats_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the report's first stage and read back the committed game statistics."""
    landing_replay = replay.replay_lines_in_time_order(
        read_line_table(spark, data_dir, "bet_lines")
    )
    staged_report = StagedReport(create_workspace(spark, "game-stats"))
    replay.run_replays(
        [staged_report.stats_stage(stream_json(spark, landing_replay.source))],
        landing_replay,
    )
    return with_window_bounds(
        read_json(spark, staged_report.stats_folder, STAGED_GAME_STATS_SCHEMA)
    )


def window_totals_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the report's second stage and read back the committed window totals."""
    landing_replay = replay.replay_lines_in_time_order(
        read_line_table(spark, data_dir, "bet_lines")
    )
    staged_report = StagedReport(create_workspace(spark, "window-totals"))
    replay.run_replays(
        [staged_report.totals_stage(stream_json(spark, landing_replay.source))],
        landing_replay,
    )
    return with_window_bounds(
        read_json(spark, staged_report.totals_folder, STAGED_WINDOW_TOTAL_SCHEMA)
    )


def game_report_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = DEFAULT_STOP_TIME
) -> DataFrame:
    """Stop all stages mid-stream and resume them from their checkpoints to demonstrate exactly-once output."""
    staged_report = StagedReport(create_workspace(spark, "report-restart"))
    output = f"{staged_report.state_dir}/report"
    for run_number, landing_replay in enumerate(
        replay.split_replay_at(read_table(spark, data_dir, "bet_lines"), stop_at),
        start=1,
    ):
        bets = stream_json(spark, landing_replay.source)
        report_df = staged_report.rows(spark).withColumn(
            "closed_in_run", F.lit(run_number)
        )
        join_stage = to_table(report_df, output, staged_report.checkpoint("report"))
        replay.run_replays(
            [
                staged_report.stats_stage(bets),
                staged_report.totals_stage(bets),
                join_stage,
            ],
            landing_replay,
        )
    return read_append_table(spark, output, report_df.schema).select(
        "window_start",
        "game_name",
        "bet_count",
        "total_bet",
        "profit",
        "profit_total",
        "closed_in_run",
    )


def recover_unfinished_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_at: datetime = DEFAULT_STOP_TIME,
) -> DataFrame:
    """Stop the totals and join stages mid-stream, then recover the unemitted report rows after the feed ends."""
    staged_report = StagedReport(create_workspace(spark, "report-recovery"))
    emitted_path = f"{staged_report.state_dir}/report"
    report_df = staged_report.rows(spark)
    before_stop, after_stop = replay.split_replay_at(
        read_table(spark, data_dir, "bet_lines"), stop_at
    )
    bets = stream_json(spark, before_stop.source)
    join_stage = to_table(report_df, emitted_path, staged_report.checkpoint("report"))
    replay.run_replays(
        [staged_report.stats_stage(bets), staged_report.totals_stage(bets), join_stage],
        before_stop,
    )
    replay.run_replays([staged_report.stats_stage(bets)], after_stop)
    output = output or f"{staged_report.state_dir}/owed"
    return recover_report(
        spark,
        staged_report.state_dir,
        output,
        read_append_table(spark, emitted_path, report_df.schema),
    )


def game_report_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Rebuild the report table from the full archive, including late bets."""
    report_df = report.build_game_report(read_table(spark, data_dir, "bets"))
    rebalanced_df = report_df.withColumn("bet_day", utc_day("window_start")).hint(
        "rebalance", "bet_day"
    )
    return replace_table(
        rebalanced_df, output or create_workspace(spark, "report"), "bet_day", view
    ).drop("bet_day")


def stream_report_all_currencies(
    spark: SparkSession, data_dir: str, slice_secs: int = replay.SLICE_SECS
) -> DataFrame:
    """Stream the report, including USD bets, without intermediate staging."""
    bets, archive_replay = replay.replay_archive_in_time_order(
        spark, data_dir, slice_secs, _REPORT_INPUT_COLUMNS
    )
    work_dir = create_workspace(spark, "direct-report")
    replay.run_replays(
        direct_report_job(
            bets, f"{work_dir}/report", f"{work_dir}/checkpoint", EUR_AND_USD
        ),
        archive_replay,
    )
    return read_append_table(
        spark, f"{work_dir}/report", report.build_game_report(bets).schema
    )


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive by arrival date, dropping late bets whose windows the watermark has closed."""
    bets = drop_nulls(read_table(spark, data_dir, "bets"), "event_time").select(
        *_REPORT_INPUT_COLUMNS, "arrived_at"
    )
    arrival_replay = replay.replay_by_delivery(bets, utc_day("arrived_at"))
    watermarked_bets = with_event_watermark(
        arrival_replay.stream(bets), REPORT_ALLOWANCE_SECS
    )
    return replay.replay_to_table(
        flatten_window(
            report.window_totals(watermarked_bets, F.count("*").alias("row_count"))
        ),
        arrival_replay,
    )


def incremental_report_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each daily delivery into the stored statistics so that late bets update earlier windows."""
    bets = drop_nulls(read_table(spark, data_dir, "bets"), "event_time").select(
        *_REPORT_INPUT_COLUMNS, "arrived_at"
    )
    arrival_replay = replay.replay_by_delivery(bets, utc_day("arrived_at"))
    table_path = create_workspace(spark, "merged-report")
    for day in arrival_replay.deliveries:
        revised_report.merge_delivery(
            spark.read.schema(bets.schema).parquet(arrival_replay.land(day)), table_path
        )
    return revised_report.read_report(spark, table_path).select(
        "game_name",
        "window_start",
        *MEASURE_FIELDS,
        F.size("delivered_on").cast("long").alias("deliveries"),
        F.array_max("delivered_on").alias("last_delivery"),
    )


def stream_live_game_totals(
    spark: SparkSession, data_dir: str, slice_secs: int = replay.SLICE_SECS
) -> DataFrame:
    """Upsert hourly totals per game as bets stream in, and return the final table."""
    bets, archive_replay = replay.replay_archive_in_time_order(
        spark, data_dir, slice_secs, _REPORT_INPUT_COLUMNS
    )
    work_dir = create_workspace(spark, "live-totals")
    replay.run_replays(
        live_totals_job(bets, f"{work_dir}/totals", f"{work_dir}/checkpoint"),
        archive_replay,
    )
    return read_current(spark, f"{work_dir}/totals", hourly_totals(bets).schema).drop(
        "bet_day"
    )


def _run_monitored_daily_replay(
    spark: SparkSession,
    data_dir: str,
    build_writers: Callable[[DataFrame], list[DataStreamWriter]],
    audit: LateDataAudit,
) -> list[BatchMetrics]:
    """Replay the landing directory through a job, one arrival date at a time, and return its micro-batch metrics."""
    lines = read_table(spark, data_dir, "bet_lines")
    arrival_date = utc_day("arrived_at")
    landing_replay = replay.replay_by_delivery(
        read_line_table(spark, data_dir, "bet_lines"), arrival_date, text_column="line"
    )
    last_arrival_micros = dict(
        lines.groupBy(arrival_date.cast("string"))
        .agg(F.max(F.unix_micros("arrived_at")))
        .collect()
    )
    batch_metrics = []
    with running(
        spark, *build_writers(stream_json(spark, landing_replay.source))
    ) as queries:
        monitor = QueryMonitor(spark, queries, audit)
        for delivery in landing_replay.deliveries:
            clock_offset = timedelta(
                microseconds=last_arrival_micros[delivery] - time.time_ns() // 1_000
            )
            landing_replay.land(delivery)
            drain(queries)
            batch_metrics += monitor.poll(clock_offset)
    return batch_metrics


def stream_live_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector and the report concurrently while replaying the landing directory by arrival date.

    Returns one row of metrics per stage and micro-batch, including the number of late bets dropped. Latency is
    measured as if the day's last file had just arrived.
    """
    work_dir = create_workspace(spark, "live")
    staged_report = StagedReport(work_dir)
    audit = LateDataAudit(detector_source_readers(work_dir) | staged_report.intakes())
    batch_metrics = _run_monitored_daily_replay(
        spark,
        data_dir,
        lambda bets: [*detector_job(bets, work_dir), *staged_report.job(bets)],
        audit,
    )
    return spark.createDataFrame(batch_metrics, BATCH_METRICS_SCHEMA)


def stream_dropped_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every bet that the streaming detector or report drops as late, and return the audit log.

    The landing directory is replayed by arrival date. The result has one row per bet and ``stage`` that dropped it,
    with the end of the bet's window and that stage's watermark at the time.
    """
    work_dir = create_workspace(spark, "late-bets")
    staged_report = StagedReport(work_dir)
    audit = LateDataAudit(
        detector_source_readers(work_dir) | staged_report.intakes(), f"{work_dir}/late"
    )
    _run_monitored_daily_replay(
        spark,
        data_dir,
        lambda bets: [*detector_job(bets, work_dir), staged_report.stats_stage(bets)],
        audit,
    )
    detector_late_bets, report_late_bets = (
        audit.read_ledger(spark, checkpoint).select(
            F.lit(stage_name(checkpoint)).alias("stage"), "*"
        )
        for checkpoint in (
            detector_checkpoint(work_dir),
            staged_report.checkpoint("game_stats"),
        )
    )
    return detector_late_bets.union(report_late_bets)


def late_bet_report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct report windows that dropped late bets, using only the staged statistics and the late-data audit log."""
    staged_report = StagedReport(create_workspace(spark, "corrections"))
    audit = LateDataAudit(staged_report.intakes(), f"{staged_report.state_dir}/late")
    _run_monitored_daily_replay(
        spark, data_dir, lambda bets: [staged_report.stats_stage(bets)], audit
    )
    emitted_stats = with_window_bounds(
        read_json(spark, staged_report.stats_folder, STAGED_GAME_STATS_SCHEMA)
    )
    return report.corrections(
        emitted_stats, audit.read_ledger(spark, staged_report.checkpoint("game_stats"))
    )


def real_money_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from deduplicated real-money bets, excluding demo games and including USD bets."""
    return report.compute_real_money_stats(read_table(spark, data_dir, "bets"))


def top_games_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three games by total stake in each window, alongside the window's total profit."""
    return report.rank_top_games(read_table(spark, data_dir, "bets"))
