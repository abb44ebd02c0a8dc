"""Jobs that process JSON lines captured from the report's two staging directories."""

from pyspark.sql import DataFrame, SparkSession

from stakewatch.functions.clock import DAY_SECS
from stakewatch.operators import staging
from stakewatch.schemas import MEASURE_FIELDS
from stakewatch.sources.folders import create_workspace
from stakewatch.sources.stored import read_current
from stakewatch.sources.tables import read_append_table, read_line_table
from stakewatch.streaming import replay
from stakewatch.streaming.report import (
    current_stats_job,
    current_stats_rows,
    join_staged,
)
from stakewatch.streaming.sinks import to_console

# Staged records are sparse over their time range, so they are replayed in longer time slices than bets.
STAGED_SLICE_SECS = 90 * DAY_SECS


def _read_staged_line_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_line_table(spark, data_dir, name)
        for name in ("game_stat_lines", "window_total_lines")
    ]


def stored_report_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the report's join stage over the stored JSON lines, and return the joined rows."""
    line_tables = _read_staged_line_tables(spark, data_dir)
    stats_replay, totals_replay = (
        replay.replay_lines_in_time_order(lines, "prev_window.end", STAGED_SLICE_SECS)
        for lines in line_tables
    )
    report_df = join_staged(spark, stats_replay.source, totals_replay.source)
    work_dir = create_workspace(spark, "report-join")
    replay.run_replays(
        [to_console(report_df, f"{work_dir}/checkpoint", f"{work_dir}/report")],
        stats_replay,
        totals_replay,
    )
    return read_append_table(spark, f"{work_dir}/report", report_df.schema)


def stored_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored game statistics and upsert them into a table with the latest row per game and window."""
    lines, stats_replay = replay.replay_table_in_place(
        spark, data_dir, "game_stat_lines"
    )
    work_dir = create_workspace(spark, "current-stats")
    replay.run_replays(
        current_stats_job(lines, f"{work_dir}/stats", f"{work_dir}/checkpoint"),
        stats_replay,
    )
    latest_stats = read_current(
        spark, f"{work_dir}/stats", current_stats_rows(lines).schema
    )
    return latest_stats.select(
        *staging.STATS_KEY, *MEASURE_FIELDS, "event_time", "file_name"
    )


def stored_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile window totals with game statistics, flagging mismatches and windows that the join would drop."""
    return staging.reconcile(*_read_staged_line_tables(spark, data_dir))


def stored_stats_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored statistics by game and day, for use when the raw bets are no longer available."""
    return staging.compute_daily_rollup(
        staging.current_stats(read_line_table(spark, data_dir, "game_stat_lines"))
    )


def stored_emission_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between window end and emission time per stage and day."""
    return staging.compute_emission_lag(*_read_staged_line_tables(spark, data_dir))
