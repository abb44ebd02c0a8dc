"""Jobs produce the same results when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.operators import report
from stakewatch.operators.players import filter_attributed_bets
from stakewatch.plans import alerts_sql, reporting_sql
from stakewatch.sources.stored import replace_table
from stakewatch.sources.tables import read_table
from stakewatch.streaming import cooldown, followup, replay
from stakewatch.streaming.detector import flag_stream
from tests.builders import DAY
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def dying(spark):
    """Yield a DataFrame wrapper that fails the first attempt of each task after a few rows."""
    retries = spark.sparkContext.accumulator(0)

    def inject_failures(df: DataFrame) -> DataFrame:
        processed = []

        @F.udf("boolean")
        def fail_first_attempt():
            if TaskContext.get().attemptNumber() > 0:
                retries.add(1)
            elif len(processed) == 5:
                raise OSError("executor lost")
            processed.append(True)
            return True

        return df.filter(fail_first_attempt.asNondeterministic()())

    yield inject_failures
    assert retries.value > 0


def test_backfill_tolerates_task_retries(spark, odd_dir, tmp_path, dying):
    report_df = dying(
        report.build_game_report(dying(read_table(spark, odd_dir, "bets")))
    )
    stored_df = replace_table(
        report_df.withColumn("part", F.lit(0)), str(tmp_path), "part"
    ).drop("part")
    assert_same_rows(stored_df, run_sql(odd_dir, reporting_sql.GAME_REPORT_BACKFILL))


def test_upsert_after_stateful_operator_tolerates_task_retries(
    spark, odd_dir, tmp_path, dying
):
    bets, archive = replay.replay_archive_in_time_order(spark, odd_dir, DAY)
    alerts = dying(flag_stream(filter_attributed_bets(bets)))
    watchlist_path = str(tmp_path / "watchlist")
    replay.run_replays(
        followup.watchlist_job(
            alerts, watchlist_path, str(tmp_path / "checkpoint"), compact_every=4
        ),
        archive,
    )
    assert_same_rows(
        followup.read_watchlist(spark, watchlist_path),
        run_sql(odd_dir, alerts_sql.STREAM_WATCHLIST_UPSERT),
    )


def test_cooldown_tolerates_task_retries(spark, odd_dir, dying):
    bets, archive = replay.replay_archive_in_time_order(spark, odd_dir, DAY)
    notifications = dying(
        cooldown.apply_cooldown(flag_stream(filter_attributed_bets(bets)), buckets=3)
    )
    assert_same_rows(
        replay.replay_to_table(notifications, archive),
        run_sql(odd_dir, alerts_sql.STREAM_ALERT_COOLDOWN),
    )
