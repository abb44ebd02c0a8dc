"""Late rows are counted and recorded exactly: for any backlog size, across restarts and at every stage."""

import pytest

from stakewatch.functions.clock import event_window
from stakewatch.sources.json_lines import read_json
from stakewatch.streaming.checkpoints import list_committed_batches
from stakewatch.streaming.detector import alert_stream, flag_stream
from stakewatch.streaming.late import MicroBatch, BetSourceReader, LateDataAudit
from stakewatch.streaming.monitor import QueryMonitor, run_available
from stakewatch.streaming.run import drain, running
from stakewatch.streaming.sinks import to_table
from tests.builders import bet, to_feed_line, land, secs_of, settings
from tests.streams import win


@pytest.fixture(autouse=True)
def few_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def job(bench):
    return [to_table(flag_stream(bench.bets), bench.output, bench.checkpoint)]


@pytest.fixture
def audit(bench):
    return LateDataAudit(
        {bench.checkpoint: [BetSourceReader()]}, str(bench.root / "late")
    )


def kept(bench, audit):
    ledger_df = audit.read_ledger(bench.spark, bench.checkpoint).select(
        "event_time", "window_end", "closed_up_to"
    )
    return sorted(tuple(map(secs_of, row)) for row in ledger_df.collect())


def test_counts_all_late_rows_in_backlog_of_150_000_windows(bench, job):
    backlog = [bet(5 * window) for window in range(150_000)]
    audit = LateDataAudit({bench.checkpoint: [BetSourceReader()]})
    progress = bench.run(
        job, [bet(1_000_000)], [*backlog, *backlog[::10], bet(1_000_001)], audit=audit
    )
    assert [(r.input_rows, r.dropped_rows) for r in progress if r.dropped_rows] == [
        (165_001, 165_000)
    ]


def test_each_bet_is_either_aggregated_or_recorded_as_late(bench, job, audit):
    files = [
        [win(20 * step), win(20 * step - 25), win(20 * step - 26)] for step in range(12)
    ]
    progress = bench.run(job, *files, [bet(999)], audit=audit)
    assert list((bench.root / "checkpoint" / "sources" / "0").glob("*.compact"))
    assert kept(bench, audit) == [
        (20 * step - 26, 20 * step - 25, 20 * step - 25) for step in range(1, 12)
    ]
    assert (
        sum(record.dropped_rows for record in progress)
        + sum(count for (count,) in bench.rows("row_count"))
        == 36
    )


@pytest.mark.parametrize(
    ("chained_state", "dropped"), [("true", [1]), ("false", [1, 101])]
)
def test_audit_uses_same_watermark_as_spark_after_restart(
    bench, job, audit, chained_state, dropped
):
    # Disabling no-data micro-batches simulates a query that is killed before it emits its last windows.
    options = {
        "noDataMicroBatches.enabled": "false",
        "statefulOperator.allowMultiple": chained_state,
    }
    with settings(
        bench.spark,
        {f"spark.sql.streaming.{name}": value for name, value in options.items()},
    ):
        bench.run(job, [bet(100)], [bet(200)])
        bench.run(job, [win(1), win(101)], [bet(900)], audit=audit)
    assert [row[0] for row in kept(bench, audit)] == dropped
    assert bench.rows("window_start") == [(100,)] * (101 not in dropped)


def test_reprocessed_or_unaudited_batch_is_recorded_exactly_once(bench, job, audit):
    bench.run(job, [bet(100)], [bet(1)], audit=audit)
    bench.forget_last_commit(batch=2)
    assert [record.dropped_rows for record in bench.run(job, audit=audit)] == [1]
    bench.run(job, [bet(2)])
    run_available(bench.spark, *job, audit=audit)
    assert [row[0] for row in kept(bench, audit)] == [1, 2]


def test_bet_is_dropped_only_after_its_last_sliding_window_closes(bench):
    job = [
        to_table(
            alert_stream(bench.bets, window=event_window(10, 5)),
            bench.output,
            bench.checkpoint,
        )
    ]
    audit = LateDataAudit(
        {bench.checkpoint: [BetSourceReader(10, 5)]}, str(bench.root / "late")
    )
    bench.run(job, [bet(100)], [win(89), win(90), bet(200)], audit=audit)
    assert (kept(bench, audit), bench.rows("window_start")) == ([(89, 95, 95)], [(90,)])


def test_rereads_file_with_special_characters_and_reports_no_count_for_deleted_file(
    bench, job, audit
):
    land(bench.folder, [bet(100)])
    with running(bench.spark, *job) as queries:
        for name in ("100% [late] {é}+*.txt", "gone.txt"):
            drain(queries)
            (bench.folder / ".writing").write_text(f"{to_feed_line(bet(1))}\n" * 2)
            (bench.folder / ".writing").rename(bench.folder / name)
        drain(queries)
        (bench.folder / "gone.txt").unlink()
        progress = QueryMonitor(bench.spark, queries, audit).poll()
    assert [record.dropped_rows for record in progress if record.input_rows] == [
        0,
        2,
        None,
    ]


def test_audits_batches_evicted_from_recent_progress(bench, job, audit):
    with settings(bench.spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        with running(bench.spark, *job) as queries:
            monitor, progress = (
                QueryMonitor(bench.spark, queries, audit, {bench.checkpoint: -1}),
                [],
            )
            for files in (
                [[bet(100)], [bet(1)], [bet(99)]],
                [[bet(2)] * 2, [bet(98)], [bet(3)] * 3, [bet(97)]],
                [],
            ):
                for rows in files:
                    land(bench.folder, rows)
                    drain(queries)
                progress += monitor.poll()
    assert [(record.batch_id, record.dropped_rows) for record in progress] == list(
        enumerate([0, 0, 1, 0, 2, 0, 3, 0])
    )
    assert (progress[0].input_rows, progress[4].input_rows, progress[7].input_rows) == (
        None,
        None,
        1,
    )
    assert [row[0] for row in kept(bench, audit)] == [1, 2, 2, 3, 3, 3]


def test_pending_batches_share_one_scan_and_use_their_own_watermarks(bench, job):
    bench.run(job, [bet(100)], [bet(50), bet(150), bet(200)], [bet(50), bet(150)])
    batches = [
        MicroBatch(bench.checkpoint, batch_id)
        for batch_id in list_committed_batches(bench.spark, bench.checkpoint)
    ]
    files_per_scan = []
    reader = BetSourceReader(
        read=lambda spark, files: files_per_scan.append(len(files))
        or read_json(spark, files)
    )
    audit = LateDataAudit({bench.checkpoint: [reader]}, str(bench.root / "late"))
    for _ in range(2):
        counts = audit.settle(bench.spark, [*batches, MicroBatch(bench.checkpoint, 99)])
        assert counts == dict(zip(batches, [0, 0, 1, 0, 2], strict=True))
    assert files_per_scan == [3, 3]
    assert kept(bench, audit) == [(50, 55, 95), (50, 55, 195), (150, 155, 195)]
    assert [folder.name for folder in (bench.root / "late").iterdir()] == ["checkpoint"]

    shuffling_reader = BetSourceReader(
        read=lambda spark, files: read_json(spark, files).repartition(2)
    )
    with pytest.raises(Exception, match="a file that no batch took"):
        LateDataAudit({bench.checkpoint: [shuffling_reader]}).settle(
            bench.spark, batches
        )
