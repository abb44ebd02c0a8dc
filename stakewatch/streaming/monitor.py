"""Monitoring of a job's streaming queries: log metrics for each micro-batch and stop all queries if one fails."""

import json
import logging
import time
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stakewatch.functions.clock import format_interval
from stakewatch.streaming.checkpoints import list_committed_batches
from stakewatch.streaming.late import MicroBatch, LateDataAudit
from stakewatch.streaming.run import running
from stakewatch.streaming.sinks import stage_name

log = logging.getLogger(__name__)

BATCH_METRICS_SCHEMA = (
    "stage string, batch_id bigint, started_at timestamp, batch_secs double, input_rows bigint, dropped_rows bigint, "
    "watermark timestamp, newest_event timestamp, watermark_lag_secs double, delay_secs double"
)
NO_AUDIT = LateDataAudit({})


class BatchMetrics(NamedTuple):
    """Metrics for one micro-batch of one stage.

    ``dropped_rows`` counts the late rows dropped by the watermark. An exact count requires a ``LateDataAudit`` for
    the stage, because Spark counts a group of late bets as one row. It is null if rows were dropped but their input
    files were deleted before they could be counted.
    ``watermark_lag_secs`` is the time from the watermark to the batch's latest event, and ``delay_secs`` the time from
    that event to the end of the batch. If Spark no longer retains a batch's progress, only ``dropped_rows`` is known.
    """

    stage: str
    batch_id: int
    started_at: datetime | None = None
    batch_secs: float | None = None
    input_rows: int | None = None
    dropped_rows: int | None = None
    watermark: datetime | None = None
    newest_event: datetime | None = None
    watermark_lag_secs: float | None = None
    delay_secs: float | None = None


def _build_batch_metrics(
    batch: MicroBatch, progress, dropped_rows: int | None, clock_offset: timedelta
) -> BatchMetrics:
    if progress is None:
        return BatchMetrics(
            stage_name(batch.checkpoint), batch.batch_id, dropped_rows=dropped_rows
        )
    event_times = {
        name: datetime.fromisoformat(value)
        for name, value in progress.eventTime.items()
    }
    started_at = datetime.fromisoformat(progress.timestamp)
    batch_secs = progress.batchDuration / 1_000
    max_event_time = event_times.get("max")
    watermark = event_times.get("watermark")
    has_watermark_lag = max_event_time and watermark and watermark.timestamp() > 0
    return BatchMetrics(
        stage=stage_name(batch.checkpoint),
        batch_id=batch.batch_id,
        started_at=started_at,
        batch_secs=batch_secs,
        input_rows=progress.numInputRows,
        dropped_rows=dropped_rows,
        watermark=watermark,
        newest_event=max_event_time,
        watermark_lag_secs=(
            (max_event_time - watermark).total_seconds() if has_watermark_lag else None
        ),
        delay_secs=(
            (started_at + clock_offset - max_event_time).total_seconds() + batch_secs
            if max_event_time
            else None
        ),
    )


class QueryMonitor:
    """Monitors running queries and tracks the last batch logged for each.

    Spark retains progress for 100 batches, and more than that can complete while a backlog is being audited. Those
    batches are still logged and audited, using the checkpoint. ``resumed_after`` maps each checkpoint to the last batch
    ID of earlier runs; without it, logging starts at the oldest batch whose progress Spark retains.
    """

    def __init__(
        self,
        spark: SparkSession,
        queries: Sequence[StreamingQuery],
        audit: LateDataAudit = NO_AUDIT,
        resumed_after: Mapping[str, int] | None = None,
    ):
        self._spark = spark
        self._queries = queries
        self._audit = audit
        self._resumed_after = dict(resumed_after or {})
        self._last_logged: dict[str, int] = {}

    def poll(self, clock_offset: timedelta = timedelta()) -> list[BatchMetrics]:
        """Log and return metrics for the batches completed since the last call; raise if a query has failed.

        For a replay, ``clock_offset`` is the offset from now to the original arrival time of its input.
        """
        progress_by_batch = {
            batch: progress
            for query in self._queries
            for batch, progress in self._unlogged(query).items()
        }
        dropped_counts = self._dropped_rows(progress_by_batch)
        self._last_logged |= dict(progress_by_batch.keys())
        records = [
            _build_batch_metrics(
                batch, progress, dropped_counts.get(batch), clock_offset
            )
            for batch, progress in progress_by_batch.items()
        ]
        for record in records:
            level = logging.INFO if record.dropped_rows == 0 else logging.WARNING
            log.log(level, json.dumps(record._asdict(), default=str))
        for query in self._queries:
            if error := query.exception():
                raise error
        return records

    def _unlogged(self, query: StreamingQuery) -> dict:
        """Map each completed, unlogged batch, oldest first, to its progress, or to ``None`` if that is no longer retained."""
        # An idle query also reports progress, using the ID of the next batch.
        recent_progress = query.recentProgress
        checkpoint = query.name
        progress_by_id = {
            progress.batchId: progress
            for progress in recent_progress
            if "addBatch" in progress.durationMs
        }
        next_batch_id = max(
            (
                progress.batchId + (progress.batchId in progress_by_id)
                for progress in recent_progress
            ),
            default=0,
        )
        last_logged_id = (self._resumed_after | self._last_logged).get(
            checkpoint, min(progress_by_id, default=next_batch_id) - 1
        )
        return {
            MicroBatch(checkpoint, batch_id): progress_by_id.get(batch_id)
            for batch_id in range(last_logged_id + 1, next_batch_id)
        }

    def _dropped_rows(self, progress_by_batch: dict) -> dict[MicroBatch, int | None]:
        counts, batches_to_audit = {}, []
        for batch, progress in progress_by_batch.items():
            dropped_groups = (
                None
                if progress is None
                else sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
            )
            # The first batch after a restart may be a retry that the sink skips, in which case Spark counts no drops.
            has_previous_batch = (
                batch.checkpoint in self._last_logged
                or MicroBatch(batch.checkpoint, batch.batch_id - 1) in progress_by_batch
            )
            if batch.checkpoint not in self._audit.intakes:
                counts[batch] = dropped_groups
            elif dropped_groups != 0 or (batch.batch_id and not has_previous_batch):
                batches_to_audit.append(batch)
            else:
                counts[batch] = 0
                self._audit.note_clean(self._spark, batch)
        return counts | self._audit.settle(self._spark, batches_to_audit)


def _supervise(
    spark: SparkSession,
    stages: Sequence[DataStreamWriter],
    audit: LateDataAudit,
    poll_secs: float,
) -> None:
    resumed_after = {
        checkpoint: max(list_committed_batches(spark, checkpoint), default=-1)
        for checkpoint in audit.intakes
    }
    with running(spark, *stages) as queries:
        monitor = QueryMonitor(spark, queries, audit, resumed_after)
        while all(query.isActive for query in queries):
            time.sleep(poll_secs)
            monitor.poll()
        monitor.poll()


def run_until_stopped(
    spark: SparkSession,
    *stages: DataStreamWriter,
    audit: LateDataAudit = NO_AUDIT,
    trigger_secs: int | None = None,
    poll_secs: float = 2.0,
) -> None:
    """Run the stages concurrently until one terminates. A failure stops all stages and is re-raised.

    ``trigger_secs`` sets a processing-time trigger interval, so that each stage writes fewer, larger files.
    """
    if trigger_secs:
        stages = [
            stage.trigger(processingTime=format_interval(trigger_secs))
            for stage in stages
        ]
    audit.catch_up(spark)
    _supervise(spark, stages, audit, poll_secs)


def run_available(
    spark: SparkSession, *stages: DataStreamWriter, audit: LateDataAudit = NO_AUDIT
) -> None:
    """Run the stages sequentially over the currently available input, then stop."""
    audit.catch_up(spark)
    for stage in stages:
        _supervise(spark, [stage.trigger(availableNow=True)], audit, poll_secs=0.2)
