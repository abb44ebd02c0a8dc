"""Exact counts of the late rows dropped by the watermark, with optional persistence of those rows.

Spark drops late rows only after partial aggregation, so its metric counts groups rather than rows. However, the
checkpoint records each batch's input files and watermark. Filtering those files by that watermark yields the exact
rows, in a regular distributed scan that needs no state or sketch, regardless of how many windows a batch spans.
Only batches in which Spark dropped rows are re-read. Pending batches of all stages with the same source readers
share one scan, so a lagging audit can catch up.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakewatch.functions.clock import WINDOW_SECS, period_index
from stakewatch.sources import folders
from stakewatch.sources.json_lines import read_json
from stakewatch.sources.tables import read_append_table
from stakewatch.streaming.checkpoints import (
    BatchInput,
    read_batch_input,
    list_committed_batches,
)
from stakewatch.streaming.sinks import stage_name

log = logging.getLogger(__name__)

# Reads the given files of a source directory and returns the rows that a stage consumes.
Reader = Callable[[SparkSession, list[str]], DataFrame]
# A reader that also adds the ``window_end`` column, which determines whether a row is late.
SourceReader = Reader

_FILE_BATCH_SCHEMA = pa.schema(
    {"_file": pa.string(), "closed_ms": pa.int64(), "entry": pa.int32()}
)
_AUDIT_UNAVAILABLE_MESSAGE = "cannot tell what %s dropped: %s"


@dataclass(frozen=True)
class BetSourceReader:
    """Source reader for a stage that windows bets. With sliding windows, a bet is dropped once its last window closes."""

    window_secs: int = WINDOW_SECS
    slide_secs: int | None = None
    read: Reader = read_json

    def __call__(self, spark: SparkSession, files: list[str]) -> DataFrame:
        step_secs = self.slide_secs or self.window_secs
        window_end = F.timestamp_seconds(
            period_index("event_time", step_secs) * step_secs + self.window_secs
        )
        return self.read(spark, files).withColumn("window_end", window_end)


class MicroBatch(NamedTuple):
    """Identifies a micro-batch by its stage's checkpoint and its batch ID."""

    checkpoint: str
    batch_id: int


def _strip_scheme(path: Column) -> Column:
    """Remove the URI scheme, which Spark writes with either one slash or three."""
    return F.regexp_replace(path, "^[^/]*/+", "")


def _read_late_candidates(
    spark: SparkSession, reader: SourceReader, files: Iterable[str], watermark_ms: int
) -> DataFrame:
    """Read the rows of ``files`` whose window ends at or before the watermark, adding the source path as ``_file``."""
    # Escape glob characters so that the reader treats file names literally.
    df = reader(
        spark,
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in sorted(set(files))],
    )
    source_path = _strip_scheme(
        F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))
    )
    return df.filter(
        F.col("window_end") <= F.timestamp_millis(F.lit(watermark_ms))
    ).withColumn("_file", source_path)


def _find_dropped_rows(
    spark: SparkSession, readers: Sequence[SourceReader], inputs: Sequence[BatchInput]
) -> DataFrame:
    """Return the rows dropped by each batch, with its index in ``inputs`` as ``entry``. Each file is read once."""
    max_watermark_ms = max(
        (batch_input.closed_up_to_ms for batch_input in inputs), default=0
    )
    source_dfs = [
        _read_late_candidates(
            spark,
            reader,
            chain.from_iterable(
                batch_input.files[source_index] for batch_input in inputs
            ),
            max_watermark_ms,
        )
        for source_index, reader in enumerate(readers)
    ]
    df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    )
    file_batches = [
        {"_file": file, "closed_ms": batch_input.closed_up_to_ms, "entry": batch_index}
        for batch_index, batch_input in enumerate(inputs)
        for file in chain.from_iterable(batch_input.files)
    ]
    file_batches_df = spark.createDataFrame(
        pa.Table.from_pylist(file_batches, _FILE_BATCH_SCHEMA)
    )
    df = df.join(
        file_batches_df.withColumn("_file", _strip_scheme(F.col("_file"))),
        "_file",
        "left",
    )
    unmatched_file_error = F.raise_error(
        F.concat(F.lit("an intake gave rows of a file that no batch took: "), "_file")
    )
    df = df.withColumn(
        "closed_up_to",
        F.timestamp_millis(F.coalesce("closed_ms", unmatched_file_error)),
    )
    return df.filter(F.col("window_end") <= F.col("closed_up_to")).drop(
        "_file", "closed_ms"
    )


def _count_rows_by_batch(
    df: DataFrame, batches: Sequence[MicroBatch]
) -> dict[MicroBatch, int]:
    counts_by_index = dict(df.groupBy("entry").count().collect())
    return {
        batch: counts_by_index.get(batch_index, 0)
        for batch_index, batch in enumerate(batches)
    }


@dataclass(frozen=True)
class LateDataAudit:
    """Finds the late rows that stages dropped. ``intakes`` maps each checkpoint to one reader per source directory.

    If a ``ledger`` directory is set, late rows are appended there to a table named after the stage, once per batch.
    """

    intakes: Mapping[str, Sequence[SourceReader]]
    ledger: str | None = None

    def _table(self, checkpoint: str) -> str:
        if not self.ledger:
            raise ValueError("this audit keeps no ledger")
        return f"{self.ledger}/{stage_name(checkpoint)}"

    def _entry(self, batch: MicroBatch) -> str:
        return f"{self._table(batch.checkpoint)}/batch_id={batch.batch_id}"

    def settle(
        self, spark: SparkSession, batches: Iterable[MicroBatch]
    ) -> dict[MicroBatch, int]:
        """Count the rows dropped by completed batches, and write them to the ledger if one is configured.

        Cleaning up already processed files must not fail a running job. A batch whose input files or checkpoint
        logs are missing is therefore logged as an error and omitted from the result.
        """
        pending_by_readers, counts = {}, {}
        for batch in batches:
            try:
                batch_input = read_batch_input(spark, *batch)
            except FileNotFoundError as error:
                log.error(_AUDIT_UNAVAILABLE_MESSAGE, batch, error)
            else:
                pending_by_readers.setdefault(
                    tuple(self.intakes[batch.checkpoint]), []
                ).append((batch, batch_input))
        for readers, pending in pending_by_readers.items():
            counts |= self._settle_together(spark, readers, pending)
        return counts

    def _settle_together(
        self,
        spark: SparkSession,
        readers: Sequence[SourceReader],
        pending: Sequence[tuple[MicroBatch, BatchInput]],
    ) -> dict[MicroBatch, int]:
        batches, inputs = zip(*pending)
        try:
            dropped_df = _find_dropped_rows(spark, readers, inputs)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            if not (mid := len(pending) // 2):
                log.error(_AUDIT_UNAVAILABLE_MESSAGE, batches[0], error)
                return {}
            older_counts, newer_counts = (
                self._settle_together(spark, readers, half)
                for half in (pending[:mid], pending[mid:])
            )
            return older_counts | newer_counts
        return (
            self._enter(dropped_df, batches)
            if self.ledger
            else _count_rows_by_batch(dropped_df, batches)
        )

    def _enter(
        self, dropped_df: DataFrame, batches: Sequence[MicroBatch]
    ) -> dict[MicroBatch, int]:
        """Write all batches to a temporary directory in one job, then atomically rename each partition into its table."""
        spark = dropped_df.sparkSession
        temp_dir = f"{self.ledger}/_draft-{uuid.uuid4().hex}"
        try:
            dropped_df.write.partitionBy("entry").parquet(f"{temp_dir}/rows")
            counts = _count_rows_by_batch(
                spark.read.schema(dropped_df.schema).parquet(f"{temp_dir}/rows"),
                batches,
            )
            for batch_index, batch in enumerate(batches):
                if not counts[batch]:
                    self.note_clean(spark, batch)
                elif not folders.exists(spark, self._entry(batch)):
                    folders.create(spark, self._table(batch.checkpoint))
                    folders.move(
                        spark,
                        f"{temp_dir}/rows/entry={batch_index}",
                        self._entry(batch),
                    )
        finally:
            folders.remove(spark, temp_dir)
        return counts

    def note_clean(self, spark: SparkSession, batch: MicroBatch) -> None:
        """Record that a batch dropped no rows, so that it is never re-read."""
        if self.ledger:
            folders.create(spark, self._entry(batch))

    def catch_up(self, spark: SparkSession) -> None:
        """Backfill batches that an earlier run committed but never audited, as far back as checkpoint logs are retained."""
        if self.ledger:
            committed = [
                MicroBatch(checkpoint, batch_id)
                for checkpoint in self.intakes
                for batch_id in list_committed_batches(spark, checkpoint)
            ]
            self.settle(
                spark,
                [
                    batch
                    for batch in committed
                    if not folders.exists(spark, self._entry(batch))
                ],
            )

    def read_ledger(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return all rows a stage has dropped, with their ``window_end`` and the watermark on arrival (``closed_up_to``)."""
        empty_df = _find_dropped_rows(spark, self.intakes[checkpoint], []).drop("entry")
        return read_append_table(spark, self._table(checkpoint), empty_df.schema)
