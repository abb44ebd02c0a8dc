"""Replay of stored tables through the streaming jobs, for backtests and backfills.

A table is partitioned into *deliveries* in a single pass. Each delivery is then moved as a unit into the stream's
source directory, and the job processes it before the next one lands. No rows are modified or added.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stakewatch.functions.clock import DAY_SECS, period_index
from stakewatch.functions.json_fields import parse_timestamp
from stakewatch.sources import folders
from stakewatch.sources.tables import read_append_table, read_table, table_path
from stakewatch.streaming.run import drain, running, state_partitions
from stakewatch.streaming.sinks import to_table

# A replay processes one event-time slice per micro-batch. This session config overrides the maximum
# slice duration for all replays.
SLICE_SETTING = "spark.stakewatch.replay.sliceSecs"
SLICE_SECS = 7 * DAY_SECS

# Archive slices are also capped at about this many rows per core. Higher volume then produces more batches
# rather than larger ones, so neither state size nor task memory grows with it.
ROWS_PER_CORE_SETTING = "spark.stakewatch.replay.rowsPerCore"
ROWS_PER_CORE = 200_000

_UNDATED = "undated"


@dataclass(frozen=True)
class Replay:
    """Deliveries staged under ``root``, to be moved into the directories matched by the ``source`` glob."""

    spark: SparkSession
    source: str
    root: str | None = None
    deliveries: tuple[str, ...] = ()
    in_time_order: bool = False
    # If slices are capped by row count, the batch boundaries in epoch seconds.
    cuts: tuple[int, ...] | None = None

    def is_light(self, secs: int) -> bool:
        """Return whether every ``secs`` interval of event time is known to hold at most a few batches of rows."""
        return self.cuts is not None and all(
            end - start > secs for start, end in zip(self.cuts, self.cuts[2:])
        )

    def land(self, delivery: str) -> str:
        """Make one delivery visible to streams reading ``source``, and return its directory."""
        landed_dir = f"{self.root}/landed/{delivery}"
        folders.move(self.spark, f"{self.root}/waiting/delivery={delivery}", landed_dir)
        return landed_dir

    def stream(self, template_df: DataFrame) -> DataFrame:
        """Read a Parquet replay as a stream, using the schema of ``template_df``."""
        return self.spark.readStream.schema(template_df.schema).parquet(self.source)


def replay_by_delivery(
    df: DataFrame, delivery: Column, *, text_column: str | None = None
) -> Replay:
    """Stage ``df`` for replay in lexicographic order of ``delivery``, as Parquet or as text lines from ``text_column``."""
    spark = df.sparkSession
    root = folders.new_scratch(spark)
    data_columns = [text_column] if text_column else df.columns
    writer = df.select(*data_columns, delivery.alias("delivery")).write.partitionBy(
        "delivery"
    )
    writer.format("text" if text_column else "parquet").save(f"{root}/waiting")
    landed_dir = folders.create(spark, f"{root}/landed")
    pending_dirs = folders.glob_paths(spark, f"{root}/waiting/delivery=*")
    return Replay(
        spark,
        f"{landed_dir}/*",
        root,
        tuple(path.rsplit("=", 1)[1] for path in pending_dirs),
    )


def _compute_time_boundaries(df: DataFrame, event_time: Column) -> list[int]:
    """Return sorted epoch seconds that split ``df`` into slices of about one micro-batch each. May contain duplicates."""
    spark = df.sparkSession
    num_cores = min(spark.sparkContext.defaultParallelism, state_partitions(spark))
    num_slices = math.ceil(
        df.count()
        / (
            num_cores
            * int(spark.conf.get(ROWS_PER_CORE_SETTING, None) or ROWS_PER_CORE)
        )
    )
    if num_slices < 2:
        return []
    quantiles = [i / num_slices for i in range(1, num_slices)]
    (boundaries,) = df.agg(
        F.percentile_approx(F.unix_seconds(event_time), quantiles, 20 * num_slices)
    ).first()
    return boundaries or []


def _bisect_boundaries(
    epoch_secs: Column, cuts: Sequence[int], offset: int = 0
) -> Column:
    """Count the sorted ``cuts`` at or before ``epoch_secs``, using binary search."""
    if not cuts:
        return F.lit(offset)
    mid = len(cuts) // 2
    right_branch = _bisect_boundaries(epoch_secs, cuts[mid + 1 :], offset + mid + 1)
    return F.when(
        epoch_secs < cuts[mid], _bisect_boundaries(epoch_secs, cuts[:mid], offset)
    ).otherwise(right_branch)


def _replay_by_time_slice(
    df: DataFrame,
    event_time: Column,
    slice_secs: int,
    text_column: str | None = None,
    cuts: Sequence[int] = (),
) -> Replay:
    """Stage ``df`` in ``event_time`` slices so that no row is late. Rows without a timestamp arrive with the first slice.

    Slices are also split at each epoch second in ``cuts``.
    """
    period = period_index(
        event_time, int(df.sparkSession.conf.get(SLICE_SETTING, None) or slice_secs)
    )
    slice_index = period + _bisect_boundaries(F.unix_seconds(event_time), cuts)
    delivery = F.when(
        period >= 0, F.lpad(slice_index.cast("string"), 13, "0")
    ).otherwise(_UNDATED)
    replay = replay_by_delivery(df, delivery, text_column=text_column)
    if _UNDATED in replay.deliveries:
        replay.land(_UNDATED)
    return replace(
        replay,
        deliveries=tuple(name for name in replay.deliveries if name != _UNDATED),
        in_time_order=True,
    )


def replay_table_in_place(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, Replay]:
    """Stream an input table from its existing location, as a single delivery."""
    # The file source requires a directory or a glob, and the table may be a single file.
    replay = Replay(spark, table_path(data_dir, f"[{name[0]}]{name[1:]}"))
    return replay.stream(read_table(spark, data_dir, name)), replay


def replay_archive_in_time_order(
    spark: SparkSession,
    data_dir: str,
    slice_secs: int = SLICE_SECS,
    columns: Sequence[str] = ("*",),
) -> tuple[DataFrame, Replay]:
    """Stream the ``bets`` table so that no row is late. Pass ``columns`` to copy only those that the job reads."""
    bets_df = read_table(spark, data_dir, "bets").select(*columns)
    event_time = F.col("event_time")
    cuts = tuple(_compute_time_boundaries(bets_df, event_time))
    replay = replace(
        _replay_by_time_slice(bets_df, event_time, slice_secs, cuts=cuts), cuts=cuts
    )
    return replay.stream(bets_df), replay


def replay_lines_in_time_order(
    lines_df: DataFrame, time_field: str = "event_time", slice_secs: int = SLICE_SECS
) -> Replay:
    """Stage captured JSON lines as text files, sliced by ``time_field`` so that no line is late."""
    event_time = parse_timestamp(F.get_json_object("line", f"$.{time_field}"))
    return _replay_by_time_slice(lines_df, event_time, slice_secs, text_column="line")


def split_replay_at(lines_df: DataFrame, stop_at: datetime) -> list[Replay]:
    """Split captured lines into two replays sharing one directory: those that arrived before ``stop_at``, then the rest."""
    replay = replay_by_delivery(
        lines_df,
        F.when(F.col("arrived_at") < stop_at, 1).otherwise(2),
        text_column="line",
    )
    return [
        replace(replay, deliveries=(delivery,) if delivery in replay.deliveries else ())
        for delivery in ("1", "2")
    ]


def run_replays(
    stages: list[DataStreamWriter], *replays: Replay, state_secs: int | None = None
) -> None:
    """Run a job until all replays are consumed. Deliveries with the same name land together.

    If no row can be late, no-data micro-batches are disabled: each batch reads a delivery and emits the windows closed
    by the previous one, as when a live job catches up. This halves the number of batches. An empty file triggers the
    final batch. Multi-stage jobs emit immediately instead, so that their stages run concurrently.

    ``state_secs`` is the maximum event time for which the job keeps a row in state. If the replays hold only a few
    batches of rows in such an interval, state is kept on the heap, where it costs about half as much.
    """

    def land_delivery(delivery: str | None) -> None:
        for replay in replays:
            if delivery in replay.deliveries:
                replay.land(delivery)

    first_delivery, *remaining_deliveries = sorted(
        {delivery for replay in replays for delivery in replay.deliveries}
    ) or [None]
    land_delivery(first_delivery)
    primary_replay = replays[0]
    skip_idle_batches = primary_replay.in_time_order and len(stages) == 1
    on_heap = state_secs is not None and all(
        replay.is_light(state_secs) for replay in replays
    )
    with running(
        primary_replay.spark,
        *stages,
        idle_batches=not skip_idle_batches,
        on_heap=on_heap,
    ) as queries:
        drain(queries)
        for delivery in remaining_deliveries:
            land_delivery(delivery)
            drain(queries)
        if skip_idle_batches:
            folders.write_file(
                primary_replay.spark, f"{primary_replay.root}/landed/end/empty", b""
            )
            drain(queries)


def replay_to_table(
    stream_df: DataFrame, *replays: Replay, state_secs: int | None = None
) -> DataFrame:
    """Run a stream over ``replays`` to completion, appending to a new table, and return that table."""
    work_dir = folders.create_workspace(stream_df.sparkSession, "stream")
    run_replays(
        [to_table(stream_df, f"{work_dir}/rows", f"{work_dir}/checkpoint")],
        *replays,
        state_secs=state_secs,
    )
    return read_append_table(
        stream_df.sparkSession, f"{work_dir}/rows", stream_df.schema
    )
