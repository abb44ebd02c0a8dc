"""Helpers to start, drain and stop a job's streaming queries together."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Applied unless already set on the session. State is stored in RocksDB so that a traffic spike or backlog cannot
# exhaust the heap. Session windows are merged before the shuffle to reduce the data shuffled for very active players.
# Checkpoints retain ten minutes of two-second batches, so the late data audit can lag by that much.
STREAM_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.minBatchesToRetain": "300",
}

# For streams whose state is known to stay small.
_ON_HEAP_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    "spark.sql.streaming.maxBatchesToRetainInMemory": "1",
}


def state_partitions(spark: SparkSession) -> int:
    """Return a new stream's state partition count: one per core by default, as each commits per batch and none coalesce."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


@contextmanager
def stream_defaults(
    spark: SparkSession, idle_batches: bool = True, on_heap: bool = False
) -> Iterator[None]:
    """Temporarily apply the streaming defaults. A query copies the session config on start, so it keeps them afterwards."""
    defaults = STREAM_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(state_partitions(spark))
    }
    defaults |= _ON_HEAP_STATE_CONFIG if on_heap else {}
    defaults["spark.sql.streaming.noDataMicroBatches.enabled"] = str(idle_batches)
    # Join state format 3 uses one state store per partition instead of four, but requires RocksDB.
    if "RocksDB" in (
        spark.conf.get(f"{_STATE_STORE_PREFIX}.providerClass", None)
        or defaults[f"{_STATE_STORE_PREFIX}.providerClass"]
    ):
        defaults["spark.sql.streaming.join.stateFormatVersion"] = "3"
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def running(
    spark: SparkSession,
    *stages: DataStreamWriter,
    idle_batches: bool = True,
    on_heap: bool = False,
) -> Iterator[list[StreamingQuery]]:
    """Start the stages in order, and stop all of them on exit, even after an error.

    With ``idle_batches`` disabled, windows closed by a batch are emitted only when more input arrives.
    ``on_heap`` keeps state on the heap instead of in RocksDB, which is faster but safe only if the state is bounded.
    """
    queries = []
    try:
        with stream_defaults(spark, idle_batches, on_heap):
            for stage in stages:
                queries.append(stage.start())
        yield queries
    finally:
        for query in queries:
            query.stop()


def drain(queries: Sequence[StreamingQuery]) -> None:
    """Block until each query, in order, has processed all available input and emitted the windows that it closes."""
    for query in queries:
        query.processAllAvailable()
