"""Streaming sinks. Each resumes from its checkpoint and writes no duplicate rows after a failure."""

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stakewatch.sources import folders
from stakewatch.sources.json_lines import FEED_JSON_OPTIONS, to_feed_format

CONSOLE_ROWS = 10

# Each stage prints from its own thread.
_CONSOLE_LOCK = threading.Lock()


def stage_name(checkpoint: str) -> str:
    """Return a stage's display name: the last segment of the checkpoint path that its query is named after."""
    return checkpoint.rstrip("/").rsplit("/", 1)[-1]


def _build_writer(
    df: DataFrame, checkpoint: str, mode: str = "append"
) -> DataStreamWriter:
    return (
        df.writeStream.queryName(checkpoint)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
    )


def to_table(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append to a Parquet directory. Spark readers see only committed files."""
    return _build_writer(df, checkpoint).format("parquet").option("path", path)


def to_json_folder(
    df: DataFrame, path: str, checkpoint: str, retention_secs: int | None = None
) -> DataStreamWriter:
    """Append JSON lines to a directory, omitting null fields and writing timestamps in UTC.

    With ``retention_secs``, older files expire from the sink's metadata log to keep it small. The files are
    not deleted, but Spark readers no longer see them.
    """
    retention_options = {"retention": f"{retention_secs}s"} if retention_secs else {}
    return (
        _build_writer(df, checkpoint)
        .format("json")
        .options(path=path, timeZone="UTC", **retention_options)
    )


def to_feed(bets_df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append bets to a directory in the feed format. Its readers never see partially written files."""
    return to_json_folder(to_feed_format(bets_df), path, checkpoint).options(
        **FEED_JSON_OPTIONS
    )


def for_each_batch(
    df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and its batch ID. The handler must be idempotent."""
    return _build_writer(df, checkpoint, mode).foreachBatch(handler)


def store_batch(batch_df: DataFrame, batch_id: int, path: str) -> str:
    """Write a micro-batch to its own partition of a Parquet directory, unless that partition already exists.

    The write is atomic: data goes to a temporary directory that readers ignore, which is then renamed.
    """
    spark = batch_df.sparkSession
    partition_dir = f"{path}/batch_id={batch_id}"
    if folders.exists(spark, partition_dir):
        # A stateful stream must still compute the batch to update its state.
        batch_df.write.format("noop").mode("append").save()
    else:
        temp_dir = f"{path}/_draft-{batch_id}-{uuid.uuid4().hex}"
        batch_df.write.parquet(temp_dir)
        folders.move(spark, temp_dir, partition_dir)
    return partition_dir


def to_console(
    df: DataFrame,
    checkpoint: str,
    output: str | None = None,
    max_rows: int = CONSOLE_ROWS,
) -> DataStreamWriter:
    """Print each batch's earliest windows untruncated, and write all rows to ``output`` if given.

    This avoids Spark's built-in console sink, which collects the whole batch to the driver just to print ten rows.
    """

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        if output:
            batch_df = spark.read.schema(batch_df.schema).parquet(
                store_batch(batch_df, batch_id, output)
            )
        # The top-N sort scans every partition, which stateful streams need in order to commit. The extra
        # row lets show() indicate that there are more rows.
        preview = batch_df.orderBy("window_start").limit(max_rows + 1).toArrow()
        if preview.num_rows:
            with _CONSOLE_LOCK:
                print(f"{stage_name(checkpoint)}, batch {batch_id}")
                spark.createDataFrame(preview).show(max_rows, truncate=False)

    return for_each_batch(df, checkpoint, show_batch)
