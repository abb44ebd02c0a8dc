"""Read batch metadata from streaming checkpoints, and persist settings that must not change across restarts.

Spark retains the logs of a stream's last ``spark.sql.streaming.minBatchesToRetain`` batches.
This module reads those logs but never modifies them.
"""

import json
import uuid
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stakewatch.sources import folders


class BatchInput(NamedTuple):
    """The ``files`` that a batch read from each source, and the watermark it used to drop late data."""

    files: tuple[tuple[str, ...], ...]
    closed_up_to_ms: int


def _get_or_store_setting(
    spark: SparkSession, checkpoint: str, name: str, value: object
) -> str:
    path = f"{checkpoint}/settings/{name}"
    if not folders.exists(spark, path):
        folders.move(
            spark,
            folders.write_file(
                spark, f"{path}.{uuid.uuid4().hex}", str(value).encode()
            ),
            path,
        )
    return folders.read_file(spark, path).decode()


def validate_checkpoint_settings(
    spark: SparkSession, checkpoint: str, **settings: object
) -> str:
    """Persist ``settings`` on a stream's first start, reject changed values on restart, and return ``checkpoint``.

    Spark validates only the state schema, not its semantics. It would otherwise mix five-second and ten-second
    windows, or add dollars to a running total in euros.
    """
    for name, value in settings.items():
        if (
            stored_value := _get_or_store_setting(spark, checkpoint, name, value)
        ) != str(value):
            raise ValueError(
                f"{checkpoint} was started with {name}={stored_value}; {value} needs a new checkpoint"
            )
    return checkpoint


def get_pinned_setting(
    spark: SparkSession, checkpoint: str, name: str, value: int | None, default: int
) -> int:
    """Return an integer setting that a stream's state keys depend on, such as the number of buckets or salts.

    The first start persists ``value``, or ``default`` if it is None, and restarts reuse it. Passing a different
    value on restart raises an error, because state lookups would otherwise miss silently.
    """
    if value is None:
        return int(_get_or_store_setting(spark, checkpoint, name, default))
    if value < 1:
        raise ValueError(f"{name} must be positive")
    validate_checkpoint_settings(spark, checkpoint, **{name: value})
    return value


def list_committed_batches(spark: SparkSession, checkpoint: str) -> list[int]:
    """List the committed batch IDs still retained in the checkpoint, oldest first."""
    return sorted(
        int(path.rsplit("/", 1)[1])
        for path in folders.glob_paths(spark, f"{checkpoint}/commits/[0-9]*")
    )


def _read_offsets(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> tuple[int, list[int]]:
    """Return a batch's watermark and its end log offset for each file source."""
    version, metadata, *sources = (
        folders.read_file(spark, f"{checkpoint}/offsets/{batch_id}")
        .decode()
        .splitlines()
    )
    if version != "v1":
        raise ValueError(
            f"{checkpoint} logs its offsets in the unknown format {version}"
        )
    log_offsets = [
        -1 if source == "-" else json.loads(source)["logOffset"] for source in sources
    ]
    return json.loads(metadata)["batchWatermarkMs"], log_offsets


def _read_source_log_entry(
    spark: SparkSession, log_dir: str, log_offset: int
) -> list[str]:
    if folders.exists(spark, compact_path := f"{log_dir}/{log_offset}.compact"):
        # A compacted log lists every file since the stream started, so use Spark to filter it to this offset.
        entries = (
            spark.read.schema("path string, batchId long")
            .json(compact_path)
            .filter(F.col("batchId") == log_offset)
        )
        return [entry.path for entry in entries.collect()]
    _version, *entries = folders.read_file(
        spark, f"{log_dir}/{log_offset}"
    ).splitlines()
    return [json.loads(entry)["path"] for entry in entries]


def _list_source_files(
    spark: SparkSession, log_dir: str, first_offset: int, last_offset: int
) -> list[str]:
    return [
        unquote(path)
        for offset in range(first_offset, last_offset + 1)
        for path in _read_source_log_entry(spark, log_dir, offset)
    ]


def read_batch_input(spark: SparkSession, checkpoint: str, batch_id: int) -> BatchInput:
    """Return the input of one batch of a file stream. Raises ``FileNotFoundError`` if its logs have been purged."""
    watermark, end_offsets = _read_offsets(spark, checkpoint, batch_id)
    previous_watermark, start_offsets = (
        _read_offsets(spark, checkpoint, batch_id - 1)
        if batch_id
        else (0, [-1] * len(end_offsets))
    )
    files = tuple(
        tuple(
            sorted(
                _list_source_files(
                    spark, f"{checkpoint}/sources/{source_index}", start + 1, end
                )
            )
        )
        for source_index, (start, end) in enumerate(zip(start_offsets, end_offsets))
    )
    # Spark drops late data using the previous batch's watermark, unless multiple stateful operators are disabled.
    uses_previous_watermark = (
        spark.conf.get("spark.sql.streaming.statefulOperator.allowMultiple").lower()
        == "true"
    )
    return BatchInput(
        files, previous_watermark if uses_previous_watermark else watermark
    )
