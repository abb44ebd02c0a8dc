"""File system utilities that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Directories created by ``materialize`` during the current step of ``apply_materialized_steps``.
_STEP_FOLDERS: ContextVar[list[str]] = ContextVar("step_folders")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def create(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its path. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return path


def read_file(spark: SparkSession, path: str) -> bytes:
    """Return the contents of a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Only use this on directories created by the current run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def shared_root(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave that unset. It gets a temporary folder.
    """
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark_context.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="stakewatch-"))
    return spark_context.getCheckpointDir()


def create_workspace(spark: SparkSession, name: str) -> str:
    """Create a persistent directory under the shared root for a job's outputs and checkpoints."""
    return create(spark, f"{shared_root(spark)}/stakewatch/{name}-{uuid.uuid4().hex}")


def new_scratch(spark: SparkSession) -> str:
    """Create a directory under the shared root for intermediate data. It is deleted on application exit."""
    path = create_workspace(spark, "scratch")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, to truncate lineage and survive executor loss."""
    folder = new_scratch(rows.sparkSession)
    _STEP_FOLDERS.get([]).append(folder)
    return _write_and_read_back(rows, folder)


def apply_materialized_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result as the input to the next step.

    Once a result is written, the previous result and any intermediates materialized by the step are deleted.
    A chain of any length therefore needs storage for only one step, and only its final result is retained.
    """
    previous_folders = []
    for step in steps:
        step_folders = []
        token = _STEP_FOLDERS.set(step_folders)
        try:
            rows = materialize(step(rows))
        finally:
            _STEP_FOLDERS.reset(token)
        for folder in previous_folders + step_folders[:-1]:
            remove(rows.sparkSession, folder)
        previous_folders = step_folders[-1:]
    return rows


@contextmanager
def briefly_materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data on context exit, so that micro-batches do not accumulate files."""
    folder = create_workspace(rows.sparkSession, "scratch")
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        remove(rows.sparkSession, folder)
