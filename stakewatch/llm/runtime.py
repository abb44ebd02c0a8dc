"""Shared helpers for running the corpus operators' NumPy code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakewatch.sources import folders

# Tasks process slices of about this many bytes or list elements, regardless of Spark's batch size.
MAX_SLICE_SIZE = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application.

    This also caps the Arrow batch size at ``MAX_SLICE_SIZE``, unless the session already sets one. Both the JVM
    and the Python worker hold a batch off-heap, where the default size costs hundreds of megabytes.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, MAX_SLICE_SIZE)
    sc = spark.sparkContext
    name = f"{_PACKAGE_DIR.name}.zip"
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(f"/{name}") for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    sc.addPyFile(
        folders.write_file(
            spark, f"{folders.new_scratch(spark)}/{name}", buffer.getvalue()
        )
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage with little data, which AQE would otherwise coalesce."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def column(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def cuts(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose ``sizes``, excluding the last item, sum to less than ``limit``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in zip(boundaries, boundaries[1:]))


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a text or list array into slices of bounded size. An oversized value is never split."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return (
        values[span]
        for span in cuts(lengths.fill_null(0).to_numpy() + 1, MAX_SLICE_SIZE)
    )


def rebatch_tables(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Iterator[pa.Table]:
    """Regroup batches into single-chunk tables whose row sizes, given by ``size_fn``, sum to about ``limit``."""
    pending, pending_size = [], 0
    for batch in batches:
        cum_sizes = pending_size + np.cumsum(size_fn(batch), dtype=np.int64)
        start = 0
        while (stop := int(np.searchsorted(cum_sizes, limit)) + 1) <= len(batch):
            yield pa.Table.from_batches([*pending, batch[start:stop]]).combine_chunks()
            pending = []
            cum_sizes = cum_sizes - cum_sizes[stop - 1]
            start = stop
        pending.append(batch[start:])
        pending_size = cum_sizes[-1] if len(batch) else pending_size
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending).combine_chunks()


def model_udf(
    spark: SparkSession,
    model: Any,
    compute: Callable[[Any, pa.Array], pa.Array],
    return_type: str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``compute(model, values)`` to slices of a text or list column.

    The model is broadcast, so its size must not depend on the corpus. Each worker reuses it across
    tasks, along with any results it has memoised.
    """
    ship_package(spark)
    model_bc = spark.sparkContext.broadcast(model)

    def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch):
                yield compute(model_bc.value, values)
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_model, return_type)


def with_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the struct fields ``names`` as top-level columns, replacing existing columns of the same name."""
    return df.withColumns({name: struct[name] for name in names})


def sample_predicate(
    key: Column, num_rows: Column | int, max_rows: Column | int
) -> Column:
    """Return a deterministic filter on the hash of ``key`` that samples just under ``max_rows`` rows.

    All rows pass if ``num_rows <= max_rows``. No shuffle is needed. Callers add a ``limit`` to guard against key skew.
    """
    num_rows = F.lit(num_rows)
    max_rows = F.lit(max_rows)
    return (num_rows <= max_rows) | (
        F.pmod(F.xxhash64(key), F.greatest(num_rows, F.lit(1))) < max_rows * 0.95
    )


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert Python rows to Arrow record batches of bounded size."""

    def build_batch(pending: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*pending), schema.types)
            ],
            schema,
        )

    pending, pending_size = [], 0
    for row in rows:
        pending.append(row)
        pending_size += sum(
            len(value) if isinstance(value, (str, bytes)) else 8 for value in row
        )
        if pending_size >= MAX_SLICE_SIZE:
            yield build_batch(pending)
            pending, pending_size = [], 0
    if pending:
        yield build_batch(pending)


def to_python_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    """Convert Arrow record batches to Python rows, ``chunk_size`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from zip(
                *(
                    values.to_pylist()
                    for values in batch.slice(start, chunk_size).columns
                )
            )
