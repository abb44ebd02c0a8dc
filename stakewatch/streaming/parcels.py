"""Packing of rows with the same key into arrays, since streaming state cost scales with row count rather than bytes."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

PARCEL_ROWS = 128

# A task packs and flushes its buffered rows once they reach this size.
_BYTES_AT_ONCE = 32 * 2**20


def pack_rows_by_key(
    rows: DataFrame, keys: Sequence[str], name: str, parcel_rows: int = PARCEL_ROWS
) -> DataFrame:
    """Return the ``keys`` and an array column ``name`` holding the other columns of up to ``parcel_rows`` rows.

    Keys must not be null. Every input row appears in exactly one array. Packing is partition-local, with no shuffle
    or state, so a key can have many arrays. Key columns keep their watermark.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    max_buffer_bytes = _BYTES_AT_ONCE
    rows = rows.select(
        *keys, F.struct(*value_columns).alias(name), F.xxhash64(*keys).alias("_digest")
    )
    schema = StructType(
        [
            *(rows.schema[key] for key in keys),
            StructField(name, ArrayType(rows.schema[name].dataType)),
        ]
    )

    # These functions are nested so that they are pickled by value and executors do not need this package installed.
    def pack_table(table: pa.Table) -> list[pa.RecordBatch]:
        table = table.take(pc.sort_indices(table["_digest"]))
        indices = np.arange(len(table))
        is_group_start = np.arange(len(table)) == 0
        for key_column in table.select(keys).flatten().columns:
            is_group_start[1:] |= pc.not_equal(
                key_column[1:], key_column[:-1]
            ).to_numpy()
        offsets = indices[
            (indices - np.maximum.accumulate(indices * is_group_start)) % parcel_rows
            == 0
        ]
        packed_rows = pa.ListArray.from_arrays(
            np.append(offsets, len(table)), table[name].combine_chunks()
        )
        return (
            table.select(keys)
            .take(offsets)
            .append_column(name, packed_rows)
            .to_batches(10_000)
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= max_buffer_bytes:
                yield from pack_table(pa.Table.from_batches(buffer))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from pack_table(pa.Table.from_batches(buffer))

    return rows.mapInArrow(pack_partition, schema)
