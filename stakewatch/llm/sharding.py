"""Write randomly ordered training shards with a two-pass external shuffle (Sanders, 1998).

The first pass hash-partitions the records, using a seed, into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket and writes it. Concatenated, the buckets form a uniformly random permutation of
all records, which is split into shards with equal record counts. Per-digest statistics, computed up front, size the
buckets and give each task its start offset, so records are moved once and no shard is funnelled through one task.
The record count and checksum go into a manifest, which marks the folder as complete and lets readers verify a copy.
"""

import itertools
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from stakewatch.llm.links import find_run_starts
from stakewatch.llm.runtime import column, ship_package, get_parallelism
from stakewatch.operators import relational
from stakewatch.sources import folders

# Give even a small table enough buckets to distribute evenly at any likely parallelism.
_MIN_BUCKETS = 2_048
# The driver collects one count per task. At the task limit, each task gets more buckets, still processed one at a time.
_BUCKETS_PER_TASK, _MAX_TASKS = 8, 200_000
_COPIES_PER_RUN = 4_096
_MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class Manifest:
    """The expected contents of a shard folder. ``checksum`` is computed from the records before the shuffle."""

    shards: int
    records: int
    checksum: int
    seed: int
    bucket_bytes: int
    columns: dict

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load the manifest. It is written last, so an incomplete folder raises ``FileNotFoundError``."""
        return cls(**json.loads(folders.read_file(spark, f"{path}/{_MANIFEST}")))

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    @property
    def counts(self) -> np.ndarray:
        """The number of records in each shard."""
        per_shard, remainder = divmod(self.records, self.shards)
        return per_shard + (np.arange(self.shards) < remainder)


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    order = list(range(count))
    indices = np.arange(count - 1, 0, -1)
    for i, j in zip(indices.tolist(), rng.integers(indices + 1).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


@dataclass(frozen=True)
class _ShardLayout:
    """Start offsets of each task and shard in the global record order. Each task owns a contiguous range of buckets."""

    seed: int
    buckets: int
    task_starts: np.ndarray
    shard_starts: np.ndarray

    def shuffle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shuffle each of a task's buckets and assign every record a shard and slot. Input must be sorted by bucket."""

        def split_by_bucket() -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                boundaries = [
                    *find_run_starts(batch["bucket"].to_numpy()).tolist(),
                    len(batch),
                ]
                yield from (
                    batch[start:end] for start, end in itertools.pairwise(boundaries)
                )

        position = end = None
        for bucket, chunks in itertools.groupby(
            split_by_bucket(), lambda chunk: chunk["bucket"][0].as_py()
        ):
            if position is None:
                task = bucket * (len(self.task_starts) - 1) // self.buckets
                position, end = self.task_starts[task : task + 2]
            records = pa.concat_arrays([chunk["record"] for chunk in chunks])
            order = fisher_yates(
                len(records), np.random.default_rng([self.seed, bucket])
            )
            positions = position + np.arange(len(records))
            shards = np.searchsorted(self.shard_starts, positions, "right") - 1
            arrays = [
                records.take(order),
                shards.astype(np.int32),
                positions - self.shard_starts[shards],
            ]
            yield pa.record_batch(arrays, ["record", "shard", "slot"])
            position += len(records)
        if position != end:
            raise RuntimeError(
                "the records changed between two reads; store them before they are sharded"
            )


def _serialize_column(field: StructField) -> Column:
    """Serialize a column to bytes that are unique per value and independent of the session time zone."""
    value = column(field.name)
    match field.dataType:
        case BinaryType():
            return value
        case TimestampType():
            value = F.unix_micros(value)
        case ArrayType() | MapType() | StructType() | VariantType():
            timestamp_formats = dict.fromkeys(
                ["timestampFormat", "timestampNTZFormat"], "yyyy-MM-dd HH:mm:ss.SSSSSS"
            )
            value = F.to_json(value, {"timeZone": "UTC", **timestamp_formats})
    return value.cast("string").cast("binary")


def _digest_records(records: DataFrame, without: tuple[str, ...] = ()) -> DataFrame:
    """Pack each row into a ``record`` struct, and add its ``size`` and a 128-bit ``digest``.

    The columns in ``without`` are excluded from both the size and the digest.
    """
    serialized = [
        _serialize_column(field)
        for field in records.schema
        if field.name not in without
    ]
    # xxhash64 skips nulls, so also hash the lengths to encode which columns are null.
    lengths = [
        F.coalesce(F.length(value) + 1, F.lit(0)).cast("long") for value in serialized
    ]
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), *lengths, *serialized).alias(half)
            for half in ("high", "low")
        )
    )
    size = sum(length + 8 for length in lengths)
    return records.select(
        F.struct("*").alias("record"), size.alias("size"), digest.alias("digest")
    )


def _checksum(copies: Column) -> Column:
    """Aggregate the digests, weighted by ``copies``, into an order-independent checksum."""
    return F.coalesce(
        F.sum(F.col("digest.high").cast("decimal(19, 0)") * copies), F.lit(0)
    )


def _explode_copies(distinct_df: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows numbered by ``copy``, spreading them across tasks to avoid skew."""
    last_copy = F.col("copies") - 1
    runs_df = distinct_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_RUN)))
    )
    copy_numbers = F.sequence(
        "copy", F.least(F.col("copy") + _COPIES_PER_RUN - 1, last_copy)
    )
    repartitioned_df = runs_df.repartition(
        get_parallelism(distinct_df.sparkSession), "digest", "copy"
    )
    return repartitioned_df.withColumn("copy", F.explode(copy_numbers)).drop("copies")


def _add_copy_numbers(
    rows: DataFrame, duplicates_df: DataFrame, num_duplicate_digests: int
) -> DataFrame:
    """Add a ``copy`` number that distinguishes duplicate rows, so that they hash to buckets independently."""

    def number_copies(df: DataFrame) -> DataFrame:
        return _explode_copies(
            df.groupBy("digest").agg(
                F.first("record").alias("record"), F.count("*").alias("copies")
            )
        )

    if num_duplicate_digests > relational.MAX_BROADCAST_ROWS:
        return number_copies(rows)
    base_df = rows.withColumn("copy", F.lit(0).cast("long"))
    digests = F.broadcast(duplicates_df.select("digest"))
    if not num_duplicate_digests:
        return base_df
    return base_df.join(digests, "digest", "left_anti").unionByName(
        number_copies(rows.join(digests, "digest", "left_semi"))
    )


def write_shards(
    records: DataFrame,
    path: str,
    shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Write ``records`` in random order to the new folder ``path``, and return the written data.

    Adds ``shard``, the partition column, and ``slot``, the contiguous zero-based position within the shard, replacing
    any existing columns with those names. Shard counts differ by at most one, and each file holds consecutive slots.
    The order depends on the records, ``seed`` and ``bucket_bytes``, but not on partitioning or the number of shards.

    No rows are dropped: nulls and empty strings are kept, a record larger than a bucket is not split, and
    duplicate rows are placed independently of each other. An empty table produces no shards, and a table with fewer
    rows than shards omits the trailing ones. ``records`` is read more than once and must not change between reads.
    """
    if shards < 1 or bucket_bytes < 1 or seed < 0:
        raise ValueError(
            "shards and bucket_bytes must be positive, and seed must not be negative"
        )
    spark = records.sparkSession
    records = records.drop("shard", "slot")
    ship_package(spark)
    rows = _digest_records(records)
    aggregated_df = rows.groupBy("digest").agg(
        F.count("*").alias("copies"), F.sum("size").alias("size")
    )
    with folders.briefly_materialized(aggregated_df) as stats_df:
        is_duplicate = F.col("copies") > 1
        size, num_duplicate_digests, checksum = stats_df.agg(
            F.sum("size"), F.count_if(is_duplicate), _checksum(F.col("copies"))
        ).first()
        num_buckets = max(_MIN_BUCKETS, math.ceil((size or 0) / bucket_bytes))
        num_tasks = min(
            max(
                get_parallelism(spark),
                math.ceil((size or 0) / bucket_bytes / _BUCKETS_PER_TASK),
            ),
            _MAX_TASKS,
        )
        bucket = F.pmod(
            F.xxhash64(F.lit(seed), "digest", "copy"), F.lit(num_buckets)
        ).alias("bucket")
        task = F.call_function(
            "div", F.col("bucket") * num_tasks, F.lit(num_buckets)
        ).cast("int")

        duplicates_df = stats_df.filter(is_duplicate).drop("size")
        keys_df = _explode_copies(duplicates_df).union(
            stats_df.filter(~is_duplicate).select("digest", F.lit(0))
        )
        task_counts = (
            keys_df.select(bucket).groupBy(task.alias("task")).count().toArrow()
        )
        counts = np.zeros(num_tasks + 1, np.int64)
        counts[task_counts["task"].to_numpy() + 1] = task_counts["count"].to_numpy()
        schema = (
            StructType([*records.schema]).add("shard", "integer").add("slot", "long")
        )
        manifest = Manifest(
            shards,
            int(counts.sum()),
            int(checksum),
            seed,
            bucket_bytes,
            schema.jsonValue(),
        )
        shard_starts = np.cumsum(manifest.counts) - manifest.counts
        broadcast_layout = spark.sparkContext.broadcast(
            _ShardLayout(seed, num_buckets, np.cumsum(counts), shard_starts)
        )

        bucketed_df = (
            _add_copy_numbers(rows.drop("size"), duplicates_df, num_duplicate_digests)
            .select("*", bucket)
            .repartitionById(num_tasks, task)
        )
        # Row order after a Spark shuffle is nondeterministic, so sort to make task retries produce the same output.
        sorted_df = bucketed_df.sortWithinPartitions(
            "bucket", "digest.high", "digest.low"
        ).select("record", "bucket")
        output_schema = (
            StructType([sorted_df.schema["record"]])
            .add("shard", "integer")
            .add("slot", "long")
        )
        shuffled_df = sorted_df.mapInArrow(
            lambda batches: broadcast_layout.value.shuffle(batches), output_schema
        )
        output_df = shuffled_df.sortWithinPartitions("shard", "slot").select(
            "record.*", "shard", "slot"
        )
        output_df.write.partitionBy("shard").parquet(path)
    folders.write_file(
        spark, f"{path}/{_MANIFEST}", json.dumps(asdict(manifest)).encode()
    )
    return read_shards(spark, path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from a complete shard folder with their ``shard`` and ``slot``, in no particular order."""
    schema = Manifest.read(spark, path).schema
    return spark.read.schema(schema).parquet(path).select(*map(column, schema.names))


def read_shard(
    spark: SparkSession, path: str, shard: int, from_slot: int = 0
) -> DataFrame:
    """Read one shard in slot order. Resuming at ``from_slot`` skips the files before that slot.

    An empty shard returns no rows. An out-of-range shard number or an incomplete folder raises an error.
    """
    manifest = Manifest.read(spark, path)
    if not 0 <= shard < manifest.shards:
        raise ValueError(f"{path} has the shards 0 to {manifest.shards - 1}")
    reader = spark.read.schema(
        StructType([field for field in manifest.schema if field.name != "shard"])
    )
    shard_paths = [f"{path}/shard={shard}"] if manifest.counts[shard] else []
    return (
        reader.parquet(*shard_paths).filter(F.col("slot") >= from_slot).orderBy("slot")
    )


def verify_shards(spark: SparkSession, path: str) -> Manifest:
    """Validate a folder against its manifest in one scan, e.g. after a copy, and raise ``ValueError`` on a mismatch.

    A missing or duplicated file changes its shard's row count or slot sum, and a modified record changes the checksum.
    Only one row per shard is collected to the driver.
    """
    manifest = Manifest.read(spark, path)
    stored_df = read_shards(spark, path)
    by_shard = _digest_records(stored_df, without=("shard", "slot")).groupBy(
        "record.shard"
    )
    shard_stats = by_shard.agg(
        F.count("*"),
        F.sum(F.col("record.slot").cast("decimal(28, 0)")),
        _checksum(F.lit(1)),
    ).collect()
    actual = {shard: (count, slot_sum) for shard, count, slot_sum, _ in shard_stats}
    expected = {
        shard: (count, math.comb(count, 2))
        for shard, count in enumerate(manifest.counts.tolist())
        if count
    }
    if corrupt_shards := sorted(
        shard for shard in actual | expected if actual.get(shard) != expected.get(shard)
    ):
        raise ValueError(
            f"the shards {corrupt_shards} of {path} have lost or gained records"
        )
    if sum(int(checksum) for *_, checksum in shard_stats) != manifest.checksum:
        raise ValueError(f"the records in {path} are not those that were sharded")
    return manifest
