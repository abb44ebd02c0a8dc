import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stakewatch.llm import queries, sharding
from stakewatch.operators import relational
from stakewatch.sources.tables import read_table
from tests.builders import settings


def in_order(sharded_df):
    """Return rows sorted by shard and slot, asserting that shards are balanced and slots are contiguous."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    counts = Counter(row.shard for row in rows)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert [(row.shard, row.slot) for row in rows] == [
        (s, n) for s in range(len(counts)) for n in range(counts[s])
    ]
    return rows


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(30)
    permutation_counts = Counter(
        tuple(sharding.fisher_yates(4, rng)) for _ in range(24_000)
    )
    assert set(permutation_counts) == set(itertools.permutations(range(4)))
    assert all(880 < count < 1_120 for count in permutation_counts.values())
    assert [sharding.fisher_yates(size, rng) for size in (0, 1)] == [[], [0]]


def test_order_matches_single_process_bucket_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "_MIN_BUCKETS", 21)
    records = spark.range(2_000)
    bucket = F.pmod(F.xxhash64(F.lit(5), "digest", F.lit(0).cast("long")), F.lit(21))
    bucketed_rows = sorted(
        sharding._digest_records(records)
        .select(bucket, "digest", "record.id")
        .collect()
    )
    expected = []
    for bucket_id, rows in itertools.groupby(bucketed_rows, lambda row: row[0]):
        ids = [row.id for row in rows]
        expected += [
            ids[i]
            for i in sharding.fisher_yates(
                len(ids), np.random.default_rng([5, bucket_id])
            )
        ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        assert [
            row.id
            for row in in_order(
                sharding.write_shards(records, f"{tmp_path}/a", 7, seed=5)
            )
        ] == expected


def test_order_depends_only_on_seed_and_is_well_shuffled(spark, tmp_path):
    def get_shuffled_ids(name, num_partitions, num_shards, seed):
        records = spark.range(5_000).repartition(num_partitions)
        sharded_df = sharding.write_shards(
            records, f"{tmp_path}/{name}", num_shards, seed=seed, bucket_bytes=500
        )
        return np.array([row.id for row in in_order(sharded_df)])

    baseline = get_shuffled_ids("a", 1, 16, 1)
    reseeded = get_shuffled_ids("b", 3, 16, 2)
    assert sorted(baseline) == list(range(5_000))
    assert (get_shuffled_ids("c", 11, 3, 1) == baseline).all()
    for other_order in (np.arange(5_000), np.roll(baseline, 1), reseeded):
        assert abs(np.corrcoef(baseline, other_order)[0, 1]) < 0.05


def test_files_contain_consecutive_slots_and_reads_are_resumable(spark, tmp_path):
    rows = in_order(sharding.write_shards(spark.range(1_000), f"{tmp_path}/a", 2))
    slots_per_file = [
        pq.read_table(file)["slot"].to_numpy()
        for file in tmp_path.glob("a/shard=1/*.parquet")
    ]
    assert len(slots_per_file) > 1 and all(
        (np.diff(slots) == 1).all() for slots in slots_per_file
    )
    resumed_df = sharding.read_shard(spark, f"{tmp_path}/a", 1, from_slot=400)
    assert [row.id for row in resumed_df.collect()] == [row.id for row in rows[900:]]


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_heavily_duplicated_row_is_distributed_evenly(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", broadcast_rows)
    records = spark.range(15_000).select(
        F.when(F.col("id") % 3 > 0, F.greatest("id", F.lit(2))).alias("id")
    )
    rows = in_order(sharding.write_shards(records, f"{tmp_path}/a", 10))
    assert Counter(row.id for row in rows) == Counter(
        row.id for row in records.collect()
    )
    assert all(
        420 < count < 580
        for count in Counter(row.shard for row in rows if row.id is None).values()
    )


def test_rejects_nondeterministic_input(spark, tmp_path):
    nondeterministic_df = spark.range(1_000).select(
        F.expr("reflect('java.util.UUID', 'randomUUID')").alias("id")
    )
    with pytest.raises(Exception, match="changed between two reads"):
        sharding.write_shards(nondeterministic_df, f"{tmp_path}/a", 2)


def test_edge_cases(spark, tmp_path):
    rows = [
        (None, None, None),
        (1, "", None),
        (1, None, ""),
        (2, "é" * 500_000, "x"),
        (3, "a", "b"),
        (3, "a", "b"),
    ]
    extra_cols = [
        "'own' AS shard",
        "1 AS bucket",
        "2 AS record",
        "3 AS digest",
        "map('k', array(lang, text)) AS `a.b`",
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    df = df.selectExpr("*", *extra_cols, "timestamp_micros(doc_id) AS seen")
    sharded_df = sharding.write_shards(df, f"{tmp_path}/a", 16, bucket_bytes=100_000)
    assert sharded_df.columns == [*df.drop("shard").columns, "shard", "slot"]
    assert [row.shard for row in in_order(sharded_df)] == list(range(6))
    assert sorted(map(str, sharded_df.drop("shard", "slot").collect())) == sorted(
        map(str, df.drop("shard").collect())
    )
    assert sharding.write_shards(df.limit(0), f"{tmp_path}/b", 16).isEmpty()
    for name, count in (("a", 6), ("b", 0)):
        assert sharding.verify_shards(spark, f"{tmp_path}/{name}").records == count
        empty_shard_df = sharding.read_shard(spark, f"{tmp_path}/{name}", 15)
        assert (empty_shard_df.columns, empty_shard_df.count()) == (
            sharded_df.drop("shard").columns,
            0,
        )
    with pytest.raises(ValueError, match="shards 0 to 15"):
        sharding.read_shard(spark, f"{tmp_path}/a", 16)


def test_detects_modified_records_missing_files_and_incomplete_writes(spark, tmp_path):
    sharding.write_shards(spark.range(300), path := f"{tmp_path}/a", 3, seed=4)
    manifest = sharding.verify_shards(spark, path)
    assert (manifest.seed, manifest.counts.tolist()) == (4, [100] * 3)

    # Simulate data corruption.
    file = next(tmp_path.glob("a/shard=1/*.parquet"))
    table = pq.ParquetFile(file).read()
    file.with_name(f".{file.name}.crc").unlink()
    pq.write_table(
        table.set_column(0, "id", pa.array([-1, *table["id"].to_pylist()[1:]])), file
    )
    with pytest.raises(ValueError, match="not those that were sharded"):
        sharding.verify_shards(spark, path)
    file.unlink()
    with pytest.raises(ValueError, match=r"shards \[1\] "):
        sharding.verify_shards(spark, path)
    (tmp_path / "a" / "_manifest.json").unlink()
    with pytest.raises(FileNotFoundError):
        sharding.read_shard(spark, path, 0)


def test_shuffled_shards_on_sample_data(spark, sample_dir):
    texts = {
        row.doc_id: (row.text or "").encode()
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    rows = in_order(queries.shuffled_shards(spark, sample_dir))
    assert rows[-1].shard == 15
    assert sorted(row[:4] + row[6:] for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    )
