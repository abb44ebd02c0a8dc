"""Tests for packing rows into arrays by key."""

import pytest
from pyspark.sql import functions as F

from stakewatch.streaming import parcels
from tests.builders import settings


@pytest.mark.parametrize("bytes_at_once", [1, 2**20])
def test_packs_each_row_exactly_once_under_its_key(spark, monkeypatch, bytes_at_once):
    monkeypatch.setattr(parcels, "_BYTES_AT_ONCE", bytes_at_once)
    id_col = F.col("id")
    df = spark.range(1_000, numPartitions=2).select(
        (id_col % 3).cast("string").alias("name"),
        F.struct((id_col % 2).alias("start")).alias("block"),
        F.when(id_col % 5 > 0, id_col % 50).alias("value"),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        packed = parcels.pack_rows_by_key(
            df, ["name", "block"], "rows", parcel_rows=20
        ).collect()
        assert (
            parcels.pack_rows_by_key(
                df.filter("value < 0"), ["name", "block"], "rows"
            ).collect()
            == []
        )
    unpacked = [
        (chunk.name, chunk.block, row.value) for chunk in packed for row in chunk.rows
    ]
    assert sorted(unpacked, key=str) == sorted(map(tuple, df.collect()), key=str)
    assert max(len(chunk.rows) for chunk in packed) == 20 and len(packed) <= 60
