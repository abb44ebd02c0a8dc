from pyspark.sql import functions as F

from stakewatch.llm import links


def test_entries_sharing_an_id_are_distributed_across_bucket_tiles(spark):
    entries = spark.range(1_200).select(
        F.lit(7).alias("node"),
        F.col("id").alias("version"),
        F.lit(0).alias("bucket"),
        F.lit(1).alias("load"),
    )
    entries = entries.join(links.count_bucket_blocks(entries, 100), "bucket")
    tile_sizes = [
        row["count"]
        for row in links.replicate_to_tiles(entries, "version")
        .groupBy("tile")
        .count()
        .collect()
    ]
    assert len(tile_sizes) == 12 * 13 // 2
    assert max(tile_sizes) < 300
