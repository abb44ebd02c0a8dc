"""Readers for input tables and append-only Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stakewatch.sources import folders


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of captured raw lines, repartitioning it if it has fewer partitions than cores.

    Text compresses so well that a file of a few megabytes can take seconds to parse.
    """
    lines_df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        lines_df.repartition(parallelism, "file_name", "line_no")
        if lines_df.rdd.getNumPartitions() < parallelism
        else lines_df
    )


def read_append_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an append-only Parquet table, returning an empty DataFrame if nothing has been written yet."""
    return (
        spark.read.schema(schema)
        .parquet(folders.create(spark, path))
        .select(*schema.fieldNames())
    )
