"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Concurrent streaming queries exceed Spark's default codegen cache size of 100 compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# For checkpoints on local disk, where the default checkpoint file manager spawns several processes per file rename.
LOCAL_DISK_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def build_session(
    name: str = "stakewatch", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a SparkSession with the UTC time zone. If ``master`` is omitted, the launcher's setting applies."""
    builder = SparkSession.builder.appName(name).config(map=_DEFAULT_CONFIG | settings)
    return (builder.master(master) if master else builder).getOrCreate()
