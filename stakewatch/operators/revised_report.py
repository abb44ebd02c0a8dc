"""A merge-on-read game report, updated incrementally from daily deliveries so that late bets revise past windows.

Each delivery appends only its own statistics, which are merged with the stored rows at read time. Pending
deliveries are periodically compacted into the affected day partitions, so a single late bet does not trigger
a partition rewrite every time. The table supports one writer at a time.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakewatch.functions.clock import event_window, utc_day
from stakewatch.functions.money import EUR_ONLY, convert_to_usd
from stakewatch.operators.report import rollup_measure_aggregates, measure_aggregates
from stakewatch.schemas import GAME_MEASURES_SCHEMA
from stakewatch.sources import folders
from stakewatch.sources.stored import read_current, upsert

DELIVERIES_PER_COMPACTION = 10

_KEY_COLUMNS = ["bet_day", "game_name", "window_start"]


def _report_schema() -> StructType:
    base_schema = StructType.fromDDL(
        "bet_day date, game_name string, window_start timestamp, delivered_on array<date>"
    )
    return StructType([*base_schema, *GAME_MEASURES_SCHEMA])


def _list_delivery_days(spark: SparkSession, directory: str) -> set[str]:
    return {
        path.rsplit("/", 1)[1]
        for path in folders.glob_paths(spark, f"{directory}/delivery=*")
    }


def _list_pending_deliveries(spark: SparkSession, path: str) -> set[str]:
    return _list_delivery_days(spark, f"{path}/_deliveries") - _list_delivery_days(
        spark, f"{path}/_folded"
    )


def _read_deliveries(spark: SparkSession, path: str, partitions: set[str]) -> DataFrame:
    return spark.read.schema(_report_schema()).parquet(
        *(f"{path}/_deliveries/{partition}" for partition in partitions)
    )


def _merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into ``stored``, skipping applied deliveries so an interrupted compaction never double-counts."""
    combined = stored.withColumn("contained", F.col("delivered_on")).unionByName(
        changes, allowMissingColumns=True
    )
    is_applied = F.array_contains(
        F.max("contained").over(Window.partitionBy(*_KEY_COLUMNS)),
        F.col("delivered_on")[0],
    )
    return (
        combined.withColumn(
            "is_repeat", F.isnull("contained") & is_applied.eqNullSafe(True)
        )
        .filter(~F.col("is_repeat"))
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.sort_array(F.flatten(F.collect_list("delivered_on"))).alias(
                "delivered_on"
            ),
            *rollup_measure_aggregates(),
        )
    )


def merge_delivery(
    bets: DataFrame, path: str, fold_every: int = DELIVERIES_PER_COMPACTION
) -> None:
    """Add a delivery (all bets that arrived on one UTC day) to the report at ``path``.

    Deliveries may arrive in any order or several at once. Each is committed atomically, and the write is
    idempotent. Compaction runs once ``fold_every`` deliveries are pending.
    """
    spark = bets.sparkSession
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    window_start = F.col("window.start")
    grouped = convert_to_usd(bets, EUR_ONLY).groupBy(
        "game_name", event_window(), utc_day("arrived_at").alias("delivery")
    )
    derived_columns = {
        "bet_day": utc_day(window_start),
        "window_start": window_start,
        "delivered_on": F.array("delivery"),
    }
    grouped.agg(*measure_aggregates()).withColumns(derived_columns).drop(
        "window"
    ).write.partitionBy("delivery").parquet(temp_path)
    for partition in _list_delivery_days(spark, temp_path) - _list_delivery_days(
        spark, folders.create(spark, f"{path}/_deliveries")
    ):
        folders.move(
            spark, f"{temp_path}/{partition}", f"{path}/_deliveries/{partition}"
        )
    folders.remove(spark, temp_path)

    if len(pending := _list_pending_deliveries(spark, path)) >= fold_every:
        upsert(_read_deliveries(spark, path, pending), path, "bet_day", _merge_changes)
        for partition in pending:
            folders.create(spark, f"{path}/_folded/{partition}")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the report at ``path``: measures per game and window, with their delivery dates in ``delivered_on``.

    Day partitions unaffected by pending deliveries are read as stored, without a shuffle.
    """
    changes = _read_deliveries(spark, path, _list_pending_deliveries(spark, path))
    stored = read_current(spark, path, _report_schema())
    is_affected = F.col("bet_day").isin(
        [day for (day,) in changes.select("bet_day").distinct().collect()]
    )
    return stored.filter(~is_affected).unionByName(
        _merge_changes(stored.filter(is_affected), changes)
    )
