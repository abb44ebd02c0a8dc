"""Raw feed and archive maintenance: compaction of landed files and data erasure for closed accounts."""

import hashlib
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakewatch.functions.clock import utc_day
from stakewatch.operators.relational import (
    drop_nulls,
    join_totals,
    get_latest_records,
    skew_safe_join,
)
from stakewatch.operators.verdicts import FRAUD, get_latest_verdicts
from stakewatch.sources import folders
from stakewatch.sources.stored import replace_table, list_superseded_partitions

MANIFEST = "file_name string, arrival_day date, line_count bigint, byte_count bigint, checksum string"
_ERASURE_AUDIT = (
    "erased_players long, erased_rows long, rows long, superseded_folders array<string>"
)
_LINE = ["file_name", "line_no", "arrived_at", "line"]
LINES_PER_FILE = 2_000_000


class VerificationError(RuntimeError):
    """Raised when written data does not match the expected output."""


def build_manifest(lines: DataFrame) -> DataFrame:
    """Compute the line count, byte count and SHA-256 checksum of each file in the archived ``lines``.

    A checksum needs a file's lines in order, so one task processes the whole file, one batch at a time.
    """

    # Keep this function self-contained so it can run on executors that do not have this package installed.
    def summarize_files(batches):
        columns = ["file_name", "arrival_day", "line_count", "byte_count", "checksum"]

        def to_record_batch(file_stats):
            return pa.RecordBatch.from_pylist(
                [
                    dict(zip(columns, (*stats[:4], stats[4].hexdigest())))
                    for stats in file_stats
                ]
            )

        file_stats = []
        for batch in filter(len, batches):
            content = batch["content"].cast(pa.large_binary())
            file_names = batch["file_name"]
            offsets = np.frombuffer(content.buffers()[1], np.int64)[content.offset :]
            is_boundary = pc.not_equal(file_names[1:], file_names[:-1]).to_numpy(
                zero_copy_only=False
            )
            starts = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]
            file_keys = zip(
                *(batch[column].take(starts).to_pylist() for column in columns[:2])
            )
            for start, end, (file_name, arrival_day) in zip(
                starts, [*starts[1:], len(batch)], file_keys
            ):
                if not file_stats or file_stats[-1][0] != file_name:
                    file_stats.append([file_name, arrival_day, 0, 0, hashlib.sha256()])
                chunk = content.buffers()[2][offsets[start] : offsets[end]]
                file_stats[-1][2] += end - start
                file_stats[-1][3] += len(chunk)
                file_stats[-1][4].update(chunk)
            if len(file_stats) > 1:
                yield to_record_batch(file_stats[:-1])
                file_stats = file_stats[-1:]
        if file_stats:
            yield to_record_batch(file_stats)

    content = F.concat("line", F.lit("\n")).cast("binary").alias("content")
    sorted_lines = lines.repartition("file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    return sorted_lines.select("file_name", "arrival_day", content).mapInArrow(
        summarize_files, MANIFEST
    )


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Read the manifest of the archive at ``root``, with one row per landed file."""
    paths = folders.glob_paths(spark, f"{root}/run-*/manifest")
    return (
        spark.read.schema(MANIFEST).parquet(*paths)
        if paths
        else spark.createDataFrame([], MANIFEST)
    )


def compact_landed(
    lines: DataFrame, root: str, lines_per_file: int = LINES_PER_FILE
) -> DataFrame:
    """Compact new landed files into the archive at ``root`` and return its full manifest.

    Each run writes its lines, partitioned by their file's first arrival day, and their manifest to a staging
    directory. That is renamed to ``run-...`` only once the lines read back exactly match the landed ones, so
    a failed run commits nothing. Concurrent writers are not supported.
    """
    spark = lines.sparkSession
    run_id = uuid.uuid4().hex
    new_lines = skew_safe_join(
        lines.select(*_LINE),
        read_manifest(spark, root).select("file_name"),
        ["file_name"],
        "left_anti",
    )
    file_stats = new_lines.groupBy("file_name").agg(
        utc_day(F.min("arrived_at")).alias("arrival_day"), F.count("*").alias("lines")
    )
    dated_lines = join_totals(new_lines, file_stats, ["file_name"], "lines").drop(
        "lines"
    )
    staging_path = f"{root}/_draft-{run_id}"
    if not dated_lines.isEmpty():
        sorted_lines = dated_lines.hint(
            "rebalance", "arrival_day"
        ).sortWithinPartitions("arrival_day", "file_name", "line_no")
        sorted_lines.write.option("maxRecordsPerFile", lines_per_file).partitionBy(
            "arrival_day"
        ).parquet(f"{staging_path}/lines")
        staged_lines = spark.read.schema(dated_lines.schema).parquet(
            f"{staging_path}/lines"
        )
        signed_lines = new_lines.withColumn("sign", F.lit(1)).union(
            staged_lines.select(*_LINE, F.lit(-1))
        )
        if (
            not signed_lines.groupBy(*_LINE)
            .agg(F.sum("sign").alias("surplus"))
            .filter("surplus != 0")
            .isEmpty()
        ):
            raise VerificationError(
                f"the lines in {staging_path} differ from the landed ones"
            )
        build_manifest(staged_lines).write.parquet(f"{staging_path}/manifest")
        folders.move(spark, staging_path, f"{root}/run-{run_id}")
    return read_manifest(spark, root)


def _trim_player_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("player_id", F.trim("player_id"))


def find_players_to_erase(accounts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the trimmed ``player_id`` of each currently closed account, excluding confirmed fraud."""
    latest_accounts = get_latest_records(
        _trim_player_id(drop_nulls(accounts, "changed_at")),
        ["player_id"],
        ["changed_at", "change_id"],
    )
    fraud_verdicts = get_latest_verdicts(_trim_player_id(reviews)).filter(
        F.col("label") == FRAUD
    )
    return (
        latest_accounts.filter(F.col("status") == "closed")
        .join(fraud_verdicts, "player_id", "left_anti")
        .select("player_id")
    )


def erase_players(bets: DataFrame, players: DataFrame, root: str) -> DataFrame:
    """Rewrite the archive at ``root/bets`` with the id and country of ``players`` set to null, and return it.

    All bets are retained with an ``erased`` flag, so per-game metrics do not change. The staged table replaces
    the old one only if it passes verification. An audit record without ids is then appended to ``root/audit``.
    It lists the ``superseded_folders``, which may still contain the players' ids until they are deleted.
    """
    players = folders.materialize(
        drop_nulls(players, "player_id")
        .select(F.col("player_id").alias("bare_id"))
        .distinct()
    )

    def join_players(rows: DataFrame) -> DataFrame:
        return rows.join(players, F.trim("player_id") == F.col("bare_id"), "left")

    is_erased = F.isnotnull("bare_id")
    redacted_cols = {
        name: F.when(~is_erased, F.col(name)) for name in ("player_id", "country")
    }
    bet_day = F.coalesce(utc_day("event_time").cast("string"), F.lit("undated"))
    redacted_bets = (
        join_players(bets)
        .withColumns({**redacted_cols, "erased": is_erased, "bet_day": bet_day})
        .drop("bare_id")
    )
    row_count, erased_count, player_count = (
        join_players(bets)
        .agg(F.count("*"), F.count("bare_id"), F.count_distinct("bare_id"))
        .first()
    )

    def verify_erasure(staged_bets: DataFrame) -> None:
        actual_counts = tuple(
            join_players(staged_bets)
            .agg(F.count("*"), F.count_if("erased"), F.count("bare_id"))
            .first()
        )
        if actual_counts != (row_count, erased_count, 0):
            raise VerificationError(
                f"the draft has {actual_counts} rows, erased rows and ids left, not {(row_count, erased_count, 0)}"
            )

    spark = bets.sparkSession
    table_path = f"{root}/bets"
    stored_bets = replace_table(
        redacted_bets.hint("rebalance", "bet_day"),
        table_path,
        "bet_day",
        verify=verify_erasure,
    )
    audit = spark.createDataFrame(
        [
            (
                player_count,
                erased_count,
                row_count,
                list_superseded_partitions(spark, table_path),
            )
        ],
        _ERASURE_AUDIT,
    )
    audit.withColumn("erased_at", F.current_timestamp()).coalesce(1).write.mode(
        "append"
    ).json(f"{root}/audit")
    return stored_bets.drop("bet_day")
