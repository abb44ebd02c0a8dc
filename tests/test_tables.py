"""Tests for versioned table storage and intermediate results in the shared directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stakewatch.operators import ingest
from stakewatch.operators.relational import get_latest_records
from stakewatch.sources import folders, stored
from stakewatch.sources.stored import (
    read_current,
    replace_table,
    list_superseded_partitions,
    upsert,
)
from stakewatch.sources.tables import read_table
from tests.builders import at, bet, to_feed_line, frame, settings


def table(spark, *rows):
    return spark.createDataFrame(rows, "key string, revision int, day int")


def content(df):
    return sorted(map(tuple, df.collect()))


def newest(old, changes):
    return get_latest_records(old.unionByName(changes), ["day", "key"], ["revision"])


def list_files(directory):
    return {path for path in directory.rglob("*") if path.is_file()}


def test_replace_table_overwrites_all_partitions(spark, tmp_path):
    replace_table(table(spark, ("a", 1, 1), ("b", 1, 2)), str(tmp_path), "day")
    assert content(replace_table(table(spark, ("c", 1, 2)), str(tmp_path), "day")) == [
        ("c", 1, 2)
    ]
    assert content(replace_table(table(spark), str(tmp_path), "day")) == []


def test_view_tracks_latest_version_and_direct_parquet_read_cannot_mix_versions(
    spark, tmp_path
):
    for rows in ([("a", 1, 1)], [], [("a", 2, 1), ("b", 1, 2)]):
        replace_table(table(spark, *rows), str(tmp_path), "day", view="rebuilt")
        assert content(spark.table("rebuilt")) == rows
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_upsert_limits_file_count_without_adaptive_execution(spark, tmp_path):
    df = spark.range(2_000).selectExpr(
        "string(id) AS key", "1 AS revision", "int(id % 3) AS day"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        upsert(df, str(tmp_path), "day", newest, files=2)
    assert 3 <= len(list(tmp_path.rglob("*.parquet"))) <= 6


def test_upsert_scales_file_count_with_partition_size(spark, tmp_path):
    df = spark.range(40_000).selectExpr(
        "string(id) AS key", "1 AS revision", "int(least(id, 1)) AS day"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        upsert(df, str(tmp_path), "day", lambda _, changes: changes, files=1)
    small_partition_files, large_partition_files = (
        len(list(tmp_path.rglob(f"day={day}/*.parquet"))) for day in (0, 1)
    )
    assert small_partition_files == 1 < large_partition_files
    assert read_current(spark, str(tmp_path)).count() == 40_000


def test_files_written_by_other_runs_are_never_deleted(spark, tmp_path, monkeypatch):
    table(spark, ("foreign", 1, 1)).write.mode("append").partitionBy("day").parquet(
        str(tmp_path)
    )
    with monkeypatch.context() as patch:
        patch.setattr(stored, "_THIS_RUN", "earlier")
        replace_table(table(spark, ("a", 1, 1)), str(tmp_path), "day")
    files_before = list_files(tmp_path)
    for revision in (2, 3):
        upsert(table(spark, ("a", revision, 1)), str(tmp_path), "day", newest)
    assert content(replace_table(table(spark, ("b", 1, 1)), str(tmp_path), "day")) == [
        ("b", 1, 1)
    ]
    assert files_before <= list_files(tmp_path)
    assert any(
        "earlier" in path for path in list_superseded_partitions(spark, str(tmp_path))
    )


def test_run_retains_only_its_latest_superseded_partition_version(spark, tmp_path):
    replace_table(table(spark, ("a", 0, 1), ("b", 0, 2)), str(tmp_path), "day")
    for revision in range(1, 5):
        snapshot_df = read_current(spark, str(tmp_path))
        upsert(table(spark, ("a", revision, 1)), str(tmp_path), "day", newest)
        assert content(snapshot_df) == [("a", revision - 1, 1), ("b", 0, 2)]
    assert len(list_superseded_partitions(spark, str(tmp_path))) == 1
    assert len(list(tmp_path.glob("_versions/version=*"))) == 3


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, tmp_path):
    df = table(spark, ("a", 1, 1), ("b", 1, 2))
    replace_table(df, str(tmp_path), "day")
    failing_df = df.withColumn(
        "revision", F.when(F.col("day") == 2, F.raise_error("task lost")).otherwise(2)
    )
    with pytest.raises(Exception, match="task lost"):
        replace_table(failing_df, str(tmp_path), "day")
    uncommitted_dir = tmp_path / "_versions" / "version=0000000003-rebuild-killed"
    table(spark, ("c", 1, 1)).write.partitionBy("day").parquet(str(uncommitted_dir))
    assert content(read_current(spark, str(tmp_path))) == content(df)
    assert content(replace_table(table(spark, ("d", 1, 1)), str(tmp_path), "day")) == [
        ("d", 1, 1)
    ]


def test_failed_write_can_be_retried_in_same_run(spark, tmp_path):
    with pytest.raises(Exception, match="task lost"):
        replace_table(
            table(spark, ("a", 1, 1)).filter(
                F.raise_error("task lost").cast("boolean")
            ),
            str(tmp_path),
            "day",
        )
    assert content(replace_table(table(spark, ("a", 1, 1)), str(tmp_path), "day")) == [
        ("a", 1, 1)
    ]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    upsert(
        table(spark, ("a", 2, 1), ("b", 1, 1), ("c", 1, 2)),
        str(tmp_path),
        "day",
        newest,
    )
    upsert(
        table(spark, ("a", 1, 1), ("b", 3, 1), ("d", 1, 3)),
        str(tmp_path),
        "day",
        newest,
    )
    assert content(read_current(spark, str(tmp_path))) == [
        ("a", 2, 1),
        ("b", 3, 1),
        ("c", 1, 2),
        ("d", 1, 3),
    ]
    assert len(list(tmp_path.glob("_versions/*/day=2"))) == 1


def test_merge_landed_is_idempotent(spark, tmp_path):
    archived_bet = bet(0, country=None)
    new_bet = bet(5, country=None)
    ingest.append_to_archive(
        frame(spark, [archived_bet, archived_bet, bet(None)]), str(tmp_path)
    )
    landed_lines = [
        {
            "file_name": "a.txt",
            "line_no": n,
            "arrived_at": at(60 - n),
            "line": to_feed_line(row),
        }
        for n, row in enumerate([archived_bet, new_bet, new_bet])
    ]
    for _ in range(2):
        ingest.merge_landed(frame(spark, landed_lines, "bet_lines"), str(tmp_path))
        archive = ingest.read_archive(spark, str(tmp_path)).collect()
        assert len(archive) == 4
        assert [
            row.arrived_at.timestamp() for row in archive if row.file_id is None
        ] == [at(58).timestamp()]


def test_union_of_valid_and_quarantined_rows_equals_input(spark, odd_dir, tmp_path):
    bets_df = read_table(spark, odd_dir, "bets")
    valid_df, quarantine_df = ingest.validate(bets_df, str(tmp_path))
    combined_df = valid_df.union(quarantine_df.drop("failed_checks"))
    assert 0 < valid_df.count() < bets_df.count() == combined_df.count()
    assert bets_df.exceptAll(combined_df).isEmpty()


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (file_path,) = folders.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_temporary_materialization_is_deleted_on_context_exit(spark):
    with folders.briefly_materialized(spark.range(3, numPartitions=1)) as df:
        (file_path,) = df.inputFiles()
        assert df.count() == 3
    assert not folders.exists(spark, file_path)


def test_materialized_steps_delete_only_their_own_intermediates(spark, scratch_left):
    def increment_id(df):
        return folders.materialize(df).selectExpr("id + 1 AS id")

    source_df = folders.materialize(spark.range(1))
    assert (
        folders.apply_materialized_steps(source_df, [increment_id] * 3).first().id,
        source_df.first().id,
    ) == (3, 0)
    assert scratch_left() == 2


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
