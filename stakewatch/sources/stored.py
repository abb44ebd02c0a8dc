"""Versioned, partitioned Parquet tables that support rebuilds and upserts without overwriting files.

Every write adds a ``version=...`` directory, which is committed by a completion marker. The table consists of
the latest committed version of each partition since the last rebuild, so a failed write leaves it unchanged
and readers never see a partial write. Concurrent writers are not supported.

Versions are stored in a hidden directory that Spark's readers skip, so reading the table path directly fails
instead of mixing versions. Use ``read_current``, or the view published by a rebuild.

Each run cleans up only the superseded partitions that it wrote itself. Those left by earlier runs are
returned by ``list_superseded_partitions`` and must be removed manually.
"""

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakewatch.sources import folders

FILES_PER_PARTITION = 8

_HIDDEN, _COMPLETE = "_versions", "_complete"
_REBUILD, _UPDATE = "rebuild", "update"
_THIS_RUN = uuid.uuid4().hex[:12]

Versions = dict[str, list[str]]
Verifier = Callable[[DataFrame], None]


def _versions(spark: SparkSession, path: str) -> Versions:
    """Map each of the table's version directories, oldest first, to the names of its entries."""
    pattern = f"{path}/{_HIDDEN}/version=*"
    versions = {
        folder.rsplit("/", 1)[1]: [] for folder in folders.glob_paths(spark, pattern)
    }
    for entry in folders.glob_paths(spark, f"{pattern}/*"):
        version, name = entry.split("/")[-2:]
        versions.setdefault(version, []).append(name)
    return versions


def _partition_paths(versions: Versions) -> list[str]:
    return [
        f"{version}/{name}"
        for version, names in versions.items()
        for name in names
        if "=" in name
    ]


def _current_partition_paths(versions: Versions) -> set[str]:
    """Return the relative ``version/partition`` paths that make up the current table."""
    latest_paths = {}
    for version, names in versions.items():
        if _COMPLETE in names:
            latest_paths = {} if _REBUILD in version else latest_paths
            latest_paths |= {
                rel_path.split("/")[1]: rel_path
                for rel_path in _partition_paths({version: names})
            }
    return set(latest_paths.values())


def list_superseded_partitions(spark: SparkSession, path: str) -> list[str]:
    """List the partition directories that are no longer part of the table at ``path``."""
    versions = _versions(spark, path)
    return [
        f"{path}/{_HIDDEN}/{rel_path}"
        for rel_path in sorted(
            set(_partition_paths(versions)) - _current_partition_paths(versions)
        )
    ]


def read_current(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Read the table at ``path``, optionally pruned to the partition values in ``only``. Empty tables need ``schema``."""
    current_paths = sorted(_current_partition_paths(_versions(spark, path)))
    selected_paths = [
        f"{path}/{_HIDDEN}/{rel_path}"
        for rel_path in current_paths
        if only is None or rel_path.rsplit("=", 1)[1] in only
    ]
    reader = spark.read.option("basePath", f"{path}/{_HIDDEN}")
    if schema is None:
        return reader.parquet(*selected_paths).drop("version")
    if not selected_paths:
        return spark.range(0).select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
    return reader.schema(schema).parquet(*selected_paths).select(*schema.fieldNames())


def _write_version(
    rows: DataFrame,
    path: str,
    partition_col: str,
    kind: str,
    verify: Verifier | None = None,
) -> str:
    spark = rows.sparkSession
    previous_versions = _versions(spark, path)
    version_number = (
        max(
            (
                int(version.removeprefix("version=").split("-")[0])
                for version in previous_versions
            ),
            default=0,
        )
        + 1
    )
    version_dir = f"{path}/{_HIDDEN}/version={version_number:010}-{kind}-{_THIS_RUN}"
    rows.write.partitionBy(partition_col).parquet(version_dir)
    if verify:
        verify(spark.read.schema(rows.schema).parquet(version_dir))
    folders.create(spark, f"{version_dir}/{_COMPLETE}")

    # Retain the partitions superseded by this write until the next write, so in-flight reads can finish.
    retained_paths = _current_partition_paths(previous_versions)
    for version, names in previous_versions.items():
        if version.endswith(_THIS_RUN):
            version_paths = set(_partition_paths({version: names}))
            is_obsolete = _UPDATE in version and version_paths.isdisjoint(
                retained_paths
            )
            for obsolete_path in (
                [version] if is_obsolete else version_paths - retained_paths
            ):
                folders.remove(spark, f"{path}/{_HIDDEN}/{obsolete_path}")
    return version_dir


def replace_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions present in ``rows``, leaving the others unchanged.

    ``partition_col`` must be a non-null, low-cardinality column with simple values, such as a date.
    """
    _write_version(rows, path, partition_col, _UPDATE)


def replace_table(
    rows: DataFrame,
    path: str,
    partition_col: str,
    view: str | None = None,
    verify: Verifier | None = None,
) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``rows``, and return the stored table.

    ``verify`` receives the written rows before the commit and can abort it by raising. If ``view`` is given,
    that catalog view is then created or replaced to point at the new version.
    """
    spark = rows.sparkSession
    version_dir = _write_version(rows, path, partition_col, _REBUILD, verify)
    if view:
        has_data = bool(folders.glob_paths(spark, f"{version_dir}/{partition_col}=*"))
        column_types = {
            f"`{field.name}`": field.dataType.simpleString() for field in rows.schema
        }
        select_list = ", ".join(
            f"CAST({name if has_data else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
        source_clause = f"FROM parquet.`{version_dir}`" if has_data else "WHERE false"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {select_list} {source_clause}"
        )
    return read_current(spark, path, rows.schema)


def split_into_tables(
    rows: DataFrame, root: str, **conditions: Column
) -> dict[str, DataFrame]:
    """Rebuild one table per condition under ``root``, in a single pass and as a single version."""
    table_names = F.array(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
    _write_version(
        rows.withColumn("table", F.explode(table_names)).filter(F.isnotnull("table")),
        root,
        "table",
        _REBUILD,
    )
    return {
        name: read_current(rows.sparkSession, root, rows.schema, only=[name])
        for name in conditions
    }


def _repartition_for_write(
    rows: DataFrame, partition_col: str, files: int
) -> DataFrame:
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return rows.hint("rebalance", partition_col)
    return rows.repartition(
        partition_col, F.pmod(F.xxhash64(*rows.columns), F.lit(files))
    )


def upsert(
    changes_df: DataFrame,
    path: str,
    partition_col: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    files: int = FILES_PER_PARTITION,
) -> None:
    """Merge ``changes_df`` into the table at ``path``, reading and writing only the affected partitions.

    ``merge_fn(existing_df, changes_df)`` returns the new contents of those partitions. It must be idempotent,
    because a stream that stops right after the write replays the same batch. With adaptive query execution
    (AQE), the number of files per partition depends on its size. When AQE is disabled, as it is downstream
    of a stateful streaming operator, each partition has at most ``files`` files.
    """
    with folders.briefly_materialized(changes_df) as batch_df:
        affected_partitions = {
            value
            for (value,) in batch_df.select(F.col(partition_col).cast("string"))
            .distinct()
            .collect()
        }
        if affected_partitions:
            merged_df = merge_fn(
                read_current(
                    batch_df.sparkSession,
                    path,
                    batch_df.schema,
                    only=affected_partitions,
                ),
                batch_df,
            )
            replace_partitions(
                _repartition_for_write(merged_df, partition_col, files),
                path,
                partition_col,
            )
