"""Ingestion from the landing directory: typed loads, validation and merging into the archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakewatch.functions.clock import utc_day
from stakewatch.operators.relational import drop_nulls, skew_safe_join
from stakewatch.schemas import ARCHIVE_SCHEMA, BET_FIELDS
from stakewatch.sources.folders import materialize
from stakewatch.sources.json_lines import parse_lines
from stakewatch.sources.stored import split_into_tables
from stakewatch.sources.tables import read_append_table


def load_lines(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Rebuild the typed bets table and the quarantine table of lines not fully parsed, under ``root``.

    A line with a type mismatch goes to both: its parsed fields form a bet, and its raw text needs review.
    """
    is_ok = F.col("status") == "ok"
    is_malformed = F.col("status") == "broken"
    parsed = parse_lines(lines).withColumn("line", F.when(~is_ok, F.col("line")))
    tables = split_into_tables(parsed, root, bets=~is_malformed, quarantine=~is_ok)
    return tables["bets"].drop("line"), tables["quarantine"].select(
        "file_name", "line_no", "status", "line"
    )


def _quality_checks() -> dict[str, Column]:
    def is_blank(col_name: str) -> Column:
        return F.isnull(col_name) | (F.trim(col_name) == "")

    return {
        "no_time": F.isnull("event_time"),
        "no_player": is_blank("player_id"),
        "no_game": is_blank("game_name"),
        "no_amount": F.isnull("bet") | F.isnull("win"),
        "negative_bet": F.col("bet") < 0,
        "negative_online": F.col("online_time_secs") < 0,
        "unknown_currency": F.isnull("currency_code")
        | ~F.col("currency_code").isin("EUR", "USD"),
        "bad_country": F.isnull("country") | ~F.col("country").rlike(r"\A[A-Z]{2}\z"),
        "future_time": F.col("event_time") > F.col("arrived_at"),
    }


def with_failed_checks(bets: DataFrame) -> DataFrame:
    """Add ``failed_checks``, an archived bet's data quality failures that would distort alerts or reports."""
    failed_checks = F.array(
        *[F.when(condition, name) for name, condition in _quality_checks().items()]
    )
    # Unlike array_compact, array_except drops the nulls without falling back from codegen.
    return bets.withColumn(
        "failed_checks", F.array_except(failed_checks, F.array(F.lit(None)))
    )


def validate(bets: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Rebuild the clean and quarantine tables under ``root``. Each input row goes to exactly one of them."""
    is_valid = F.size("failed_checks") == 0
    tables = split_into_tables(
        with_failed_checks(bets), root, clean=is_valid, quarantine=~is_valid
    )
    return tables["clean"].drop("failed_checks"), tables["quarantine"]


def append_to_archive(bets: DataFrame, path: str) -> None:
    """Append bets to the archive at ``path``, partitioned by ``bet_day``."""
    rebalanced = bets.withColumn("bet_day", utc_day("event_time")).hint(
        "rebalance", "bet_day"
    )
    rebalanced.write.mode("append").partitionBy("bet_day").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive at ``path``, including its ``bet_day`` partition column."""
    return read_append_table(spark, path, ARCHIVE_SCHEMA)


def merge_landed(lines: DataFrame, path: str) -> None:
    """Insert the landed bets that are not yet in the archive at ``path``.

    Bets are deduplicated on all nine fields. An inserted bet has a null ``file_id`` and the earliest
    ``arrived_at`` among its duplicates. Only the archive partitions for days in ``lines`` are read.
    """
    landed_bets = materialize(
        drop_nulls(parse_lines(lines), "event_time")
        .groupBy(*BET_FIELDS)
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    bet_days = [
        day for (day,) in landed_bets.select(utc_day("event_time")).distinct().collect()
    ]
    # An anti join can only split skewed partitions on its left side, so deduplicate the right side first.
    existing_bets = (
        read_archive(lines.sparkSession, path)
        .filter(F.col("bet_day").isin(bet_days))
        .select(*BET_FIELDS)
        .distinct()
    )
    new_bets = skew_safe_join(landed_bets, existing_bets, BET_FIELDS, "left_anti")
    append_to_archive(
        new_bets.select(
            *BET_FIELDS, F.lit(None).cast("long").alias("file_id"), "arrived_at"
        ),
        path,
    )
