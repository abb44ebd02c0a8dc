"""Plans for ingesting and exporting bets, and for monitoring feed data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakewatch.functions.money import EUR_AND_USD, EUR_ONLY
from stakewatch.operators import delivery, drift, housekeeping, ingest, lateness
from stakewatch.schemas import BET_SCHEMA, BET_FIELDS
from stakewatch.sources.folders import new_scratch, create_workspace
from stakewatch.sources.generator import generate_random_bets
from stakewatch.sources.json_lines import read_raw_feed, write_feed
from stakewatch.sources.tables import read_append_table, read_line_table, read_table
from stakewatch.streaming import replay
from stakewatch.streaming.activity import dedup_job


def generate_bets(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate random bets for load tests, matching the archive's row count. Deterministic for a given ``seed``."""
    return generate_random_bets(
        spark, read_table(spark, data_dir, "bets").count(), seed=seed
    )


def export_bets_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the archive in the feed's JSON format for the streaming jobs, and read back the raw records."""
    output = output or f"{create_workspace(spark, 'export')}/feed"
    write_feed(read_table(spark, data_dir, "bets"), output)
    return read_raw_feed(spark, output)


def load_bet_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the landing directory into a typed table and a quarantine table, and return each line's parse status."""
    lines = read_line_table(spark, data_dir, "bet_lines")
    bets, quarantine = ingest.load_lines(
        lines, output or create_workspace(spark, "load")
    )
    malformed_lines = quarantine.filter(F.col("status") == "broken")
    return bets.unionByName(malformed_lines, allowMissingColumns=True).select(
        "file_name", "line_no", "status", *BET_FIELDS
    )


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert bets to USD with both the EUR-only conversion and the one that keeps USD (the ``*_all`` columns)."""
    return read_table(spark, data_dir, "bets").select(
        "file_id",
        "event_id",
        "event_time",
        "player_id",
        EUR_ONLY.dollars("bet").alias("bet"),
        EUR_ONLY.dollars("win").alias("win"),
        EUR_ONLY.currency().alias("currency_code"),
        EUR_AND_USD.dollars("bet").alias("bet_all"),
        EUR_AND_USD.dollars("win").alias("win_all"),
        EUR_AND_USD.currency().alias("currency_all"),
    )


def merge_landed_bets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the landing directory into a copy of the archive and return the inserted bets.

    The copy is created at ``output`` unless it already exists. If ``output`` is omitted, the copy is
    temporary and is deleted when the application ends.
    """
    archive_path = output or new_scratch(spark)
    if ingest.read_archive(spark, archive_path).isEmpty():
        ingest.append_to_archive(read_table(spark, data_dir, "bets"), archive_path)
    ingest.merge_landed(read_line_table(spark, data_dir, "bet_lines"), archive_path)
    return (
        ingest.read_archive(spark, archive_path)
        .filter(F.isnull("file_id"))
        .select(*BET_FIELDS, "arrived_at")
    )


def validate_bets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the archive into valid and quarantine tables, and return the quarantined rows."""
    _, quarantine = ingest.validate(
        read_table(spark, data_dir, "bets"),
        output or create_workspace(spark, "validation"),
    )
    return quarantine


def stream_dedup_bets(
    spark: SparkSession, data_dir: str, slice_secs: int = replay.SLICE_SECS
) -> DataFrame:
    """Stream the archive and deduplicate bets that were written twice or redelivered."""
    bets, archive_replay = replay.replay_archive_in_time_order(
        spark, data_dir, slice_secs, BET_SCHEMA.fieldNames()
    )
    work_dir = create_workspace(spark, "dedup")
    replay.run_replays(
        dedup_job(bets, f"{work_dir}/bets", f"{work_dir}/checkpoint"), archive_replay
    )
    return read_append_table(spark, f"{work_dir}/bets", BET_SCHEMA)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types received each day to expose drift that the fixed schema hides."""
    return delivery.profile_schema_drift(read_line_table(spark, data_dir, "bet_lines"))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files that duplicate an earlier file, and identify the original of each."""
    return delivery.find_duplicate_files(read_table(spark, data_dir, "bets"))


def missing_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect records lost in delivery from gaps in each file's event ID sequence."""
    return delivery.missing_event_ids(read_table(spark, data_dir, "bets"))


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over a minute with no bets, during which the watermark stalls and no window can close."""
    return delivery.find_feed_gaps(read_table(spark, data_dir, "bets"))


def feed_rushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic spikes above ten times the daily median and their peak rates, for sizing the streaming jobs."""
    return delivery.find_traffic_spikes(read_table(spark, data_dir, "bets"))


def repeated_bet_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that are raised or missed only because of duplicate or redelivered bets."""
    return delivery.find_duplicate_bet_alert_changes(
        read_table(spark, data_dir, "bets")
    )


def window_closing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per hour, the delay between a window's end and the arrival of the bet that closes it."""
    return lateness.compute_window_closing_delay(read_table(spark, data_dir, "bets"))


def lateness_allowance_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bets that would be dropped at each watermark delay, from zero to one day."""
    return lateness.compute_watermark_loss(read_table(spark, data_dir, "bets"))


def clock_lead_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each clock skew limit, count the future-dated bets excluded and the other bets that are no longer late."""
    return lateness.compute_clock_skew_limit_loss(read_table(spark, data_dir, "bets"))


def late_data_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that the streaming detector misses or raises incorrectly because it drops late bets."""
    return lateness.find_late_data_alert_changes(read_table(spark, data_dir, "bets"))


def bet_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in amounts, online times, games, countries and currencies against the prior seven days."""
    return drift.compute_distribution_drift(read_table(spark, data_dir, "bets"))


def compact_landed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the landing directory's small files into a verified daily archive, and return its manifest."""
    return housekeeping.compact_landed(
        read_table(spark, data_dir, "bet_lines"),
        output or create_workspace(spark, "landed"),
    )


def erase_closed_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the archive with identifying fields nulled for closed accounts, except confirmed fraud cases."""
    accounts, reviews = (
        read_table(spark, data_dir, name)
        for name in ("player_accounts", "player_reviews")
    )
    players_to_erase = housekeeping.find_players_to_erase(accounts, reviews)
    return housekeeping.erase_players(
        read_table(spark, data_dir, "bets"),
        players_to_erase,
        output or create_workspace(spark, "erasure"),
    )
