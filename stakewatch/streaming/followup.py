"""Downstream alert processing: the watchlist, payout holds, and a pipeline that runs all follow-up stages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stakewatch.functions.clock import (
    WINDOW_SECS,
    event_window,
    seconds_between,
    utc_day,
)
from stakewatch.operators.detector import (
    COUNTRY_RULE,
    DETECTOR_WATERMARK_DELAY_SECS,
    CountryCountMethod,
    count_countries,
)
from stakewatch.operators.players import filter_attributed_bets
from stakewatch.operators.triage import alert_count_increments
from stakewatch.sources import folders
from stakewatch.sources.json_lines import read_json
from stakewatch.sources.stored import read_current, replace_table
from stakewatch.streaming.checkpoints import (
    validate_checkpoint_settings,
    get_pinned_setting,
)
from stakewatch.streaming.cooldown import COOLDOWN_SECS, cooldown_job
from stakewatch.streaming.detector import flag_stream, with_event_watermark
from stakewatch.streaming.late import BetSourceReader, SourceReader, Reader
from stakewatch.streaming.parcels import pack_rows_by_key
from stakewatch.streaming.sinks import for_each_batch, store_batch, to_table

# The stream's state keys depend on both values, so they must not change after the first start.
HOLD_SECS, HOLD_SALTS = 60, 16

BATCHES_PER_COMPACTION = 100


def _aggregate_alert_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in alert_count_increments()],
        F.min("first_alert").alias("first_alert"),
        F.max("last_alert").alias("last_alert"),
        F.count("*").alias("rows"),
    )


def _read_daily_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Return alert counts per player and day, merging the last compaction with all subsequent batches."""
    counts_ddl = ", ".join(f"{name} bigint" for name in alert_count_increments())
    schema_ddl = f"player_id string, bet_day date, {counts_ddl}, first_alert timestamp, last_alert timestamp"
    compacted_df = read_current(
        spark, path, StructType.fromDDL(f"{schema_ddl}, last_batch bigint")
    )
    (last_batch_id,) = compacted_df.select("last_batch").first() or (-1,)
    batch_dirs = folders.glob_paths(spark, f"{path}/_changes/batch_id=*")
    uncompacted_dirs = [
        batch_dir
        for batch_dir in batch_dirs
        if int(batch_dir.rsplit("=", 1)[1]) > last_batch_id
    ]
    counts_df = compacted_df.drop("last_batch")
    if uncompacted_dirs:
        counts_df = counts_df.union(
            spark.read.schema(schema_ddl).parquet(*uncompacted_dirs)
        )
    return _aggregate_alert_counts(counts_df, "player_id", "bet_day").drop("rows")


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read the watchlist at ``path``, with one row per flagged player."""
    return _aggregate_alert_counts(
        _read_daily_watchlist(spark, path), "player_id"
    ).withColumnRenamed("rows", "alert_days")


def upsert_watchlist(
    alerts_df: DataFrame,
    batch_id: int,
    path: str,
    compact_every: int = BATCHES_PER_COMPACTION,
) -> None:
    """Idempotently upsert one batch of alerts into the watchlist.

    Only the players in the batch are written, and they are merged with their existing rows on read. The table
    is compacted every ``compact_every`` batches to bound the cost of that merge.
    """
    window_start = F.col("window_start")
    changes_df = alerts_df.withColumns(
        {
            **alert_count_increments(),
            "bet_day": utc_day(window_start),
            "first_alert": window_start,
            "last_alert": window_start,
        }
    )
    store_batch(
        _aggregate_alert_counts(changes_df, "player_id", "bet_day").drop("rows"),
        batch_id,
        f"{path}/_changes",
    )
    if (batch_id + 1) % compact_every == 0:
        replace_table(
            _read_daily_watchlist(alerts_df.sparkSession, path).withColumn(
                "last_batch", F.lit(batch_id)
            ),
            path,
            "last_batch",
        )


def watchlist_job(
    alerts_df: DataFrame,
    path: str,
    checkpoint: str,
    compact_every: int = BATCHES_PER_COMPACTION,
) -> list[DataStreamWriter]:
    """Build a job that upserts a stream of flagged windows into the watchlist at ``path``."""
    return [
        for_each_batch(
            alerts_df,
            checkpoint,
            lambda batch_df, batch_id: upsert_watchlist(
                batch_df, batch_id, path, compact_every
            ),
        )
    ]


def bets_after_alert(
    bets_df: DataFrame,
    hold_secs: int = HOLD_SECS,
    allowance_secs: int = DETECTOR_WATERMARK_DELAY_SECS,
    num_salts: int = HOLD_SALTS,
    file_column: str = "file_id",
) -> DataFrame:
    """Join each multi-country alert to the player's bets in the ``hold_secs`` after its window.

    Event time is divided into tumbling blocks of that length, and an alert creates a hold for the one or two
    blocks that its hold period overlaps. Bets are joined to holds on player, block and salt, with each hold
    replicated across all ``num_salts`` salts. Both sides are packed into arrays by player and block before the
    join, which greatly reduces the number of state rows. The salt of a packed row is a hash of its first bet and
    its input partition ID, so even duplicate bets are distributed, and task retries produce the same salt.
    Bets and holds are evicted from state when their block closes; all of its holds have been created by then.
    """
    bets_df = with_event_watermark(filter_attributed_bets(bets_df), allowance_secs)
    hold_start = F.unix_seconds("window_start") + WINDOW_SECS
    overlapping_blocks = F.sequence(
        F.floor(hold_start / hold_secs), F.ceil(hold_start / hold_secs)
    )
    block_start = F.col("block") * hold_secs
    block_window = F.struct(
        F.timestamp_seconds(block_start).alias("start"),
        F.timestamp_seconds(block_start + hold_secs).alias("end"),
    )
    holds_df = (
        bets_df.groupBy("player_id", event_window())
        .agg(
            count_countries(
                F.col("country"), CountryCountMethod.EXACT, streaming=True
            ).alias("country_count")
        )
        .filter(COUNTRY_RULE.is_met(F.col("country_count")))
        .select(
            "player_id", F.col("window.start").alias("window_start"), "country_count"
        )
        .withColumn("block", F.explode(overlapping_blocks))
        .select(
            "player_id", "window_start", "country_count", block_window.alias("window")
        )
    )
    join_keys = ["player_id", "window"]
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    holds_df = pack_rows_by_key(
        holds_df.repartition(*join_keys), join_keys, "alerts"
    ).withColumn("salt", all_salts)
    bet_columns = [
        file_column,
        "event_id",
        "event_time",
        "game_name",
        "bet",
        "win",
        "currency_code",
    ]
    # Clear the watermark metadata on event_time, so that a bet is only late once its block has closed.
    windowed_bets_df = bets_df.select(
        "player_id", *bet_columns, event_window(hold_secs)
    ).withMetadata("event_time", {})
    salt = F.pmod(F.hash(F.spark_partition_id(), F.col("bets")[0]), F.lit(num_salts))
    joined_df = (
        pack_rows_by_key(windowed_bets_df, join_keys, "bets")
        .withColumn("salt", salt)
        .join(holds_df, [*join_keys, "salt"])
        .select("player_id", "bets", F.inline("alerts"))
        .select("player_id", "window_start", "country_count", F.inline("bets"))
    )
    in_hold_period = (
        seconds_between("window_start", "event_time") - WINDOW_SECS
    ).between(0, hold_secs - 1)
    return joined_df.filter(in_hold_period).select(
        "player_id", "window_start", "country_count", *bet_columns
    )


@dataclass(frozen=True)
class FollowUpPipeline:
    """Maintains the ``notifications``, ``watchlist`` and ``holds`` tables under ``output`` from a stream of bets.

    Each table is written by a stage with its own checkpoint under ``state_dir``. The cooldown ``buckets`` and hold
    ``salts`` are persisted there, so they only need to be specified on the first start. Restarting with a
    different ``hold_secs`` raises an error.
    """

    state_dir: str
    output: str
    allowance_secs: int = DETECTOR_WATERMARK_DELAY_SECS
    cooldown_secs: int = COOLDOWN_SECS
    hold_secs: int = HOLD_SECS
    buckets: int | None = None
    salts: int | None = None

    def __post_init__(self):
        if self.cooldown_secs < 1 or self.hold_secs < 1:
            raise ValueError("cooldown_secs and hold_secs must be positive")

    def checkpoint(self, stage: str) -> str:
        return f"{self.state_dir}/checkpoints/{stage}"

    def intakes(self, read: Reader = read_json) -> dict[str, list[SourceReader]]:
        """Map the cooldown and watchlist checkpoints to their JSON bet source readers, for use by ``LateDataAudit``.

        The holds stage is not audited, since a bet that is too late to raise an alert can still be held.
        """
        source_readers = [
            BetSourceReader(
                read=lambda spark, files: filter_attributed_bets(read(spark, files))
            )
        ]
        return {
            self.checkpoint(stage): source_readers
            for stage in ("cooldown", "watchlist")
        }

    def holds_stage(self, bets_df: DataFrame) -> DataStreamWriter:
        """Build the stage that appends bets following a multi-country alert, with their source ``file_name``."""
        checkpoint = validate_checkpoint_settings(
            bets_df.sparkSession, self.checkpoint("holds"), hold_secs=self.hold_secs
        )
        num_salts = get_pinned_setting(
            bets_df.sparkSession, checkpoint, "salts", self.salts, HOLD_SALTS
        )
        held_bets_df = bets_after_alert(
            bets_df, self.hold_secs, self.allowance_secs, num_salts, "file_name"
        )
        return to_table(held_bets_df, f"{self.output}/holds", checkpoint)

    def job(self, bets_df: DataFrame) -> list[DataStreamWriter]:
        """Build all three stages. Expects bets read by ``stream_json`` with ``origin=True``."""
        alerts_df = flag_stream(filter_attributed_bets(bets_df), self.allowance_secs)
        return [
            *cooldown_job(
                alerts_df,
                self.state_dir,
                f"{self.output}/notifications",
                self.cooldown_secs,
                self.buckets,
            ),
            *watchlist_job(
                alerts_df, f"{self.output}/watchlist", self.checkpoint("watchlist")
            ),
            self.holds_stage(bets_df),
        ]
