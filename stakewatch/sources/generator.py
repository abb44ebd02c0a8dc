"""Generate random bets on the executors for demos and load tests."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakewatch.functions.clock import period_start
from stakewatch.functions.money import DEMO_SUFFIX

# Demo feed parameters: games, markets, value ranges and event rate.
GAMES = (
    "baccarat",
    "poker",
    "blackjack",
    "canasta",
    "cribbage",
    "faro",
    "monte",
    "rummy",
)
MARKETS = (("US", "USD"), ("FR", "EUR"))
NUM_PLAYERS = 10
BET_RANGE = (10, 200)
WIN_RANGE = (1, 10)
ONLINE_SECS_UPPER_BOUND = 5_000
DEMO_SHARE = 0.1
BETS_PER_FILE = 5
SECS_BETWEEN_FILES = 2

DEFAULT_START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _with_random_fields(
    events_df: DataFrame, seed: int, games: Sequence[str], players: int
) -> DataFrame:
    """Add the other seven bet fields to ``event_id`` and ``event_time``, using independent uniform samples.

    Each sample is a hash of the seed, field name and event ID. Unlike ``rand``, this is deterministic
    for a given seed regardless of partitioning and task retries.
    """

    def random_uniform(field: str) -> Column:
        hash_value = F.xxhash64(F.lit(seed).cast("long"), F.lit(field), "event_id")
        return F.shiftrightunsigned(hash_value, 11) / float(2**53)

    def random_int(field: str, upper_bound: int) -> Column:
        return F.floor(random_uniform(field) * upper_bound)

    def random_amount(field: str, low: float, high: float) -> Column:
        return F.round(low + random_uniform(field) * (high - low), 2)

    def random_choice(field: str, choices: Sequence[str]) -> Column:
        return F.lit(list(choices))[random_int(field, len(choices))]

    countries, currencies = zip(*MARKETS)
    suffix = F.when(random_uniform("demo") < DEMO_SHARE, DEMO_SUFFIX).otherwise("")
    return events_df.select(
        "event_id",
        "event_time",
        random_int("player", players).cast("string").alias("player_id"),
        random_amount("bet", *BET_RANGE).alias("bet"),
        F.concat(random_choice("game", games), suffix).alias("game_name"),
        random_choice("market", countries).alias("country"),
        random_amount("win", *WIN_RANGE).alias("win"),
        random_int("online", ONLINE_SECS_UPPER_BOUND).alias("online_time_secs"),
        random_choice("market", currencies).alias("currency_code"),
    )


def generate_random_bets(
    spark: SparkSession,
    count: int,
    *,
    seed: int = 0,
    start: datetime = DEFAULT_START,
    games: Sequence[str] = GAMES,
    players: int = NUM_PLAYERS,
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``count`` random bets with IDs from 0 and event times from ``start``, at the demo feed's rate."""
    event_id = F.col("id")
    offset_secs = (
        F.floor(event_id / BETS_PER_FILE) * SECS_BETWEEN_FILES
        + event_id % BETS_PER_FILE
    )
    events_df = spark.range(0, count, numPartitions=partitions).select(
        event_id.alias("event_id"),
        F.timestamp_seconds(offset_secs + int(start.timestamp())).alias("event_time"),
    )
    return _with_random_fields(events_df, seed, games, players)


def generate_random_bet_stream(
    spark: SparkSession,
    per_second: int,
    *,
    seed: int = 0,
    games: Sequence[str] = GAMES,
    players: int = NUM_PLAYERS,
) -> DataFrame:
    """Generate an unbounded stream of ``per_second`` random bets per second, with wall-clock event times."""
    rate_df = spark.readStream.format("rate").option("rowsPerSecond", per_second).load()
    events_df = rate_df.select(
        F.col("value").alias("event_id"),
        period_start("timestamp", 1).alias("event_time"),
    )
    return _with_random_fields(events_df, seed, games, players)
