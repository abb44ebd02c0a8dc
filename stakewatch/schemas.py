"""Explicit schemas. The library never infers a schema from JSON."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# One JSON record in the bet feed.
BET_SCHEMA = _struct(
    event_id=LongType(),
    event_time=TimestampType(),
    player_id=StringType(),
    bet=DoubleType(),
    game_name=StringType(),
    country=StringType(),
    win=DoubleType(),
    online_time_secs=LongType(),
    currency_code=StringType(),
)
BET_FIELDS = BET_SCHEMA.fieldNames()

# A bet in the day-partitioned archive, with its source file ID and arrival time.
ARCHIVE_SCHEMA = _struct(
    **{field.name: field.dataType for field in BET_SCHEMA},
    file_id=LongType(),
    arrived_at=TimestampType(),
    bet_day=DateType(),
)

# Report measures per game and window.
GAME_MEASURES_SCHEMA = _struct(
    profit=DoubleType(),
    avg_bet=DoubleType(),
    max_bet=DoubleType(),
    min_bet=DoubleType(),
    bet_count=LongType(),
    total_bet=DoubleType(),
    avg_win=DoubleType(),
    max_win=DoubleType(),
    min_win=DoubleType(),
    win_count=LongType(),
    total_win=DoubleType(),
)
MEASURE_FIELDS = GAME_MEASURES_SCHEMA.fieldNames()

# Records in the report's two staging directories. Here, event_time is the emission timestamp.
WINDOW = _struct(start=TimestampType(), end=TimestampType())
STAGED_GAME_STATS_SCHEMA = _struct(
    game_name=StringType(),
    prev_window=WINDOW,
    **{field.name: field.dataType for field in GAME_MEASURES_SCHEMA},
    event_time=TimestampType(),
)
STAGED_WINDOW_TOTAL_SCHEMA = _struct(
    prev_window=WINDOW, profit_total=DoubleType(), event_time=TimestampType()
)
