"""Event-time column expressions. Days and hours are in UTC regardless of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE_SECS = 60
HOUR_SECS = 3_600
DAY_SECS = 86_400

# Window duration for fraud detection and game reporting.
WINDOW_SECS = 5

# Timestamp format of the feed and the staging directories: UTC, second precision, no zone offset.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def format_interval(secs: int) -> str:
    """Format seconds as an interval string for Spark's window and watermark functions."""
    return f"{secs} seconds"


def period_index(timestamp: Column | str, secs: int) -> Column:
    """Return the index of the epoch-aligned period of ``secs`` seconds that contains ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / secs)


def period_start(timestamp: Column | str, secs: int) -> Column:
    """Return the start of the epoch-aligned period of ``secs`` seconds that contains ``timestamp``."""
    return F.timestamp_seconds(period_index(timestamp, secs) * secs)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the UTC hour."""
    return period_start(timestamp, HOUR_SECS)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, DAY_SECS).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def event_window(secs: int = WINDOW_SECS, slide_secs: int | None = None) -> Column:
    """Return a half-open tumbling or sliding window on ``event_time``. Grouping by it drops null event times."""
    return F.window(
        "event_time", format_interval(secs), format_interval(slide_secs or secs)
    )


def flatten_window(df: DataFrame, window_column: str = "window") -> DataFrame:
    """Replace a window struct with ``window_start`` and ``window_end``, preserving column order."""
    bounds = [
        F.col(window_column)[bound].alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
    index = df.columns.index(window_column)
    return df.select(*df.columns[:index], *bounds, *df.columns[index + 1 :])


def emission_timestamp(now: Column | None = None) -> Column:
    """Return the processing time as a UTC string. It is constant within a micro-batch; tests can override ``now``."""
    now = F.current_timestamp() if now is None else now
    return F.date_format(F.to_utc_timestamp(now, F.current_timezone()), TIME_FORMAT)
