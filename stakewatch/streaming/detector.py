"""Streaming detector that emits each alert once, when its window closes.

A window closes once a bet with an event time ``allowance_secs`` past its end has been seen. Its state is then
evicted, and late bets for that window are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stakewatch.functions.clock import (
    WINDOW_SECS,
    emission_timestamp,
    event_window,
    flatten_window,
    format_interval,
)
from stakewatch.functions.money import EUR_ONLY, CurrencyConversion
from stakewatch.operators.detector import (
    DETECTOR_WATERMARK_DELAY_SECS,
    METRIC_COLUMNS,
    RULES,
    CountryCountMethod,
    Rule,
    alerts_with_reasons,
    get_flagged_windows,
    aggregate_player_windows,
)
from stakewatch.sources.json_lines import read_json
from stakewatch.streaming.checkpoints import validate_checkpoint_settings
from stakewatch.streaming.late import BetSourceReader, SourceReader, Reader
from stakewatch.streaming.sinks import to_console


def with_event_watermark(
    bets: DataFrame, allowance_secs: int = DETECTOR_WATERMARK_DELAY_SECS
) -> DataFrame:
    """Add a watermark on ``event_time`` with a delay of ``allowance_secs``."""
    return bets.withWatermark("event_time", format_interval(allowance_secs))


def alert_stream(
    bets: DataFrame,
    *,
    allowance_secs: int = DETECTOR_WATERMARK_DELAY_SECS,
    window: Column | None = None,
    conversion: CurrencyConversion = EUR_ONLY,
    countries: CountryCountMethod = CountryCountMethod.EXACT,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return alerts with their metrics and reasons. Pass ``window`` to use a longer or sliding window."""
    windows_df = aggregate_player_windows(
        with_event_watermark(bets, allowance_secs),
        conversion=conversion,
        countries=countries,
        window=window,
    )
    return flatten_window(alerts_with_reasons(windows_df, rules))


def flag_stream(
    bets: DataFrame, allowance_secs: int = DETECTOR_WATERMARK_DELAY_SECS
) -> DataFrame:
    """Return alerts with one flag per rule for downstream jobs. Uses less state per window than ``alert_stream``."""
    return get_flagged_windows(with_event_watermark(bets, allowance_secs))


def with_emission_time(alerts_df: DataFrame, now: Column | None = None) -> DataFrame:
    """Add the emission timestamp as a string column named ``event_time``."""
    emission_time = emission_timestamp(now).alias("event_time")
    return alerts_df.select(
        "player_id",
        "window_start",
        "window_end",
        *METRIC_COLUMNS,
        emission_time,
        "reasons",
    )


def detector_checkpoint(state_dir: str) -> str:
    """Return the checkpoint location under ``state_dir`` for the detector's progress and window state."""
    return f"{state_dir}/checkpoints/detector"


def detector_source_readers(
    state_dir: str, window_secs: int = WINDOW_SECS, read: Reader = read_json
) -> dict[str, list[SourceReader]]:
    """Map the detector's checkpoint to its JSON bet source readers, for use by ``LateDataAudit``."""
    return {detector_checkpoint(state_dir): [BetSourceReader(window_secs, read=read)]}


def detector_job(
    bets: DataFrame,
    state_dir: str,
    output: str | None = None,
    *,
    window_secs: int = WINDOW_SECS,
    slide_secs: int | None = None,
    conversion: CurrencyConversion = EUR_ONLY,
    **options,
) -> list[DataStreamWriter]:
    """Build a job that prints timestamped alerts and also writes them to ``output``, if given.

    ``options`` are passed to ``alert_stream``. The watermark delay, rule thresholds and exchange rate may change
    across restarts, but the window definition and currencies may not.
    """
    state_settings = {
        "window_secs": window_secs,
        "slide_secs": slide_secs or window_secs,
        "keep_usd": conversion.keep_usd,
    }
    alerts_df = alert_stream(
        bets,
        window=event_window(window_secs, slide_secs),
        conversion=conversion,
        **options,
    )
    checkpoint = validate_checkpoint_settings(
        bets.sparkSession, detector_checkpoint(state_dir), **state_settings
    )
    return [to_console(with_emission_time(alerts_df), checkpoint, output)]
