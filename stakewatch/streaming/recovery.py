"""State recovery for stopped jobs: the detector's and the report's open windows, and the cooldown's suppressed alerts.

A window closes only when a later bet arrives, so the final windows of a feed that has ended are never emitted.
Their aggregates remain in the job's checkpoint, which Spark's state data source reads partition by partition.
Recovery reads no bets and does not modify the checkpoint, so the job can still resume.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakewatch.functions.clock import flatten_window, utc_day
from stakewatch.functions.money import ratio
from stakewatch.operators.detector import (
    COUNTRY_COUNT_COLUMN,
    RULES,
    Rule,
    aggregate_player_windows,
    with_reasons,
)
from stakewatch.operators.report import REPORT_COLUMNS, game_stats, with_profit_total
from stakewatch.operators.staging import with_window_bounds
from stakewatch.schemas import STAGED_GAME_STATS_SCHEMA
from stakewatch.sources import folders
from stakewatch.sources.json_lines import read_json
from stakewatch.sources.stored import replace_table
from stakewatch.streaming.checkpoints import list_committed_batches
from stakewatch.streaming.cooldown import cooldown_checkpoint
from stakewatch.streaming.detector import detector_checkpoint
from stakewatch.streaming.report import StagedReport
from stakewatch.streaming.run import stream_defaults

# Sums in the detector's state per player and window, following the country fields. Spark gives them all the same name.
_WINDOW_SUM_TYPES = {"win": "double", "bet": "double", "online_time_secs": "bigint"}
# HyperLogLog++ at 5% error uses this many 6-bit registers, packed ten per word.
_REGISTERS, _SKETCH_WORDS = 512, 52
# The report's state per game and window: profit, then these fields for each amount. The first two give the mean.
_AMOUNT_FIELD_TEMPLATES = [
    "sum_{}",
    "{}_terms",
    "max_{}",
    "min_{}",
    "{}_count",
    "total_{}",
]
_GAME_STATE_TYPES = {"profit": "double"} | {
    template.format(amount): "bigint" if template.startswith("{}") else "double"
    for amount in ("bet", "win")
    for template in _AMOUNT_FIELD_TEMPLATES
}


def _read_state(
    spark: SparkSession, checkpoint: str, **options: str
) -> DataFrame | None:
    """Read a stage's state as of its last committed batch, or return ``None`` if no batch was committed."""
    if not folders.exists(spark, checkpoint):
        raise FileNotFoundError(f"no job has run with the checkpoint {checkpoint}")
    return (
        spark.read.load(checkpoint, "statestore", **options)
        if list_committed_batches(spark, checkpoint)
        else None
    )


def _state_value_types(state_df: DataFrame) -> list[str]:
    return [
        field.dataType.simpleString() for field in state_df.schema["value"].dataType
    ]


def _flatten_state(state_df: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Flatten aggregation state into key and value columns, naming the values by position from ``field_types``."""
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in field_types.items()
    )
    return state_df.select(
        "key", F.col("value").cast(f"struct<{fields}>").alias("value")
    ).select("key.*", "value.*")


def _write_partitioned_by_day(
    df: DataFrame, output: str, time_column: str = "window_start"
) -> DataFrame:
    return replace_table(
        df.withColumn("bet_day", utc_day(time_column)), output, "bet_day"
    ).drop("bet_day")


def _decode_set_size(saved: Column) -> Column:
    """Decode the size of a set, which Spark serializes as a 16-byte header, a little-endian size, then the elements."""
    return F.conv(
        F.hex(
            F.concat(
                *(F.substring(saved, position, 1) for position in (20, 19, 18, 17))
            )
        ),
        16,
        10,
    ).cast("long")


def _estimate_sketch_cardinality(*words: Column) -> Column:
    """Estimate cardinality by linear counting of empty registers. Matches the sketch's own estimate up to 400 values."""
    low_bit_mask = sum(1 << 6 * register for register in range(10))

    def count_nonzero_registers(word: Column) -> Column:
        folded_bits = reduce(
            lambda acc, shift: acc.bitwiseOR(F.shiftright(word, shift)),
            range(1, 6),
            word,
        )
        return F.bit_count(folded_bits.bitwiseAND(low_bit_mask))

    empty_registers = _REGISTERS - F.aggregate(
        F.array(*words), F.lit(0), lambda acc, word: acc + count_nonzero_registers(word)
    )
    return F.round(
        _REGISTERS * F.log(_REGISTERS / F.greatest(empty_registers, F.lit(1)))
    ).cast("long")


def _read_window_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    if (state_df := _read_state(spark, checkpoint)) is None:
        return aggregate_player_windows(read_json(spark, []))
    value_types = _state_value_types(state_df)
    count_countries = {
        ("binary",): _decode_set_size,
        ("bigint",) * _SKETCH_WORDS: _estimate_sketch_cardinality,
    }.get(tuple(value_types[: -len(_WINDOW_SUM_TYPES)]))
    if count_countries is None or value_types[-len(_WINDOW_SUM_TYPES) :] != list(
        _WINDOW_SUM_TYPES.values()
    ):
        raise ValueError(
            f"{checkpoint} is not that of a detector with the standard figures"
        )
    country_columns = [
        f"countries_{i}" for i in range(len(value_types) - len(_WINDOW_SUM_TYPES))
    ]
    derived_columns = {
        COUNTRY_COUNT_COLUMN: count_countries(*map(F.col, country_columns)),
        "win_bet_ratio": ratio(F.col("win"), F.col("bet")),
    }
    return _flatten_state(
        state_df, dict(zip([*country_columns, *_WINDOW_SUM_TYPES], value_types))
    ).withColumns(derived_columns)


def recover_windows(
    spark: SparkSession, state_dir: str, output: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Overwrite the table at ``output`` with the open windows of the stopped detector in ``state_dir``, and return it.

    The table has one row per player and window still open after the last committed batch, with the detector's metrics
    and the ``reasons``, possibly none, for which it would raise an alert. The table is empty if the detector never
    committed a batch.
    """
    # State can only be read with the state store provider that wrote it.
    with stream_defaults(spark):
        windows_df = flatten_window(
            with_reasons(
                _read_window_state(spark, detector_checkpoint(state_dir)), rules
            )
        )
        return _write_partitioned_by_day(windows_df, output)


def _read_game_stats_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    if (state_df := _read_state(spark, checkpoint)) is None:
        return game_stats(read_json(spark, []))
    if _state_value_types(state_df) != list(_GAME_STATE_TYPES.values()):
        raise ValueError(f"{checkpoint} is not that of the report's game statistics")
    avg_columns = {
        f"avg_{amount}": F.try_divide(f"sum_{amount}", f"{amount}_terms")
        for amount in ("bet", "win")
    }
    return _flatten_state(state_df, _GAME_STATE_TYPES).withColumns(avg_columns)


def recover_report(
    spark: SparkSession,
    state_dir: str,
    output: str,
    emitted_df: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the table at ``output`` with the pending rows of the stopped report in ``state_dir``, and return it.

    Pending rows belong to windows still open after the last committed batch, and are flagged ``was_open``. If the
    report's output is passed as ``emitted_df``, they also include closed windows that were never joined to a total,
    e.g. because the stages stopped at different points. The two tables together then contain every game and window
    exactly once. ``profit_total`` is summed over each window's games, so the totals stage is not needed.
    """
    staged_report = StagedReport(state_dir)

    def exclude_windows(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
        return df.join(
            excluded_df.select("window_start").distinct(), "window_start", "left_anti"
        )

    with stream_defaults(spark):
        state_df = flatten_window(
            _read_game_stats_state(spark, staged_report.checkpoint("game_stats"))
        )
        stats_path = (
            staged_report.stats_folder
            if folders.exists(spark, staged_report.stats_folder)
            else []
        )
        closed_df = with_window_bounds(
            read_json(spark, stats_path, STAGED_GAME_STATS_SCHEMA)
        )
        # A stage killed between writing its output and committing still has the staged windows in its state.
        pending_df = exclude_windows(state_df, closed_df).select(
            *REPORT_COLUMNS, F.lit(True).alias("was_open")
        )
        if emitted_df is not None:
            pending_df = pending_df.union(
                exclude_windows(closed_df, emitted_df).select(
                    *REPORT_COLUMNS, F.lit(False)
                )
            )
        return _write_partitioned_by_day(
            with_profit_total(pending_df).select(
                *REPORT_COLUMNS, "profit_total", "was_open"
            ),
            output,
        )


def recover_suppressed_alerts(
    spark: SparkSession, state_dir: str, output: str
) -> DataFrame:
    """Overwrite the table at ``output`` with the suppressed alerts of the stopped cooldown in ``state_dir``, and return it.

    Suppressed alerts are reported with the player's next notification, so they go unreported if the player triggers
    no further alerts. Each such player gets one row with the suppressed count, ``held_back``, and the end of the
    cooldown period, ``quiet_until``. If the cooldown job resumes, it still reports them with the next notification.
    """
    with stream_defaults(spark):
        players_df = spark.createDataFrame(
            [], "player_id string, quiet_until bigint, held bigint"
        )
        if (
            state_df := _read_state(
                spark, cooldown_checkpoint(state_dir), stateVarName="players"
            )
        ) is not None:
            players_df = state_df.select("user_map_key.*", "user_map_value.*")
        suppressed_df = players_df.filter(F.col("held") > 0).select(
            "player_id",
            F.timestamp_seconds("quiet_until").alias("quiet_until"),
            F.col("held").alias("held_back"),
        )
        return _write_partitioned_by_day(suppressed_df, output, "quiet_until")
