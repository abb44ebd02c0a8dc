"""Computations over rows in order that never sort a whole key in one task.

A window partitioned by player sends all of the busiest player's bets to one task. These operators
cut each key's rows into *blocks* along the order, work on the blocks in parallel, and pass only a
little context from one block to the next. Callers first collapse rows that share a position, such
as bets in the same second, which bounds the size of a block. Keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stakewatch.functions.clock import (
    DAY_SECS,
    HOUR_SECS,
    format_interval,
    period_index,
    seconds_between,
)

_FIRST_BLOCK = -(2**63)


def _explode_overlapping_blocks(
    position: Column, reach: int, block_size: int
) -> Column:
    """The block of a ``position``, and in a second row the next block if that lies within ``reach``."""
    if reach > block_size:
        raise ValueError("a block must be at least as long as the reach")
    own_block = F.floor(position / block_size)
    last_block = F.floor((position + reach) / block_size)
    return F.explode(
        F.when(own_block == last_block, F.array(own_block)).otherwise(
            F.array(own_block, last_block)
        )
    )


def with_rolling_columns(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    reach: int,
    block_size: int,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add window ``columns`` that look back at most ``reach`` along the integer ``position``.

    The last ``reach`` of each block is copied into the next one as context and dropped afterwards.
    Rows further back may or may not be visible, so ``columns`` must not depend on them.
    """
    at = F.col("_position")
    in_block = Window.partitionBy(*keys, "_block").orderBy(at, *tie_break)
    return (
        rows.withColumn("_position", position)
        .withColumn("_block", _explode_overlapping_blocks(at, reach, block_size))
        .withColumns(dict(columns(in_block)))
        .filter(F.col("_block") == F.floor(at / block_size))
        .drop("_position", "_block")
    )


def find_close_consecutive_events(
    rows: DataFrame,
    key: str,
    time: str,
    within_secs: int,
    *,
    tie_break: Column | None = None,
    tie_bits: int = 0,
) -> DataFrame:
    """Each distinct moment of a key whose direct predecessor came at most ``within_secs`` earlier.

    A moment is a ``time`` and a ``tie_break``, a whole number of ``tie_bits`` bits. Gives ``key``, ``time``,
    ``gap_secs``, ``tie`` and ``previous_tie``. Each block is collected as a set of one number per moment,
    which collapses copies before the only shuffle.
    """
    block_secs = max(HOUR_SECS, within_secs)
    ties = 2**tie_bits
    block_start = F.col("_block") * (block_secs * 10**6)
    moment = (F.unix_micros(time) - block_start) * ties + (
        F.lit(0) if tie_break is None else tie_break
    )
    blocks = (
        rows.withColumn(
            "_block",
            _explode_overlapping_blocks(F.unix_seconds(time), within_secs, block_secs),
        )
        .groupBy(key, "_block")
        .agg(F.sort_array(F.collect_set(moment)).alias("_moments"))
    )
    count = F.size("_moments") - 1
    steps = F.arrays_zip(
        F.slice("_moments", 1, count).alias("_last"),
        F.slice("_moments", 2, count).alias("_this"),
    )
    last, this = (
        F.timestamp_micros(block_start + F.shiftright(side, tie_bits))
        for side in ("_last", "_this")
    )
    return (
        blocks.select(key, "_block", F.inline(steps))
        .filter((F.col("_this") >= 0) & (seconds_between(last, this) <= within_secs))
        .select(
            key,
            this.alias(time),
            seconds_between(last, this).alias("gap_secs"),
            F.pmod("_this", F.lit(ties)).alias("tie"),
            F.pmod("_last", F.lit(ties)).alias("previous_tie"),
        )
    )


def with_cumulative_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add sums and maxima over all earlier rows of the key, however far back they lie.

    The integer ``block`` must not fall as ``order`` rises; null comes first. Each block is scanned
    on its own and then combined with the totals of the blocks before it. Before a key's first row
    a sum is 0 and a maximum null.
    """
    sums, maxima = sums or {}, maxima or {}
    folds = {name: (F.sum, value) for name, value in sums.items()}
    folds |= {name: (F.max, value) for name, value in maxima.items()}
    # A block that cannot be null keeps both uses of ``rows`` alike, so they share its shuffles.
    blocked = rows.withColumn("_block", F.coalesce(block, F.lit(_FIRST_BLOCK)))

    earlier_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = (
        blocked.groupBy(*keys, "_block")
        .agg(*[fold(value).alias(name) for name, (fold, value) in folds.items()])
        .select(
            *keys,
            "_block",
            *[
                fold(name).over(earlier_blocks).alias(f"_carried_{name}")
                for name, (fold, _) in folds.items()
            ],
        )
    )

    earlier_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = blocked.withColumns(
        {name: fold(value).over(earlier_rows) for name, (fold, value) in folds.items()}
    )
    zero = F.lit(0)
    return local.join(carried, [*keys, "_block"]).select(
        *rows.columns,
        *[
            (F.coalesce(name, zero) + F.coalesce(f"_carried_{name}", zero)).alias(name)
            for name in sums
        ],
        *[F.greatest(name, f"_carried_{name}").alias(name) for name in maxima],
    )


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    *,
    key: str,
    event_time: str,
    change_time: str,
    change_order: str,
    block_secs: int = DAY_SECS,
) -> DataFrame:
    """Give each event the columns of its key's latest change not after it, or nulls.

    Among simultaneous changes the greatest ``change_order`` wins. Both sides are merged into one
    timeline, so the cost is linear even for a key with many events and many changes.
    """
    state_columns = [
        column
        for column in changes.columns
        if column not in (key, change_time, change_order)
    ]
    states = (
        changes.filter(F.col(change_time).isNotNull())
        .groupBy(key, F.col(change_time).alias("_at"))
        .agg(F.max(F.struct(change_time, change_order, *state_columns)).alias("_state"))
        .withColumn("_is_event", F.lit(False))
    )
    timeline = states.unionByName(
        events.withColumns({"_at": F.col(event_time), "_is_event": F.lit(True)}),
        allowMissingColumns=True,
    )
    in_force = with_cumulative_aggregates(
        timeline,
        [key],
        ["_at", "_is_event"],
        period_index("_at", block_secs),
        maxima={"_in_force": F.col("_state")},
    )
    return in_force.filter("_is_event").select(*events.columns, "_in_force.*")


def sessions(
    rows: DataFrame,
    key: str,
    time: str,
    *,
    gap_secs: int,
    sums: Mapping[str, Column],
    block_secs: int = DAY_SECS,
) -> DataFrame:
    """Merge a key's rows that follow each other within ``gap_secs`` into one row each.

    Gives ``key``, ``first_time``, ``last_time`` and ``sums``. Sessions are first found inside
    blocks; only the pieces near a block's edge, two per block at most, then meet under their key.
    """
    pieces = rows.groupBy(
        key,
        period_index(time, block_secs).alias("_block"),
        F.session_window(time, format_interval(gap_secs)),
    ).agg(
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        *[F.sum(value).alias(name) for name, value in sums.items()],
    )
    block_start = F.col("_block") * block_secs
    near_edge = (F.unix_seconds("first_time") - gap_secs < block_start) | (
        F.unix_seconds("last_time") + gap_secs >= block_start + block_secs
    )
    lasts = F.make_interval(secs=seconds_between("first_time", "last_time") + gap_secs)
    return (
        pieces.drop("session_window")
        .groupBy(
            key,
            F.when(~near_edge, F.col("first_time")).alias("_alone"),
            F.session_window("first_time", lasts),
        )
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *[F.sum(name).alias(name) for name in sums],
        )
        .drop("_alone", "session_window")
    )
