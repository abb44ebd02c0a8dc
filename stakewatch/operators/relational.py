"""Join and deduplication helpers that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.sources.folders import materialize

MAX_BROADCAST_ROWS = 200_000

# A key is hot if it has more than HOT_KEY_ROWS rows. Only the largest MAX_HOT_KEYS are broadcast.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 10_000


def drop_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    for column in columns:
        rows = rows.filter(F.col(column).isNotNull())
    return rows


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a lookup table if it has at most ``max_rows`` rows. Triggers a count."""
    return F.broadcast(rows) if rows.limit(max_rows + 1).count() <= max_rows else rows


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``rows`` on possibly skewed ``keys``, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from
    a shuffle. An aggregate on the join key does not, so a plain join of rows with their own totals
    would process a hot key in a single task. Null-safe equality forces a separate shuffle on each side.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def find_hot_keys(totals: DataFrame, keys: Sequence[str], size: str) -> DataFrame:
    """Return the rows of ``totals`` for the largest hot keys by ``size``, capped so they can be broadcast."""
    return (
        totals.filter(F.col(size) > HOT_KEY_ROWS)
        .orderBy(F.desc(size), *keys)
        .limit(MAX_HOT_KEYS)
    )


def find_hot_digests(rows: DataFrame, row_count: int) -> DataFrame:
    """Find hot values of the ``digest`` hash column. ``row_count`` is an upper bound on the input size.

    Counting every digest would shuffle one row per digest. Instead, rows are first counted per hash bucket,
    and individual digests are counted only in buckets large enough to contain a hot one.
    """
    bucketed = rows.select(
        "digest",
        F.pmod("digest", F.lit(1 + 4 * row_count // HOT_KEY_ROWS)).alias("slot"),
    )
    hot_buckets = F.broadcast(
        find_hot_keys(bucketed.groupBy("slot").count(), ["slot"], "count")
    )
    return find_hot_keys(
        bucketed.join(hot_buckets, "slot", "semi").groupBy("digest").count(),
        ["digest"],
        "count",
    ).drop("count")


def join_totals(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Inner join ``rows`` with ``totals``, which has one row per key and that key's row count in ``size``.

    The hottest keys use a broadcast join, so their rows are never shuffled to one partition. All other
    keys use a shuffle join. AQE alone under-detects skew from duplicate rows, because it measures
    partitions in compressed bytes.
    """
    totals = materialize(totals)
    hot_totals = totals.filter(F.col(size) > HOT_KEY_ROWS)
    if hot_totals.isEmpty():
        return skew_safe_join(rows, totals, keys)
    hot_totals = F.broadcast(
        hot_totals.orderBy(F.desc(size), *keys).limit(MAX_HOT_KEYS)
    )
    remaining_rows = skew_safe_join(rows, hot_totals, keys, "left_anti")
    return skew_safe_join(remaining_rows, totals, keys).union(
        skew_safe_join(rows, hot_totals, keys)
    )


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key according to ``order_by``, with nulls sorting lowest.

    Uses an aggregate rather than a ranking window so that partial aggregation reduces hot keys before the shuffle.
    """
    value_columns = [
        column for column in rows.columns if column not in (*keys, *order_by)
    ]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("_newest")
    )
    return latest.select(*keys, "_newest.*").select(*rows.columns)
