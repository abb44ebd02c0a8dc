"""Measure daily distribution drift against the preceding week, a sign that thresholds and models are going stale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakewatch.functions.clock import utc_day
from stakewatch.functions.money import EUR_AND_USD, round_money
from stakewatch.operators.ordered import with_cumulative_aggregates
from stakewatch.operators.relational import drop_nulls, skew_safe_join
from stakewatch.sources.folders import materialize

_KEY_COLUMNS = ["bet_day", "field_name"]
_CATEGORICAL_FIELDS = ("game_name", "country", "currency_code")
# Numeric values are sorted in log-scale blocks, with this many blocks per factor of e.
_BLOCKS_PER_FOLD = 16


def _value_counts(bets: DataFrame) -> DataFrame:
    """Count ``rows`` per day, field and value. Values are stored in ``number`` or ``text``; both are null if missing."""

    def build_entry(
        name: str, number: Column | None = None, text: Column | None = None
    ) -> Column:
        value_columns = F.lit(number).cast("double").alias("number"), F.lit(text).cast(
            "string"
        ).alias("text")
        return F.struct(F.lit(name).alias("field_name"), *value_columns)

    entries = [
        build_entry(name, round_money(EUR_AND_USD.dollars(name)))
        for name in ("bet", "win")
    ]
    entries += [build_entry("online_time_secs", F.col("online_time_secs"))]
    entries += [build_entry(name, text=F.col(name)) for name in _CATEGORICAL_FIELDS]
    unpivoted = drop_nulls(bets, "event_time").select(
        utc_day("event_time").alias("bet_day"), F.inline(F.array(*entries))
    )
    return unpivoted.groupBy(*_KEY_COLUMNS, "number", "text").agg(
        F.count("*").alias("rows")
    )


def compute_distribution_drift(bets: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute, per day and field, the ``distance`` from the pooled distribution of the previous ``baseline_days``.

    Uses the Kolmogorov-Smirnov statistic for amounts and online times, and total variation distance for
    categorical fields. The distance is null if either side has no values. Only counts per distinct value
    are shuffled, and each day's empirical CDFs are computed in blocks.
    """
    lag = F.col("lag")
    has_value = F.isnotnull("number") | F.isnotnull("text")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    histograms = materialize(
        _value_counts(bets)
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(baseline_days))))
        .groupBy(
            F.date_add("bet_day", lag).alias("bet_day"), "field_name", "number", "text"
        )
        .agg(
            sum_if("rows", lag == 0).alias("day"),
            sum_if("rows", lag > 0).alias("baseline"),
        )
    )
    non_null_counts = [
        sum_if(side, has_value).alias(f"{side}_values") for side in ("day", "baseline")
    ]
    totals = (
        histograms.groupBy(*_KEY_COLUMNS)
        .agg(F.sum("day").alias("row_count"), *non_null_counts)
        .filter(F.col("row_count") > 0)
    )

    block = F.floor(F.signum("number") * F.log1p(F.abs("number")) * _BLOCKS_PER_FOLD)
    prefix_sums = {"day_before": F.col("day"), "baseline_before": F.col("baseline")}
    cumulative_counts = with_cumulative_aggregates(
        drop_nulls(histograms, "number"),
        _KEY_COLUMNS,
        ["number"],
        block,
        sums=prefix_sums,
    ).select(
        *_KEY_COLUMNS,
        *[
            (F.col(side) + F.col(f"{side}_before")).alias(side)
            for side in ("day", "baseline")
        ],
    )
    counts_with_totals = skew_safe_join(
        cumulative_counts.unionByName(
            drop_nulls(histograms, "text").drop("number", "text")
        ),
        totals,
        _KEY_COLUMNS,
    )
    abs_diff = F.abs(
        F.try_divide("day", "day_values") - F.try_divide("baseline", "baseline_values")
    )
    distance = F.when(
        F.col("field_name").isin(*_CATEGORICAL_FIELDS), F.sum(abs_diff) / 2
    ).otherwise(F.max(abs_diff))
    return totals.join(
        counts_with_totals.groupBy(*_KEY_COLUMNS).agg(distance.alias("distance")),
        _KEY_COLUMNS,
        "left",
    )
