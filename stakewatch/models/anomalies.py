"""Unsupervised detection of anomalous player windows that the fixed rules miss.

Uses the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012), with one histogram per feature
over all windows. A window's score is the total surprisal (negative log frequency) of the bins it falls into.
Fitting takes one pass, handles multimodal and heavy-tailed amounts, and shows which feature contributed most.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakewatch.functions.clock import utc_day
from stakewatch.functions.money import EUR_AND_USD, ratio
from stakewatch.models.features import signed_log
from stakewatch.operators.detector import any_rule_flag_set, evaluate_player_windows
from stakewatch.operators.relational import skew_safe_join
from stakewatch.sources.folders import materialize

FEATURES = [
    "row_count",
    "dollar_bet",
    "dollar_win",
    "payout",
    "stake_vs_usual",
    "longest_online_secs",
]

# Bin width on a log scale, which limits each feature to fewer than 3,000 bins.
_BIN_WIDTH = 0.5


def build_window_features(bets: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each player window, plus a ``caught`` flag that is true if any fixed rule matched."""
    stake_usd = EUR_AND_USD.dollars("bet")
    win_usd = EUR_AND_USD.dollars("win")
    windows = evaluate_player_windows(
        bets,
        F.sum(stake_usd).alias("dollar_bet"),
        F.sum(win_usd).alias("dollar_win"),
        F.max(stake_usd).alias("top_stake"),
        F.max("online_time_secs").alias("longest_online_secs"),
    )
    baseline_stakes = bets.groupBy("player_id").agg(
        F.exp(F.avg(F.log(stake_usd))).alias("usual_stake")
    )
    return (
        skew_safe_join(windows, baseline_stakes, ["player_id"])
        .withColumn("payout", ratio(F.col("dollar_win"), F.col("dollar_bet")))
        .withColumn("stake_vs_usual", F.col("top_stake") / F.col("usual_stake"))
        .select(
            "player_id", "window_start", *FEATURES, any_rule_flag_set().alias("caught")
        )
    )


def _bin_feature(feature: str) -> Column:
    return F.when(
        F.isnotnull(feature), F.floor(signed_log(F.col(feature)) / _BIN_WIDTH)
    )


def fit_surprisal(windows: DataFrame) -> dict[str, dict[int, float]]:
    """Return the negative log frequency of each non-empty bin per feature, ignoring null feature values."""
    bins = F.array(
        *[
            F.struct(
                F.lit(feature).alias("feature"), _bin_feature(feature).alias("bin")
            )
            for feature in FEATURES
        ]
    )
    bin_counts = (
        windows.select(F.inline(bins)).dropna().groupBy("feature", "bin").count()
    )
    frequency = F.col("count") / F.sum("count").over(Window.partitionBy("feature"))
    model = {feature: {} for feature in FEATURES}
    for feature, bin_index, surprisal in bin_counts.select(
        "feature", "bin", -F.log(frequency)
    ).collect():
        model[feature][bin_index] = surprisal
    return model


def score_anomalies(windows: DataFrame) -> DataFrame:
    """Return the windows that no rule flagged, with their ``score`` and rarest feature. Null features contribute 0."""
    windows = materialize(windows)
    feature_scores = []
    for feature, surprisal_by_bin in fit_surprisal(windows).items():
        lookup_map = F.create_map(
            *[F.lit(value) for entry in surprisal_by_bin.items() for value in entry]
        ).cast("map<bigint, double>")
        surprisal = F.coalesce(lookup_map[_bin_feature(feature)], F.lit(0.0))
        feature_scores.append(
            F.struct(surprisal.alias("surprise"), F.lit(feature).alias("feature"))
        )
    return windows.filter(~F.col("caught")).select(
        utc_day("window_start").alias("bet_day"),
        "player_id",
        "window_start",
        sum(feature_score["surprise"] for feature_score in feature_scores).alias(
            "score"
        ),
        F.greatest(*feature_scores)["feature"].alias("rarest_feature"),
        *FEATURES,
    )


def get_top_anomalies(scored_windows: DataFrame, per_day: int) -> DataFrame:
    """Return each day's top ``per_day`` scores, ranked in ``place``. Each task shuffles only its local top rows."""
    rank_window = Window.partitionBy("bet_day").orderBy(
        F.desc("score"), "window_start", "player_id"
    )
    return scored_windows.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= per_day
    )
