"""Player segmentation with k-means, so that rule thresholds can be set per segment."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.functions.money import convert_to_usd, filter_settled_bets
from stakewatch.operators.relational import drop_nulls
from stakewatch.sources.folders import materialize

PROFILE_FEATURES = ["log_rows", "log_stake", "hit_rate", "log_countries"]


def build_player_profiles(bets: DataFrame, min_rows: int = 5) -> DataFrame:
    """Compute bet count, stake, hit rate and country count features for players with at least ``min_rows`` settled bets."""
    return (
        filter_settled_bets(convert_to_usd(drop_nulls(bets, "player_id")))
        .groupBy("player_id")
        .agg(
            F.count("*").alias("rows"),
            F.log(F.count("*")).alias("log_rows"),
            F.log(F.avg("bet")).alias("log_stake"),
            F.avg((F.col("win") > F.col("bet")).cast("int")).alias("hit_rate"),
            F.log(F.count_distinct("country") + 1).alias("log_countries"),
        )
        .filter(F.col("rows") >= min_rows)
        .drop("rows")
    )


def segment_players(
    profiles: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each profile a ``segment`` using k-means with Euclidean distance on standardised features."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    # Round first, because standardising would amplify floating-point summation noise in a constant feature.
    rounded_columns = {f"_{name}": F.round(name, 10) for name in PROFILE_FEATURES}
    features_df = profiles.withColumns(rounded_columns)
    # The block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        featuresCol="_scaled",
        predictionCol="segment",
        k=num_segments,
        maxIter=100,
        tol=5e-3,
        solver="row",
        seed=seed,
    )
    scaler = StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(rounded_columns), outputCol="_raw"),
            scaler,
            kmeans,
        ]
    )
    return (
        pipeline.fit(features_df)
        .transform(features_df)
        .select(*profiles.columns, "segment")
    )
