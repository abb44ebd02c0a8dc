"""Fraud scoring models for players and individual alerts, trained on analyst verdicts."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakewatch.operators.relational import skew_safe_join
from stakewatch.operators.verdicts import CLEAR, FRAUD, get_latest_verdicts
from stakewatch.sources.folders import materialize

log = logging.getLogger(__name__)

_KEY_COLUMNS = ("player_id", "window_start")
_ROWS_PER_TRAINING_TASK = 50_000


def is_held_out() -> Column:
    """Return a predicate for the 30% of players held out for evaluation, selected by the last digit of their ID."""
    return F.right(F.col("player_id"), F.lit(1)).isin("0", "1", "2")


def _extract_labels(reviews: DataFrame) -> DataFrame:
    conclusive_verdicts = get_latest_verdicts(reviews).filter(
        F.col("label").isin(FRAUD, CLEAR)
    )
    return conclusive_verdicts.select(
        "player_id", (F.col("label") == FRAUD).cast("double").alias("is_fraud")
    )


def train_fraud_model(
    features: DataFrame,
    reviews: DataFrame,
    *,
    trees: int = 100,
    depth: int = 6,
    seed: int = 0,
) -> PipelineModel:
    """Fit a random forest on the feature rows of labelled players outside the holdout set.

    Rows are weighted so that every player contributes equally, regardless of row count. If either
    class is missing, no classifier is fitted and the model gives every row the same score.
    """
    key_columns = [key for key in _KEY_COLUMNS if key in features.columns]
    assembler = VectorAssembler(
        inputCols=[name for name in features.columns if name not in key_columns],
        outputCol="features",
    )
    player_weights = features.groupBy("player_id").agg(
        (1 / F.count("*")).alias("weight")
    )
    labelled_players = player_weights.join(
        _extract_labels(reviews.filter(~is_held_out())), "player_id"
    )
    train_df = materialize(skew_safe_join(features, labelled_players, ["player_id"]))
    row_count, fraud_count = train_df.agg(
        F.count("*"), F.count_if(F.col("is_fraud") == 1)
    ).first()
    if fraud_count in (0, row_count):
        return PipelineModel([assembler])
    # Bootstrap sampling depends on row position, so deterministic partitioning and ordering make training reproducible.
    train_df = train_df.repartition(
        1 + row_count // _ROWS_PER_TRAINING_TASK, *key_columns
    ).sortWithinPartitions(*key_columns)
    classifier = RandomForestClassifier(
        labelCol="is_fraud",
        weightCol="weight",
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=2,
        seed=seed,
    )
    return Pipeline(stages=[assembler, classifier]).fit(train_df)


def save_and_reload_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save a model and return the reloaded copy, which should be used for scoring.

    A newly fitted model has a training summary that references the SparkSession and cannot always be
    serialized to executors.
    """
    model.save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return the key columns of ``features`` with ``held_out`` and a ``score`` from 0 to 1. Supports streaming input."""
    predictions = model.transform(features)
    fraud_probability = (
        vector_to_array(F.col("probability"))[1]
        if "probability" in predictions.columns
        else F.lit(0.5)
    )
    key_columns = [key for key in _KEY_COLUMNS if key in features.columns]
    return predictions.select(
        *key_columns, is_held_out().alias("held_out"), fraud_probability.alias("score")
    )


def evaluate_holdout(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row with the number of fraud and clear players in the holdout set and the ROC AUC.

    Scores are averaged per player. The AUC is null if either class is missing.
    """
    mean_scores = (
        scores.filter("held_out")
        .groupBy("player_id")
        .agg(F.avg("score").alias("score"))
    )
    labelled_scores = materialize(
        mean_scores.join(_extract_labels(reviews), "player_id")
    )
    fraud_count, clear_count = labelled_scores.agg(
        F.count_if(F.col("is_fraud") == 1), F.count_if(F.col("is_fraud") == 0)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="is_fraud"
    )
    auc = evaluator.evaluate(labelled_scores) if fraud_count and clear_count else None
    log.info(
        "held-out players: %d fraud, %d clear, area under the ROC curve %s",
        fraud_count,
        clear_count,
        auc,
    )
    return scores.sparkSession.range(1, numPartitions=1).select(
        F.lit(fraud_count).alias("frauds"),
        F.lit(clear_count).alias("clears"),
        F.lit(auc).cast("double").alias("auc"),
    )
