"""Analyst verdicts, used as ground-truth labels for evaluating rules and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.operators.relational import drop_nulls, get_latest_records

FRAUD, CLEAR = "fraud", "clear"


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the verdict of each player's latest closed review as ``label``."""
    latest_reviews = get_latest_records(
        drop_nulls(reviews, "verdict"), ["player_id"], ["reviewed_at", "review_id"]
    )
    return latest_reviews.select("player_id", F.col("verdict").alias("label"))
