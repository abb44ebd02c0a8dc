"""Plans for detecting collusion between players."""

from pyspark.sql import DataFrame, SparkSession

from stakewatch.operators import collusion
from stakewatch.sources.tables import read_table


def mirror_bet_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player pairs who placed identical bets in the same second in at least three distinct hours."""
    return collusion.find_mirror_pairs(read_table(spark, data_dir, "bets"))


def mirror_bet_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into rings (connected components of the mirror-bet graph) for joint investigation."""
    return collusion.find_collusion_rings(
        collusion.build_mirror_edges(read_table(spark, data_dir, "bets"))
    )


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from confirmed fraud cases through the mirror-bet graph to rank players for review."""
    edges = collusion.build_mirror_edges(read_table(spark, data_dir, "bets"))
    return collusion.propagate_risk(
        edges, read_table(spark, data_dir, "player_reviews")
    )
