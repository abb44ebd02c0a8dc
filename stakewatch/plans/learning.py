"""Machine learning jobs trained on the bet archive."""

from pyspark.sql import DataFrame, SparkSession

from stakewatch.models import anomalies, features, forecast, fraud, segments
from stakewatch.operators.players import filter_attributed_bets
from stakewatch.operators.verdicts import get_latest_verdicts
from stakewatch.sources.folders import materialize, create_workspace
from stakewatch.sources.tables import read_table
from stakewatch.streaming import replay
from stakewatch.streaming.detector import with_event_watermark


def fraud_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a fraud classifier using review verdicts as labels, and score every player.

    Writes the model to ``output/model`` and its holdout metrics to ``output/quality``; neither path may already exist.
    """
    output = output or create_workspace(spark, "fraud-model")
    reviews = read_table(spark, data_dir, "player_reviews")
    player_features = materialize(
        features.build_player_features(read_table(spark, data_dir, "bets"))
    )
    model = fraud.save_and_reload_model(
        fraud.train_fraud_model(player_features, reviews), f"{output}/model"
    )
    scores = fraud.score(model, player_features)
    fraud.evaluate_holdout(scores, reviews).write.json(f"{output}/quality")
    return scores.join(get_latest_verdicts(reviews), "player_id", "left").select(
        "player_id", "label", "held_out", "score"
    )


def stream_alert_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on historical alerts, save the model to ``output/model``, then score streaming alerts."""
    output = output or create_workspace(spark, "alert-model")
    reviews = read_table(spark, data_dir, "player_reviews")
    historical_alerts = materialize(
        features.build_alert_features(
            filter_attributed_bets(read_table(spark, data_dir, "bets"))
        )
    )
    model = fraud.save_and_reload_model(
        fraud.train_fraud_model(historical_alerts, reviews, trees=40), f"{output}/model"
    )
    bets, archive_replay = replay.replay_archive_in_time_order(spark, data_dir)
    live_alerts = features.build_alert_features(
        with_event_watermark(filter_attributed_bets(bets))
    )
    return replay.replay_to_table(fraud.score(model, live_alerts), archive_replay)


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into five segments by bet volume, stake size, winnings and countries."""
    return segments.segment_players(
        segments.build_player_profiles(read_table(spark, data_dir, "bets"))
    )


def game_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-ahead forecast of the last day's bet volume per game and hour, alongside the actuals."""
    return forecast.forecast_last_day(
        read_table(spark, data_dir, "bets"), read_table(spark, data_dir, "games")
    )


def learned_window_anomalies(
    spark: SparkSession, data_dir: str, per_day: int | None = None
) -> DataFrame:
    """Compute anomaly scores for player windows that no fixed rule flags, optionally keeping each day's top ``per_day``."""
    scored = anomalies.score_anomalies(
        anomalies.build_window_features(
            filter_attributed_bets(read_table(spark, data_dir, "bets"))
        )
    )
    return scored if per_day is None else anomalies.get_top_anomalies(scored, per_day)
