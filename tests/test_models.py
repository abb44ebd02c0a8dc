"""Machine learning jobs, evaluated on held-out data."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from stakewatch.models import anomalies, features, forecast, fraud, segments
from stakewatch.operators.players import filter_attributed_bets
from stakewatch.plans import learning
from stakewatch.plans.common_sql import (
    ALERTS,
    ATTRIBUTED_BETS,
    LABELS,
    TIMESTAMPED_BETS,
    closed,
    convert_to_usd,
)
from stakewatch.sources.tables import read_table
from tests.builders import DAY, HOUR, at, bet, frame
from tests.compare import assert_same_rows, run_sql


def compute_auc(scores: dict[str, float], data_dir: str) -> float:
    labels = run_sql(
        data_dir, f"SELECT * FROM {LABELS} WHERE right(player_id, 1) IN ('0', '1', '2')"
    ).to_pylist()
    fraud_scores, clear_scores = (
        np.array(
            [
                scores[row["player_id"]]
                for row in labels
                if row["label"] == label and row["player_id"] in scores
            ]
        )
        for label in ("fraud", "clear")
    )
    return (
        float(np.mean(np.sign(np.subtract.outer(fraud_scores, clear_scores))) + 1) / 2
    )


def make_review(review_id: int, player_id: str, verdict: str | None) -> dict:
    return {
        "review_id": review_id,
        "player_id": player_id,
        "reviewed_at": at(review_id),
        "verdict": verdict,
    }


@pytest.mark.parametrize(
    ("tables", "least"), [("sample_dir", 0.7), ("large_sample_dir", 0.8)]
)
def test_classifier_meets_minimum_auc_on_held_out_players(
    spark, request, tmp_path, tables, least
):
    data_dir = request.getfixturevalue(tables)
    rows = learning.fraud_classifier(spark, data_dir, str(tmp_path)).collect()
    all_players = run_sql(
        data_dir, "SELECT DISTINCT player_id FROM bets WHERE player_id IS NOT NULL"
    )
    assert sorted(row.player_id for row in rows) == sorted(
        all_players.column(0).to_pylist()
    )
    assert all(
        0 <= row.score <= 1 and row.held_out == row.player_id.endswith(("0", "1", "2"))
        for row in rows
    )
    auc = compute_auc({row.player_id: row.score for row in rows}, data_dir)
    assert auc >= least
    assert spark.read.json(str(tmp_path / "quality")).first().auc == pytest.approx(
        auc, abs=0.005
    )
    assert len(PipelineModel.load(str(tmp_path / "model")).stages) == 2


def test_held_out_labels_do_not_leak_into_scores(spark):
    rng = random.Random(0)
    features_df = spark.createDataFrame(
        [(str(n), rng.random() + n % 2) for n in range(60)],
        "player_id string, x double",
    )
    original_reviews = [
        make_review(n, str(n), "fraud" if n % 2 else "clear") for n in range(60)
    ]
    relabeled_reviews = original_reviews + [
        make_review(100 + n, str(n), "fraud") for n in range(0, 60, 10)
    ]

    def train_and_score(reviews):
        model = fraud.train_fraud_model(
            features_df, frame(spark, reviews, "player_reviews"), trees=5
        )
        return sorted(fraud.score(model, features_df).collect())

    assert train_and_score(original_reviews) == train_and_score(relabeled_reviews)


def test_single_class_training_set_gives_constant_scores(spark):
    features_df = spark.createDataFrame(
        [("3", 1.0), ("4", 2.0), ("10", 3.0)], "player_id string, x double"
    )
    reviews = frame(
        spark,
        [
            make_review(1, "3", "fraud"),
            make_review(2, "4", None),
            make_review(3, "10", "clear"),
        ],
        "player_reviews",
    )
    assert {
        row.score
        for row in fraud.score(
            fraud.train_fraud_model(features_df, reviews), features_df
        ).collect()
    } == {0.5}


def test_alert_scoring_covers_every_emitted_alert_and_meets_minimum_auc(
    spark, large_sample_dir
):
    scored_df = learning.stream_alert_scoring(spark, large_sample_dir)
    emitted_sql = f"SELECT player_id, window_start FROM {ALERTS} WHERE {closed(ATTRIBUTED_BETS, 5)}"
    assert_same_rows(
        scored_df.select("player_id", "window_start"),
        run_sql(large_sample_dir, emitted_sql),
    )
    assert scored_df.where(~F.col("score").between(0, 1)).isEmpty()
    auc = compute_auc(
        dict(scored_df.groupBy("player_id").avg("score").collect()), large_sample_dir
    )
    assert auc >= 0.65


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_segments_are_compact_and_converged(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = learning.player_segments(spark, data_dir)
    profiles_sql = f"""
        SELECT player_id, ln(count(*)) AS log_rows, ln(avg(bet)) AS log_stake, avg((win > bet)::INT) AS hit_rate,
            ln(1 + count(DISTINCT country)) AS log_countries
        FROM {convert_to_usd('bets')}
        WHERE player_id IS NOT NULL AND bet > 0 AND win IS NOT NULL GROUP BY player_id HAVING count(*) >= 5"""
    assert_same_rows(result.drop("segment"), run_sql(data_dir, profiles_sql))

    result_pdf = result.orderBy("log_rows", "player_id").toPandas()
    points = result_pdf[segments.PROFILE_FEATURES].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    predicted = result_pdf["segment"].to_numpy()
    volume_quintiles = np.arange(len(result_pdf)) * 5 // len(result_pdf)
    indices = np.arange(len(result_pdf))
    assert set(predicted) == set(range(5))
    assert np.mean(squared_distances(predicted).argmin(axis=1) == predicted) >= 0.97
    assert (
        squared_distances(predicted)[indices, predicted].sum()
        <= 0.85 * squared_distances(volume_quintiles)[indices, volume_quintiles].sum()
    )


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    rows = [
        bet(player_id=player, bet=stake)
        for player, stake in (("a", 1.0), ("b", 1.0), ("c", 50.0))
    ] * 5
    segmented_df = segments.segment_players(
        segments.build_player_profiles(frame(spark, rows))
    )
    segment_by_player = dict(segmented_df.select("player_id", "segment").collect())
    assert segment_by_player["a"] == segment_by_player["b"] != segment_by_player["c"]


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir", "odd_dir"])
def test_forecast_error_is_within_tolerance_of_hourly_mean_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    result = learning.game_volume_forecast(spark, data_dir)
    observed_sql = f"""
        WITH counted AS (SELECT *, event_time::DATE AS day FROM {TIMESTAMPED_BETS} SEMI JOIN games USING (game_name)),
        span AS (SELECT max(day) AS last_day, count(DISTINCT day) - 1 AS days FROM counted)
        SELECT g.game_name, last_day + to_hours(h) AS hour_start, count(*) FILTER (day = last_day) AS actual_rows,
            count(*) FILTER (day < last_day) / days AS baseline_rows
        FROM (SELECT game_name, unnest(range(24)) AS h, last_day, days FROM games, span) g
        LEFT JOIN counted c ON g.game_name = c.game_name AND h = hour(event_time) GROUP BY 1, 2, days"""
    assert_same_rows(result.drop("forecast_rows"), run_sql(data_dir, observed_sql))
    result_pdf = result.toPandas()
    squared_errors = {
        name: ((result_pdf[name] - result_pdf["actual_rows"]) ** 2).sum()
        for name in ("forecast_rows", "baseline_rows")
    }
    assert (result_pdf["forecast_rows"] >= 0).all()
    assert squared_errors["forecast_rows"] <= 1.1 * squared_errors["baseline_rows"]


def test_target_day_does_not_leak_into_forecast(spark, odd_dir):
    games = read_table(spark, odd_dir, "games")
    history = [
        bet(HOUR),
        bet(DAY + 2 * HOUR, game_name="faro"),
        bet(2 * DAY + HOUR, game_name="faro"),
    ]

    def collect_forecasts(last_day_bets):
        result = forecast.forecast_last_day(
            frame(spark, history + last_day_bets), games
        )
        return sorted(
            result.select(
                "game_name", "hour_start", F.round("forecast_rows", 9)
            ).collect()
        )

    assert collect_forecasts([bet(4 * DAY)]) == collect_forecasts(
        [bet(4 * DAY + 5 * HOUR, game_name="faro")] * 50
    )
    assert forecast.forecast_last_day(frame(spark, history[:1]), games).isEmpty()


def test_injected_anomalies_rank_first_unless_flagged_by_a_rule(spark):
    rng = random.Random(1)
    normal_bets = [
        bet(
            10 * n,
            player_id=str(n % 20),
            bet=float(rng.randint(4, 6)),
            currency_code="USD",
        )
        for n in range(600)
    ]
    injected_bets = [
        bet(7_000, player_id="3", bet=5.0, win=9_000.0, currency_code="USD"),
        bet(7_100, player_id="4", bet=4_000.0, currency_code="USD"),
        bet(7_200, player_id="5", bet=5.0, win=9_000.0),
        bet(7_300, player_id="6", bet=None, win=None, online_time_secs=None),
    ]
    features_df = anomalies.build_window_features(
        frame(spark, normal_bets + injected_bets)
    )
    scored_df = anomalies.score_anomalies(features_df)
    ranked = (
        anomalies.get_top_anomalies(scored_df, per_day=5).orderBy("place").collect()
    )
    assert [row.place for row in ranked] == [1, 2, 3, 4, 5]
    assert {row.window_start.timestamp() for row in ranked[:2]} == {
        at(7_000).timestamp(),
        at(7_100).timestamp(),
    }
    scores = {row.window_start.timestamp(): row.score for row in scored_df.collect()}
    assert len(scores) == 603 and at(7_200).timestamp() not in scores
    assert scores[at(7_300).timestamp()] == min(scores.values())


def test_scores_every_unflagged_window_and_ranks_every_day(spark, sample_dir):
    unflagged_df = anomalies.build_window_features(
        filter_attributed_bets(read_table(spark, sample_dir, "bets"))
    ).where("NOT caught")
    assert (
        learning.learned_window_anomalies(spark, sample_dir).where("score >= 0").count()
        == unflagged_df.count()
    )
    scores_by_day = defaultdict(list)
    for row in (
        learning.learned_window_anomalies(spark, sample_dir, per_day=100)
        .orderBy("place")
        .collect()
    ):
        scores_by_day[row.bet_day].append(row.score)
    assert len(scores_by_day) == 14
    assert all(
        len(scores) == 100 and scores == sorted(scores, reverse=True)
        for scores in scores_by_day.values()
    )


def test_alert_features_preserve_distinct_country_count(spark):
    rows = [
        bet(0, player_id=str(count), country=f"C{i}")
        for count in (2, 20)
        for i in range(count)
    ]
    counts_df = features.build_alert_features(frame(spark, rows)).select(
        F.round(F.expm1("bets_made_from_countries_count"))
    )
    assert sorted(count for (count,) in counts_df.collect()) == [2, 20]
