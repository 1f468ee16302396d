"""Test fitted models against reference solutions and on holdout data."""

import itertools
import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from matchledger.models import expected_goals, forecast, linear, points, styles
from matchledger.models.home_advantage import home_advantage_intervals
from matchledger.models.win_odds import fit_win_factor_model
from matchledger.operators.current import current_team_stats
from matchledger.plans.current_rows import read_matches, read_team_profile
from matchledger.plans.models import queries
from tests.support.builders import make_df, match, matches, write_inputs
from tests.support.compare import run_select, assert_same_rows


def z_scores(values):
    values = np.array(values, float)
    std = values.std(axis=0)
    return (values - values.mean(axis=0)) / np.where(std > 0, std, 1)


def binomial_quantile(n, wins, probability):
    weights = [math.comb(n, k) * wins**k * (n - wins) ** (n - k) for k in range(n + 1)]
    totals = itertools.accumulate(weights)
    return next(
        100 * k / n for k, total in enumerate(totals) if total / n**n >= probability
    )


def test_intervals_have_zero_width_for_identical_results(spark):
    games = [match("A", "1-0", "B"), match("A", "1-1", "B", competition_id=2)]
    expected = [(1, 1, 100.0, 100.0, 100.0), (2, 1, 0.0, 0.0, 0.0)]
    assert_same_rows(home_advantage_intervals(matches(spark, games)), expected)


def test_points_model_is_saved(spark, sample, tmp_path):
    points.points_regression(read_team_profile(spark, sample), str(tmp_path))
    model = linear.load_models(spark, str(tmp_path), points.MODEL_NAME)[
        "points_per_match"
    ]
    assert len(model.weights) == 5
    assert model.weights["shots_on_target_per_match"] > 0


def test_least_squares_with_collinear_and_constant_columns(spark):
    df = spark.range(10).selectExpr(
        "id AS x", "id / 3 AS third", "0.1D AS flat", "2 * id + 1 AS y"
    )
    model, r_squared = linear.fit_least_squares(df, ["x", "third", "flat"], "y")
    assert r_squared == pytest.approx(1)
    assert_same_rows(df.select(model.score()), df.select(col("y").cast("double")))
    model, r_squared = linear.fit_least_squares(df, ["x"], "flat")
    assert (model.intercept, model.weights, r_squared) == (
        pytest.approx(0.1),
        {"x": 0},
        None,
    )


def test_win_odds_are_null_without_wins(spark):
    measures = dict.fromkeys(
        ("possession", "shots", "shots_on_target", "ppda", "corners", "fouls"), 3
    )
    stats_df = make_df(
        spark,
        "raw_advanced_stats",
        [{"team": t, "match_url": "m", **measures} for t in "AB"],
    )
    draw_df = matches(spark, [match("A", "1-1", "B", match_url="m")])
    result = fit_win_factor_model(draw_df, current_team_stats(stats_df))
    assert {row[1:] for row in result.collect()} == {(None, 2)}


def test_forecast_beats_class_prior_baseline(spark, large_sample):
    games = run_select(
        large_sample, "SELECT id, result, match_date < '2022-01-01' FROM matches"
    )
    train_counts = Counter(result for _, result, is_train in games if is_train)
    rows = queries.predict_match_result(spark, large_sample).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        game[:2] for game in games if not game[2]
    )
    probabilities = [dict(zip(forecast.OUTCOMES, row[2:5])) for row in rows]
    for row, probs in zip(rows, probabilities):
        assert min(probs.values()) > 0 and sum(probs.values()) == pytest.approx(1)
        assert row.predicted == max(probs, key=probs.get)
    log_loss = -np.mean(
        [math.log(probs[row.result]) for row, probs in zip(rows, probabilities)]
    )
    baseline = -np.mean(
        [math.log(train_counts[row.result] / train_counts.total()) for row in rows]
    )
    assert log_loss < 0.97 * baseline


def test_forecast_features_do_not_leak_same_day_or_future_results(spark):
    def build_features(score):
        later = (
            match("A", score, team, day) for team, day in (("B", 7), ("C", 7), ("B", 9))
        )
        games = [match("A", "2-0", "B"), *later]
        return (
            forecast.match_features(matches(spark, games))
            .filter("raw_id <= 3")
            .drop("result")
        )

    assert_same_rows(build_features("5-0"), build_features("0-5"))
    assert build_features("5-0").filter("raw_id = 2").first().goals_ever > 0


@pytest.mark.parametrize("training", [[], ["1-0"]])
def test_forecast_with_empty_or_single_row_training_set(spark, tmp_path, training):
    games = [match("A", score, "B", match_date=date(2021, 1, 1)) for score in training]
    data_dir = write_inputs(tmp_path, raw_matches=[*games, match("C", "0-1", "D")])
    (row,) = queries.predict_match_result(spark, data_dir).collect()
    assert row.predicted == "HOME_WIN"
    assert row[2:5] == pytest.approx(
        (0.5, 0.25, 0.25) if training else (1 / 3,) * 3, abs=1e-3
    )


def test_forecast_evaluation_metrics(spark):
    rows = [(True, "DRAW")] * 2 + [(True, "HOME_WIN"), (True, "AWAY_WIN")]
    rows += [(False, "HOME_WIN")] * 3 + [(False, "DRAW")]
    predictions_df = spark.createDataFrame(
        rows, "trained boolean, result string"
    ).selectExpr(
        "*",
        "0.6D AS p_home",
        "0.3D AS p_draw",
        "0.1D AS p_away",
        "'HOME_WIN' AS predicted",
    )
    log_losses = (-math.log(0.6**3 * 0.3) / 4, -math.log(0.25**3 * 0.5) / 4)
    metrics_df = forecast.evaluate_forecasts(predictions_df, col("trained"))
    assert_same_rows(metrics_df, [(4, *log_losses, 0.75, 0.25)])


SHOT_ROWS_SQL = """SELECT id, team, xg, xg IS NULL, scraped_at < '2022-01-01' FROM team_rows
               WHERE match_url IS NOT NULL AND shots IS NOT NULL AND shots_on_target IS NOT NULL
               ORDER BY id"""


def test_xg_estimates_beat_training_mean_baseline(spark, sample):
    estimates = {
        r.raw_id: r.xg_estimate
        for r in queries.estimate_missing_xg(spark, sample).collect()
    }
    labelled = [
        (i, float(xg), is_train)
        for i, _, xg, is_missing, is_train in run_select(sample, SHOT_ROWS_SQL)
        if not is_missing
    ]
    train_mean = np.mean([xg for _, xg, is_train in labelled if is_train])
    errors = [
        (xg - estimates[i], xg - train_mean)
        for i, xg, is_train in labelled
        if not is_train
    ]
    rmse, baseline_rmse = np.sqrt(np.mean(np.square(errors), axis=0))
    assert rmse < 0.6 * baseline_rmse


def test_xg_is_not_estimated_without_training_rows(spark, tmp_path):
    stats = [
        {"team": "A", "match_url": "m", "shots": 5, "shots_on_target": 2, "xg": 1.5}
    ]
    result = queries.estimate_missing_xg(
        spark, write_inputs(tmp_path, raw_advanced_stats=stats)
    )
    assert result.first()[3:] == (False, None, 1.5)


def test_xg_evaluation_metrics(spark):
    rows = [(True, 1.0, 9.0), (False, 2.0, 2.5), (False, 4.0, 3.5), (False, None, 1.0)]
    estimates_df = spark.createDataFrame(
        rows, "trained boolean, xg double, xg_estimate double"
    )
    assert_same_rows(
        expected_goals.evaluate_xg_model(estimates_df, col("trained")),
        [(2, 0.5, math.sqrt(5))],
    )


def centroid_distances(features, labels):
    """Return the Euclidean distance from each row to its cluster centroid."""
    labels = np.array(labels)
    centroids = {label: features[labels == label].mean(axis=0) for label in set(labels)}
    return np.linalg.norm(features - [centroids[label] for label in labels], axis=1)


def test_clustering_finds_rare_style_in_large_dataset(spark, tmp_path):
    style_expr = "if(id DIV 5 < 3, 3, id DIV 5 % 3)"
    stats_df = spark.range(5 * 60_003).selectExpr(
        "1L AS competition_id",
        "'2023' AS season",
        "string(id DIV 5) AS team",
        "string(id % 5) AS match_url",
        *(
            f"array(10, 50, 90, 51)[int({style_expr})] AS {measure}"
            for measure in styles.MEASURES
        ),
    )
    clusters = styles.team_style_clusters(stats_df, str(tmp_path)).groupBy("style")
    expected = [(0, 20_000, 0.0), (1, 20_000, 0.0), (2, 3, 0.0), (3, 20_000, 0.0)]
    assert_same_rows(clusters.agg(count("*"), F.max("distance")), expected)


def test_style_centroids_are_saved_in_original_units(spark, tmp_path):
    defaults = dict.fromkeys(styles.MEASURES, 3)
    stats = [
        {**defaults, "team": team, "match_url": str(game), "possession": possession}
        for team, possession in {"A": 30, "B": 30, "C": 70}.items()
        for game in range(5)
    ]
    stats_df = current_team_stats(make_df(spark, "raw_advanced_stats", stats))
    result = styles.team_style_clusters(stats_df, str(tmp_path)).select(
        "team", "style", "distance"
    )
    assert_same_rows(result, [("A", 0, 0.0), ("B", 0, 0.0), ("C", 1, 0.0)])
    centroids_df = spark.read.parquet(f"{tmp_path}/{styles.CENTRES_TABLE_NAME}")
    assert_same_rows(
        centroids_df.select("style", "possession", "shots"),
        [(0, 30.0, 3.0), (1, 70.0, 3.0)],
    )
