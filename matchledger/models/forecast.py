"""Predict home win, draw and away win probabilities from both teams' pre-match form."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from matchledger.functions.football import (
    AWAY_WIN,
    DRAW,
    HOME_WIN,
    goal_difference,
    xg_difference,
)
from matchledger.functions.numbers import clip
from matchledger.models.linear import LinearModel, load_models, save_models
from matchledger.operators.sides import explode_match_sides
from matchledger.operators.skew import lookup

MODEL_NAME = "result_model"

# Maps each result to its probability column, in tie-break order.
OUTCOMES = {HOME_WIN: "p_home", DRAW: "p_draw", AWAY_WIN: "p_away"}
FEATURES = ("goals_ever", "goals_lately", "xg_ever", "xg_lately")

_RECENT_FORM_DAYS = 270
_MAX_MARGIN = 4

# Pseudo-count of zero-margin matches per team, which shrinks small-sample means towards zero.
_PRIOR_MATCHES = 6


def match_features(matches: DataFrame) -> DataFrame:
    """Compute each match's home-minus-away differences in all-time and recent mean goal and xG margins.

    Only matches on earlier dates in the same competition are used. Rows are pre-aggregated by day,
    so each team's window partition has at most one row per date.
    """
    form = _compute_pre_match_form(explode_match_sides(matches))
    for side in ("home", "away"):
        join_keys = ("competition_id", "match_date", f"{side}_team")
        team_form = form.select(
            "competition_id", "match_date", "team", struct(*FEATURES)
        )
        matches = lookup(matches, team_form.toDF(*join_keys, side), join_keys)
    feature_diffs = (
        (col("home")[name] - col("away")[name]).alias(name) for name in FEATURES
    )
    return matches.select("raw_id", "match_date", "result", *feature_diffs)


def _compute_pre_match_form(sides: DataFrame) -> DataFrame:
    """Compute each team's ``FEATURES`` as of each match date, excluding that day's matches."""
    margins = {
        "goals": clip(goal_difference(), -_MAX_MARGIN, _MAX_MARGIN),
        "xg": clip(xg_difference(), -_MAX_MARGIN, _MAX_MARGIN),
    }
    daily_totals = sides.groupBy("competition_id", "team", "match_date").agg(
        *(F.sum(margin).cast("double").alias(name) for name, margin in margins.items()),
        *(count(margin).alias(f"{name}_count") for name, margin in margins.items()),
    )
    team_window = Window.partitionBy("competition_id", "team").orderBy(
        unix_date("match_date")
    )
    window_starts = {"ever": Window.unboundedPreceding, "lately": -_RECENT_FORM_DAYS}

    def smoothed_mean_margin(name: str, period: str) -> Column:
        lookback_window = team_window.rangeBetween(window_starts[period], -1)
        smoothed_count = F.sum(f"{name}_count").over(lookback_window) + _PRIOR_MATCHES
        return zeroifnull(F.sum(name).over(lookback_window) / smoothed_count)

    return daily_totals.withColumns(
        {
            f"{name}_{period}": smoothed_mean_margin(name, period)
            for name in margins
            for period in window_starts
        }
    )


def train_result_model(training_data: DataFrame, model_location: str) -> None:
    """Fit and save a multinomial logistic regression on the output of ``match_features``.

    One synthetic row with all-zero features is added per class, so no result gets probability 0.
    With no training data, all three results are equally likely.
    """
    spark = training_data.sparkSession
    models = {outcome: LinearModel(0.0, {}) for outcome in OUTCOMES}
    row_count = training_data.count()
    if row_count:
        label = array_position(lit(list(OUTCOMES)), col("result")) - 1
        zero_features = lit([0.0] * len(FEATURES))
        prior_rows = spark.range(len(OUTCOMES), numPartitions=1).select(
            "id", zero_features
        )
        labelled = training_data.select(
            label.alias("label"), array(*FEATURES).alias("leads")
        ).union(prior_rows)
        estimator = LogisticRegression(
            family="multinomial", regParam=10 / row_count, tol=1e-4
        )
        fitted = estimator.fit(
            labelled.withColumn("features", array_to_vector(col("leads")))
        )
        coefficients = zip(
            fitted.interceptVector.toArray(), fitted.coefficientMatrix.toArray()
        )
        models = {
            outcome: LinearModel(
                float(intercept), dict(zip(FEATURES, weights.tolist()))
            )
            for outcome, (intercept, weights) in zip(OUTCOMES, coefficients)
        }
    save_models(spark, model_location, MODEL_NAME, models)


def predict_results(fixtures: DataFrame, model_location: str) -> DataFrame:
    """Add the saved model's probabilities and ``predicted`` result to ``match_features`` rows."""
    models = load_models(fixtures.sparkSession, model_location, MODEL_NAME)
    exp_logits = {
        column: exp(clip(models[o].score(), -30, 30)) for o, column in OUTCOMES.items()
    }
    total = sum(col(column) for column in exp_logits)
    max_prob = greatest(*exp_logits)
    predicted = coalesce(
        *(when(col(column) == max_prob, o) for o, column in OUTCOMES.items())
    )
    return (
        fixtures.withColumns(exp_logits)
        .withColumns({column: col(column) / total for column in exp_logits})
        .withColumn("predicted", predicted)
    )


def evaluate_forecasts(predictions: DataFrame, is_train: Column) -> DataFrame:
    """Compute holdout log loss and accuracy for the model and a training class frequency baseline."""
    result, is_holdout = col("result"), ~is_train
    holdout_count = count_if(is_holdout)
    true_class_prob = coalesce(
        *(when(result == o, col(column)) for o, column in OUTCOMES.items())
    )
    class_stats = [
        (
            try_divide(count_if(is_train & (result == o)), count_if(is_train)),
            count_if(is_holdout & (result == o)),
        )
        for o in OUTCOMES
    ]
    baseline_loss = sum(
        when(n > 0, -n * log(prior)).otherwise(0) for prior, n in class_stats
    )
    class_structs = (
        struct(prior.alias("share"), n.alias("hits")) for prior, n in class_stats
    )
    baseline_correct = greatest(*class_structs)["hits"]
    return predictions.agg(
        holdout_count.alias("matches"),
        avg(when(is_holdout, -log(true_class_prob))).alias("log_loss"),
        try_divide(baseline_loss, holdout_count).alias("baseline_log_loss"),
        avg(when(is_holdout, (result == col("predicted")).cast("int"))).alias(
            "accuracy"
        ),
        try_divide(baseline_correct, holdout_count).alias("baseline_accuracy"),
    )
