"""Train the predictive models on earlier rows and evaluate them on a time-based holdout set.

Each job saves its model, scores with the saved copy, and writes the metrics alongside it.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchledger.models import expected_goals, forecast
from matchledger.operators import current
from matchledger.session import checkpoint
from matchledger.sources.tables import materialize

log = logging.getLogger(__name__)

HOLDOUT_START_DATE = date(2022, 1, 1)


def forecast_results(
    raw_matches: DataFrame,
    model_location: str,
    holdout_start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train on matches played before ``holdout_start`` and forecast the holdout matches."""
    is_train = col("match_date") < holdout_start
    features = checkpoint(
        forecast.match_features(current.get_current_matches(raw_matches))
    )
    forecast.train_result_model(features.filter(is_train), model_location)
    predictions = forecast.predict_results(features, model_location)
    _report_metrics(
        forecast.evaluate_forecasts(predictions, is_train),
        model_location,
        forecast.MODEL_NAME,
    )
    return predictions.filter(~is_train).select(
        "raw_id", "result", *forecast.OUTCOMES.values(), "predicted"
    )


def estimate_xg(
    raw_advanced_stats: DataFrame,
    model_location: str,
    holdout_start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train on statistics loaded before ``holdout_start`` and impute missing xG for all rows."""
    raw = raw_advanced_stats.withColumn("is_earlier", col("scraped_at") < holdout_start)
    stats = current.filter_per_match_stats(current.current_team_stats(raw))
    stats = checkpoint(
        stats.select("raw_id", "team", "xg", "is_earlier", *expected_goals.INPUTS)
    )
    expected_goals.train_xg_model(stats.filter("is_earlier"), model_location)
    imputed = expected_goals.fill_missing_xg(stats, model_location)
    metrics = expected_goals.evaluate_xg_model(imputed, col("is_earlier"))
    _report_metrics(metrics, model_location, expected_goals.MODEL_NAME)
    return imputed.select(
        "raw_id", "team", "xg", "is_estimated", "xg_estimate", "xg_filled"
    )


def _report_metrics(metrics: DataFrame, model_location: str, model_name: str) -> None:
    saved_metrics = materialize(metrics, model_location, f"{model_name}_quality")
    log.info("%s on held-out rows: %s", model_name, saved_metrics.first().asDict())
