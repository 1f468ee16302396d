"""Impute expected goals (xG) from shot counts when the source does not report them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    sqrt,
    var_pop,
    when,
    zeroifnull,
)

from matchledger.functions.numbers import clip
from matchledger.models.linear import fit_least_squares, load_models, save_models

MODEL_NAME = "xg_model"

# Maximum plausible values per team and match. Clipping stops data entry errors from skewing the fit.
_REQUIRED_FEATURE_CAPS = {"shots": 100, "shots_on_target": 60}
_OPTIONAL_FEATURE_CAPS = {
    "possession": 100,
    "deep_completions": 150,
    "corners": 50,
    "is_home": 1,
}

INPUTS = (*_REQUIRED_FEATURE_CAPS, *_OPTIONAL_FEATURE_CAPS)


def filter_scorable_rows(match_stats: DataFrame) -> DataFrame:
    """Return the per-match statistics rows that have all required features."""
    return match_stats.dropna(subset=list(_REQUIRED_FEATURE_CAPS))


def train_xg_model(match_stats: DataFrame, model_location: str) -> None:
    """Fit and save a linear model on scorable rows with xG. If there are none, no model is saved."""
    features = _build_features()
    training_data = (
        filter_scorable_rows(match_stats).dropna(subset="xg").withColumns(features)
    )
    model, _ = fit_least_squares(training_data, list(features), "xg")
    models = {"xg": model} if model else {}
    save_models(match_stats.sparkSession, model_location, MODEL_NAME, models)


def fill_missing_xg(match_stats: DataFrame, model_location: str) -> DataFrame:
    """Add the saved model's ``xg_estimate`` and ``xg_filled`` (reported xG, or else the estimate)."""
    model = load_models(match_stats.sparkSession, model_location, MODEL_NAME).get("xg")
    estimate = greatest(model.score(), lit(0.0)) if model else lit(None).cast("double")
    return (
        filter_scorable_rows(match_stats)
        .withColumns(_build_features())
        .select(*match_stats.columns, estimate.alias("xg_estimate"))
        .withColumn("is_estimated", isnull("xg"))
        .withColumn("xg_filled", coalesce(col("xg").cast("double"), "xg_estimate"))
    )


def evaluate_xg_model(predictions: DataFrame, is_train: Column) -> DataFrame:
    """Compute holdout RMSE for the model and for a baseline that predicts the training mean."""
    xg = col("xg").cast("double")
    holdout_xg = when(~is_train, xg)
    mean_shift = avg(holdout_xg) - avg(when(is_train, xg))
    return predictions.agg(
        count(holdout_xg).alias("n_rows"),
        sqrt(avg((holdout_xg - col("xg_estimate")) ** 2)).alias("rmse"),
        sqrt(var_pop(holdout_xg) + mean_shift**2).alias("baseline_rmse"),
    )


def _build_features() -> dict[str, Column]:
    """Build clipped, zero-filled features, plus indicators whose weights account for missing values."""
    clipped = {
        f"{name}_value": zeroifnull(clip(col(name).cast("double"), 0, cap))
        for name, cap in {**_REQUIRED_FEATURE_CAPS, **_OPTIONAL_FEATURE_CAPS}.items()
    }
    return clipped | {
        f"{name}_missing": isnull(name).cast("double")
        for name in _OPTIONAL_FEATURE_CAPS
    }
