"""Linear regression of team points on possession, shooting and discipline statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from matchledger.models.linear import fit_least_squares, save_models
from matchledger.schemas import TEAM_SEASON
from matchledger.session import checkpoint

MODEL_NAME = "points_model"
MIN_MATCHES = 5

_LABEL = "points_per_match"
_SEASON_COUNTS = ("shots", "shots_on_target", "fouls", "offsides")


def points_regression(team_profiles: DataFrame, model_location: str) -> DataFrame:
    """Fit and save a points-per-match model, and return the fitted value for each team season.

    A team above its ``fitted`` value did better than its statistics suggest.
    """
    matches_played = col("matches_played")
    features = {
        "possession": col("avg_possession"),
        **{f"{stat}_per_match": col(stat) / matches_played for stat in _SEASON_COUNTS},
    }
    team_seasons = checkpoint(
        team_profiles.filter(matches_played >= MIN_MATCHES)
        .withColumns({_LABEL: col("points") / matches_played, **features})
        .select(*TEAM_SEASON, _LABEL, *features)
        .dropna()
    )
    model, r_squared = fit_least_squares(team_seasons, list(features), _LABEL)
    save_models(
        team_profiles.sparkSession,
        model_location,
        MODEL_NAME,
        {_LABEL: model} if model else {},
    )
    return team_seasons.select(
        *TEAM_SEASON,
        _LABEL,
        (model.score() if model else lit(None)).cast("double").alias("fitted"),
        lit(r_squared).cast("double").alias("r_squared"),
    )
