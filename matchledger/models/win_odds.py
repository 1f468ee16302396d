"""Effect of each per-match statistic on the odds of winning, controlling for the others."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from matchledger.models.scaling import standardise
from matchledger.operators.sides import join_match_stats, explode_match_sides

STATISTICS = ("possession", "shots", "shots_on_target", "ppda", "corners", "fouls")
FEATURES = (*STATISTICS, "is_home")


def fit_win_factor_model(matches: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Fit a ridge logistic regression and return each feature's odds ratio per standard deviation.

    The objective is the summed log loss plus half the sum of squared weights. The odds ratios are
    null unless the data contains both classes (wins and non-wins).
    """
    sides = join_match_stats(explode_match_sides(matches), team_stats, "inner")
    complete = sides.select("win", *STATISTICS, col("is_home").cast("int")).dropna()
    scaled = standardise(complete, FEATURES)
    odds_ratios = [None] * len(FEATURES)
    if scaled.rows.select("win").distinct().count() == 2:
        training = scaled.rows.select(
            "win", array_to_vector(array(*FEATURES)).alias("features")
        )
        # MLlib minimises the mean loss, so the penalty is divided by the number of rows too.
        lr = LogisticRegression(
            labelCol="win",
            regParam=1 / scaled.count,
            standardization=False,
            tol=1e-12,
            maxIter=500,
        )
        odds_ratios = [
            math.exp(weight) for weight in lr.fit(training).coefficients.toArray()
        ]
    report = {
        "feature": FEATURES,
        "odds_ratio": pa.array(odds_ratios, pa.float64()),
        "sample_size": [scaled.count] * len(FEATURES),
    }
    return matches.sparkSession.createDataFrame(pa.table(report))
