"""Linear models: least squares fitting, table persistence and scoring as a column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchledger.schemas import TableSpec
from matchledger.sources.tables import Table

INTERCEPT = "intercept"

# Singular values below this fraction of the largest indicate collinearity and are treated as zero.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return an expression that computes the prediction from the feature columns."""
        terms = (
            col(name).cast("double") * self.weights[name]
            for name in sorted(self.weights)
        )
        return sum(terms, lit(self.intercept))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> tuple[LinearModel | None, float | None]:
    """Fit a least squares model in one pass and return it with its R-squared.

    The input must not contain nulls. Spark aggregates the covariances, and only that small matrix is
    solved on the driver. Weight is split across collinear features. The model is ``None`` for empty
    input, and R-squared is ``None`` for empty input or a constant label.
    """
    columns = [f"double(`{name}`)" for name in (*features, label)]
    row_idx, col_idx = np.triu_indices(len(columns))
    covariance_exprs = (
        f"covar_pop({columns[i]}, {columns[j]})" for i, j in zip(row_idx, col_idx)
    )
    row_count, means, has_variance, upper_triangle = df.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({column})' for column in columns)})",
        f"array({', '.join(f'min({column}) < max({column})' for column in columns)})",
        f"array({', '.join(covariance_exprs)})",
    ).first()
    if not row_count:
        return None, None

    covariance = np.zeros((len(columns), len(columns)))
    covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = upper_triangle
    scale = np.where(has_variance, np.sqrt(covariance.diagonal()), np.inf)
    correlation = covariance / np.outer(scale, scale)
    standardised_weights = np.linalg.lstsq(
        correlation[:-1, :-1], correlation[:-1, -1], _COLLINEARITY_TOLERANCE
    )[0]
    weights = standardised_weights / scale[:-1] * np.sqrt(covariance[-1, -1])
    intercept = float(means[-1] - weights @ means[:-1])
    model = LinearModel(intercept, dict(zip(features, weights.tolist())))
    return model, (
        float(standardised_weights @ correlation[:-1, -1]) if has_variance[-1] else None
    )


def save_models(
    spark: SparkSession, location: str, name: str, models: Mapping[str, LinearModel]
) -> None:
    """Overwrite the table ``name`` with one model per target, stored as one row per coefficient."""
    rows = [
        {"target": target, "term": term, "coefficient": value}
        for target, model in models.items()
        for term, value in {INTERCEPT: model.intercept, **model.weights}.items()
    ]
    schema = pa.schema(
        {"target": pa.string(), "term": pa.string(), "coefficient": pa.float64()}
    )
    coefficients = spark.createDataFrame(pa.Table.from_pylist(rows, schema))
    _model_table(spark, location, name).overwrite(coefficients.coalesce(1))


def load_models(
    spark: SparkSession, location: str, name: str
) -> dict[str, LinearModel]:
    """Load the models written by ``save_models``, keyed by target."""
    terms: dict[str, dict[str, float]] = {}
    for row in _model_table(spark, location, name).read().collect():
        terms.setdefault(row.target, {})[row.term] = row.coefficient
    return {
        target: LinearModel(values.pop(INTERCEPT), values)
        for target, values in terms.items()
    }


def _model_table(spark: SparkSession, location: str, name: str) -> Table:
    columns = {
        "target": "string",
        "term": "string",
        "coefficient": "double",
        "trained_at": "timestamp_ntz",
    }
    return Table(spark, location, TableSpec(name, columns, stamp="trained_at"))
