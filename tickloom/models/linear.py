"""Ridge and lasso regression.

Spark aggregates the rows into moments in a single scan (`tickloom.operators.moments`). Each penalty,
fold and feature subset then only requires solving a small problem with one unknown per feature.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.expressions import filled, double_literal, quote, balanced_sum
from tickloom.functions.frames import (
    select_columns,
    require_columns,
    slot_name,
    with_columns,
)
from tickloom.functions.matrices import fill_matrix, map_rows
from tickloom.operators.forecasts import MODEL
from tickloom.operators.metrics import PREDICTION
from tickloom.operators.moments import Moments, Scatter
from tickloom.sources.schemas import LINEAR_TERMS
from tickloom.sources.tables import collect_parameters, read_parquet, write_parameters

INTERCEPT = "intercept"
MAX_SWEEPS = 20_000


class Term(NamedTuple):
    """A model term: the coefficient times the named column, with missing values imputed as `fill`."""

    name: str
    coefficient: float
    fill: float


class SumsOfSquares(NamedTuple):
    """Weighted sums of squares of the residuals, the centred target and the uncentred target."""

    weight: float
    residual: float
    around_mean: float
    around_zero: float

    @property
    def mse(self) -> float | None:
        return self.residual / self.weight if self.weight else None

    @property
    def r2(self) -> float | None:
        return 1 - self.residual / self.around_mean if self.around_mean else None

    @property
    def zero_mean_r2(self) -> float | None:
        return 1 - self.residual / self.around_zero if self.around_zero else None


@dataclass(frozen=True)
class LinearModel:
    """A linear model stored as a sum of terms. The intercept term has no column and a fill value of 1."""

    terms: Sequence[Term]

    def expression(self, columns: Collection[str]) -> str:
        """Return the SQL expression for the prediction. Terms not in `columns` always use their fill value."""
        constant = sum(
            term.coefficient * term.fill
            for term in self.terms
            if term.name not in columns
        )
        products = [
            f"{double_literal(term.coefficient)} * {filled(term.name, term.fill)}"
            for term in self.terms
            if term.name in columns and term.coefficient
        ]
        return balanced_sum([double_literal(constant), *products])

    def predict(self, df: DataFrame, output: str = PREDICTION) -> DataFrame:
        inputs = [term.name for term in self.terms if term.name != INTERCEPT]
        return with_columns(
            require_columns(df, inputs, "the table to score"),
            {output: self.expression(inputs)},
        )

    def errors(self, moments: Moments) -> SumsOfSquares:
        """Compute the sums of squares from `moments`, which must cover the model's features followed by the target."""
        *feature_terms, intercept = self.terms
        weight, means, products = moments.filled(
            np.array([*(term.fill for term in feature_terms), moments.origin[-1]])
        )
        residual_coefs = np.array([*(-term.coefficient for term in feature_terms), 1.0])
        rss = (
            residual_coefs @ products @ residual_coefs
            + weight * (residual_coefs @ means - intercept.coefficient) ** 2
        )
        return SumsOfSquares(
            *map(
                float,
                (
                    weight,
                    rss,
                    products[-1, -1],
                    products[-1, -1] + weight * means[-1] ** 2,
                ),
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the terms and their fill values in the schema that `load_linear_models` expects."""
        model_name = path.rstrip("/").rpartition("/")[2]
        rows = [(index, model_name, *term) for index, term in enumerate(self.terms)]
        write_parameters(spark, rows, LINEAR_TERMS, f"{path}/terms")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        [model] = load_linear_models(
            read_parquet(spark, f"{path}/terms", LINEAR_TERMS)
        ).values()
        return model


def load_linear_models(terms_df: DataFrame) -> dict[str, LinearModel]:
    """Load models, keyed by name, from a table with one row per term."""
    terms_by_model: dict[str, list[Term]] = {}
    for row in collect_parameters(terms_df).sort_by("term_id").to_pylist():
        terms_by_model.setdefault(row[MODEL], []).append(
            Term(row["term_name"], row["coefficient"], row["fill_value"])
        )
    return {name: LinearModel(terms) for name, terms in terms_by_model.items()}


def with_predictions(
    df: DataFrame,
    models: Mapping[str, LinearModel],
    inputs: Collection[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Select `keep_cols` and a `predictions` array with one entry per model. This projection also supports streaming."""
    prediction_exprs = ", ".join(model.expression(inputs) for model in models.values())
    return select_columns(
        df, keep_cols, predictions=f"CAST(array({prediction_exprs}) AS ARRAY<DOUBLE>)"
    )


def explode_predictions(scored_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Explode the `predictions` array into one row per `model_name`."""
    keep_cols = [name for name in scored_df.columns if name != "predictions"]
    exploded_df = scored_df.selectExpr(
        *map(quote, keep_cols), f"posexplode(predictions) AS (slot, {PREDICTION})"
    )
    return select_columns(
        exploded_df,
        keep_cols,
        **{MODEL: slot_name(model_names), PREDICTION: PREDICTION},
    )


def score_with_selected_model(
    df: DataFrame,
    models: Sequence[LinearModel | None],
    inputs: Sequence[str],
    model_index_col: str,
) -> DataFrame:
    """Add a `prediction` from the model selected by `model_index_col`. All models must be fitted on `inputs`."""
    unfitted_terms = [Term("", np.nan, np.nan)] * (len(inputs) + 1)
    terms = np.array(
        [
            [term[1:] for term in (model.terms if model else unfitted_terms)]
            for model in models
        ]
    )

    def score_batch(values: np.ndarray) -> pa.Array:
        predictions = np.full(len(values), np.nan)
        for index, (coefficients, fills) in enumerate(terms.transpose(0, 2, 1)):
            mask = values[:, -1] == index
            predictions[mask] = (
                fill_matrix(values[mask, :-1], fills[:-1]) @ coefficients[:-1]
                + coefficients[-1]
            )
        return pa.array(predictions, from_pandas=True)

    return df.withColumn(
        PREDICTION, map_rows(score_batch, [*inputs, model_index_col], "double")
    )


@dataclass(frozen=True)
class LinearLearner(ABC):
    """Base class for regularised least-squares learners. The intercept is not penalised."""

    alpha: float = 1.0

    def __post_init__(self) -> None:
        if self.alpha <= 0:
            raise ValueError("the penalty alpha must be positive")

    @abstractmethod
    def coefficients(self, scatter: Scatter) -> np.ndarray:
        """Return the optimal coefficients, given the scatter matrix of the features followed by the target."""

    def solve(
        self, moments: Moments, inputs: Sequence[str], fills: np.ndarray | None = None
    ) -> LinearModel:
        """Fit to the moments of `inputs` followed by the target, imputing with `fills` (the means by default)."""
        fills = moments.means() if fills is None else fills
        scatter = moments.filled(fills)
        coefs = self.coefficients(scatter)
        intercept = float(scatter.means[-1] - coefs @ scatter.means[:-1])
        terms = map(Term, inputs, (coefs + 0.0).tolist(), fills.tolist())
        return LinearModel([*terms, Term(INTERCEPT, intercept, 1.0)])


class Ridge(LinearLearner):
    """Minimises the sum of squared errors plus alpha times the sum of squared coefficients."""

    def coefficients(self, scatter: Scatter) -> np.ndarray:
        system = scatter.products[:-1, :-1] + self.alpha * np.eye(
            len(scatter.means) - 1
        )
        # Feature scales differ by many orders of magnitude, so rescale the system to a unit diagonal before solving.
        scale = 1 / np.sqrt(system.diagonal())
        solution = np.linalg.lstsq(
            system * np.outer(scale, scale),
            scatter.products[:-1, -1] * scale,
            rcond=1e-15,
        )[0]
        return np.where(scatter.products.diagonal()[:-1] > 0, solution * scale, 0.0)


class Lasso(LinearLearner):
    """Minimises half the mean squared error plus alpha times the sum of absolute coefficients."""

    def objective(self, model: LinearModel, moments: Moments) -> float:
        penalty = self.alpha * sum(abs(term.coefficient) for term in model.terms[:-1])
        return (model.errors(moments).mse or 0.0) / 2 + penalty

    def coefficients(self, scatter: Scatter) -> np.ndarray:
        """Run coordinate descent on the covariance matrix until the duality gap is within tolerance."""
        covariance = scatter.products / (scatter.weight or 1)
        gram = covariance[:-1, :-1]
        target_cov = covariance[:-1, -1]
        target_var = covariance[-1, -1]
        coefs = np.zeros(len(target_cov))
        for _ in range(MAX_SWEEPS):
            for j in np.flatnonzero(
                (coefs != 0) | (np.abs(target_cov - gram @ coefs) > self.alpha)
            ):
                partial_residual_cov = (
                    target_cov[j] - gram[j] @ coefs + gram[j, j] * coefs[j]
                )
                coefs[j] = (
                    np.sign(partial_residual_cov)
                    * max(abs(partial_residual_cov) - self.alpha, 0.0)
                    / gram[j, j]
                )
            neg_gradient = target_cov - gram @ coefs
            residual_target_cov = target_var - target_cov @ coefs
            mse = residual_target_cov - neg_gradient @ coefs
            dual_scale = self.alpha / np.abs(neg_gradient).max(initial=self.alpha)
            primal = mse / 2 + self.alpha * np.abs(coefs).sum()
            if (
                primal - dual_scale * (residual_target_cov - dual_scale * mse / 2)
                <= 1e-7 * primal
            ):
                return coefs
        raise ArithmeticError(
            f"lasso with alpha {self.alpha} has not converged after {MAX_SWEEPS} sweeps"
        )
