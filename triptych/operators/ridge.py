"""Ridge regression from sufficient statistics.

A single aggregation computes the row count, column sums and sums of pairwise products. These determine the exact
fit for any penalty and any feature subset, and are additive across disjoint sets of rows. Features
are not scaled and the intercept is not penalized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, col, expr

from triptych.functions.vectors import to_lists, to_matrix

_STATISTICS = ("sums", "products", "lows", "highs")


@dataclass(frozen=True)
class LinearModel:
    """Weights for named feature columns, and an intercept."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        terms = (
            f"{float(weight)!r}D * `{name}`"
            for name, weight in zip(self.features, self.weights)
        )
        return expr(" + ".join([f"{float(self.intercept)!r}D", *terms]))


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a linear fit. In each array, the target comes after the features."""

    features: tuple[str, ...]
    count: int
    sums: np.ndarray
    products: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str], target: str) -> Moments:
        """Compute the moments of ``df``. The features and target must not be null."""
        return cls.from_row(
            features, df.agg(moment_sums(features, target)).collect()[0][0]
        )

    @classmethod
    def from_row(cls, features: Sequence[str], row: Row) -> Moments:
        """Build an instance from a collected :func:`moment_sums` struct."""
        return cls(
            tuple(features),
            row["num_rows"],
            *(np.array(row[name], float) for name in _STATISTICS),
        )

    def __add__(self, other: Moments) -> Moments:
        return Moments(
            self.features,
            self.count + other.count,
            self.sums + other.sums,
            self.products + other.products,
            np.minimum(self.lows, other.lows),
            np.maximum(self.highs, other.highs),
        )

    @property
    def mean_target(self) -> float:
        """Mean of the target."""
        return float(self.sums[-1] / self.count)

    def fit(
        self, penalty: float = 1.0, excluded_features: Sequence[str] = ()
    ) -> LinearModel:
        """Fit the model that minimizes the sum of squared errors plus ``penalty`` times the sum of squared weights."""
        if self.count == 0:
            raise ValueError("cannot fit a model to no rows")
        selected = np.array([name not in excluded_features for name in self.features])
        active = selected & (self.lows < self.highs)[:-1]
        solution = _solve(
            np.array([self.count]),
            self.sums[None],
            self.products[None],
            active[None],
            penalty,
        )[0]
        features = tuple(
            name for name in self.features if name not in excluded_features
        )
        return LinearModel(
            features, tuple(solution[1:][selected].tolist()), float(solution[0])
        )


def moment_sums(features: Sequence[str], target: str) -> Column:
    """Build an aggregate struct of the row count and the columns' sums, pairwise product sums, minima and maxima."""
    values = [f"double(`{name}`)" for name in (*features, target)]
    aggregates = {
        "sums": [f"sum({value})" for value in values],
        "products": [
            f"sum({a} * {b})" for a, b in combinations_with_replacement(values, 2)
        ],
        "lows": [f"min({value})" for value in values],
        "highs": [f"max({value})" for value in values],
    }
    fields = ", ".join(
        f"array({', '.join(aggregates[name])}) AS {name}" for name in _STATISTICS
    )
    return expr(f"struct(count(*) AS num_rows, {fields})")


def fit_ridge(
    df: DataFrame, features: Sequence[str], target: str, penalty: float = 1.0
) -> LinearModel:
    """Fit one ridge model in a single pass over ``df``."""
    return Moments.of(df, features, target).fit(penalty)


def fit_ridge_per_group(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    target: str,
    penalty: float = 1.0,
    min_rows: int = 1,
) -> DataFrame:
    """Fit a ridge model for each group with at least ``min_rows`` rows.

    Returns ``(group_col, num_rows, intercept, weights)``. Groups are partially aggregated before the shuffle, so large
    groups do not cause skew.
    """

    def solve(moments: pa.Array) -> pa.Array:
        sums, products, mins, maxs = (
            to_matrix(moments.field(name)) for name in _STATISTICS
        )
        return to_lists(
            _solve(
                moments.field("num_rows").to_numpy(),
                sums,
                products,
                (mins < maxs)[:, :-1],
                penalty,
            )
        )

    return (
        df.groupBy(group_col)
        .agg(moment_sums(features, target).alias("moments"))
        .filter(col("moments.num_rows") >= min_rows)
        .withColumn("fit", arrow_udf(solve, "array<double>")("moments"))
        .selectExpr(
            group_col,
            "moments.num_rows",
            "fit[0] AS intercept",
            f"slice(fit, 2, {len(features)}) AS weights",
        )
    )


def joined_prediction(features: Sequence[str]) -> Column:
    """Return a prediction expression that uses each row's ``intercept`` and ``weights`` columns."""
    return expr(
        " + ".join(
            [
                "intercept",
                *(
                    f"weights[{index}] * `{name}`"
                    for index, name in enumerate(features)
                ),
            ]
        )
    )


def _solve(
    count: np.ndarray,
    sums: np.ndarray,
    products: np.ndarray,
    active: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Solve for the intercept and weights of each row of moments. Features that are not ``active`` get weight 0."""
    if penalty < 0:
        raise ValueError("the penalty must not be negative")
    num_cols = sums.shape[1]
    means = sums / count[:, None]
    row_idx, col_idx = np.triu_indices(num_cols)
    scatter = np.empty((len(sums), num_cols, num_cols))
    scatter[:, row_idx, col_idx] = scatter[:, col_idx, row_idx] = (
        products - sums[:, row_idx] * means[:, col_idx]
    )

    gram = scatter[:, :-1, :-1] * (active[:, :, None] & active[:, None, :])
    diagonal = np.arange(num_cols - 1)
    gram[:, diagonal, diagonal] = np.maximum(gram[:, diagonal, diagonal], 0) + np.where(
        active, penalty, 1.0
    )
    # Features differ by many orders of magnitude, so scale to a unit diagonal for numerical stability.
    scale = gram[:, diagonal, diagonal] ** -0.5
    inverse = np.linalg.pinv(
        gram * scale[:, :, None] * scale[:, None, :], hermitian=True
    )
    weights = np.where(
        active,
        scale * np.einsum("gij,gj->gi", inverse, scatter[:, :-1, -1] * active * scale),
        0.0,
    )
    return np.column_stack(
        [means[:, -1] - (weights * means[:, :-1]).sum(axis=1), weights]
    )
