"""Ridge regression on a few numeric features and on categorical features of any cardinality.

Per-level effects are stored in tables and joined to the rows. They are estimated by backfitting, for the label
and all numeric features at once. The label residuals are then regressed on the feature residuals
(Frisch and Waugh, 1933), so only that small system is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.amounts import sum_amounts, clamp, zero_if_null
from stormledger.operators.joins import Dimension
from stormledger.workspace import materialize, materialize_with_metric

# Regularisation strength: effects and slopes shrink towards 0 as if each had this many extra rows at the mean.
PRIOR_WEIGHT = 2.0

# Number of times each category is fitted to the residuals of the others. The slopes are exact for any value.
BACKFIT_ITERATIONS = 2

# The model must be reproducible regardless of aggregation order across tasks, so means are computed from
# fixed-point sums and slopes are rounded.
FIXED_POINT_SCALE = 10**9
SLOPE_DIGITS = 6


@dataclass(frozen=True)
class Features:
    """Numeric and categorical model inputs as column expressions. All are nullable."""

    numbers: Mapping[str, Column]
    categories: Mapping[str, Column]

    @property
    def levels(self) -> dict[str, Column]:
        """Null-safe join keys for the categorical features, with null treated as its own level."""
        return {
            f"_{name}": F.to_json(F.array(level))
            for name, level in self.categories.items()
        }

    @property
    def variables(self) -> list[Column]:
        """The numeric features, followed by a missing-value indicator for each."""
        return [
            *self.numbers.values(),
            *(feature.isNull().cast("double") for feature in self.numbers.values()),
        ]


@dataclass(frozen=True)
class LinearModel:
    levels: Mapping[str, Column]
    effects: Mapping[str, Dimension]
    prediction: Column

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column, clamped to the training label range, or null if the training set was empty."""
        joined = _with_effects(df.withColumns(dict(self.levels)), self.effects)
        return joined.select(*df.columns, self.prediction.alias(output_col))


def fit_linear(
    training_df: DataFrame, label: Column, features: Features
) -> LinearModel:
    """Fit a model with one effect per level. Numeric nulls are mean-imputed, and unseen levels have zero effect."""
    variables = [label, *features.variables]
    levels = features.levels
    names = [f"x{i}" for i in range(len(variables))]
    inputs = training_df.select(
        [value.alias(name) for name, value in (*levels.items(), *zip(names, variables))]
    )
    df, (min_label, max_label, *means) = materialize_with_metric(
        inputs,
        F.array(
            F.min("x0"),
            F.max("x0"),
            *(zero_if_null(_exact_sum(x) / F.count(x)) for x in names),
        ),
    )
    if min_label == max_label:
        return LinearModel(levels, {}, F.lit(min_label).cast("double"))

    centred = df.withColumns(
        {name: zero_if_null(F.col(name) - mean) for name, mean in zip(names, means)}
    )
    effects = _fit_effects(centred, list(levels), names)
    explained = [F.expr(_effects_sum_sql(name, effects)) for name in names]
    slopes = _fit_slopes(
        _with_effects(centred, effects),
        [f"({x} - {_effects_sum_sql(x, effects)})" for x in names],
    )
    residuals = [
        zero_if_null(value - mean) - effect
        for value, mean, effect in zip(variables, means, explained)
    ]
    numeric_term = sum_amounts(
        slope * residual for slope, residual in zip(slopes, residuals[1:])
    )
    return LinearModel(
        levels,
        effects,
        clamp(means[0] + explained[0] + numeric_term, min_label, max_label),
    )


def _fit_effects(
    df: DataFrame, categories: list[str], variables: list[str]
) -> dict[str, Dimension]:
    sums = [_exact_sum(x).alias(x) for x in variables]
    group_totals = materialize(
        df.groupBy(*categories).agg(F.count("*").alias("size"), *sums)
    )
    effects: dict[str, Dimension] = {}
    for category in categories * BACKFIT_ITERATIONS:
        effects.pop(category, None)
        residual_sums = {
            x: _exact_sum(f"{x} - size * {_effects_sum_sql(x, effects)}")
            for x in variables
        }
        shrunk_effects = [
            (total / (F.sum("size") + PRIOR_WEIGHT)).alias(f"{category}_{x}")
            for x, total in residual_sums.items()
        ]
        effects[category] = Dimension.of(
            _with_effects(group_totals, effects).groupBy(category).agg(*shrunk_effects)
        )
    return effects


def _exact_sum(sql_expr: str) -> Column:
    return F.expr(
        f"double(sum(CAST(bigint(({sql_expr}) * {FIXED_POINT_SCALE}) AS decimal(19, 0)))) / {FIXED_POINT_SCALE}"
    )


def _with_effects(df: DataFrame, effects: Mapping[str, Dimension]) -> DataFrame:
    for category, table in effects.items():
        df = table.join(df, category, "left")
    return df


def _effects_sum_sql(variable: str, effects: Mapping[str, Dimension]) -> str:
    return (
        "("
        + " + ".join(
            ["0", *(f"coalesce({category}_{variable}, 0)" for category in effects)]
        )
        + ")"
    )


def _fit_slopes(df: DataFrame, variables: list[str]) -> list[float]:
    """Regress the first variable on the others."""
    products = [
        F.expr(f"sum({a} * {b})")
        for a, b in combinations_with_replacement(variables, 2)
    ]
    moments = np.zeros((len(variables), len(variables)))
    moments[np.triu_indices(len(variables))] = df.agg(*products).first()
    moments += np.triu(moments, 1).T
    slopes = np.linalg.solve(
        moments[1:, 1:] + PRIOR_WEIGHT * np.eye(len(variables) - 1), moments[1:, 0]
    )
    return slopes.round(SLOPE_DIGITS).tolist()
