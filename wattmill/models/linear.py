"""Ridge regression from sufficient statistics: a global model, or a two-feature fit per group.

Both scan the data once and shuffle only partial aggregates, so they scale to any group size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, expr, lit

from wattmill.core.files import empty_dataframe
from wattmill.functions.arithmetic import sum_columns
from wattmill.schemas import DOUBLE, LONG, STRING, struct

_COEFFICIENT_SCHEMA = struct(term=STRING, coefficient=DOUBLE, example_count=LONG)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model, with the feature means of its training data."""

    intercept: float
    coefficients: Mapping[str, float]
    means: Mapping[str, float]
    example_count: int

    def predict(self) -> Column:
        """Return the prediction expression, imputing null features with their training means."""
        terms = (
            weight * coalesce(name, lit(self.means[name]))
            for name, weight in self.coefficients.items()
        )
        return self.intercept + sum_columns(terms)


def fit_ridge(
    examples: DataFrame, target: str, features: Sequence[str], penalty: float = 1.0
) -> LinearModel | None:
    """Minimise squared errors plus ``penalty`` times the squared, unscaled feature coefficients.

    The examples must not contain nulls; see ``fill_with_means``. Return None for empty input.
    """
    columns = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    count, means, covariances = examples.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({', '.join(f'covar_pop({columns[i]}, {columns[j]})' for i, j in index_pairs)})",
    ).first()
    if count == 0:
        return None
    scatter = np.zeros((len(columns), len(columns)))
    for (i, j), covariance in zip(index_pairs, covariances):
        scatter[i, j] = scatter[j, i] = covariance * count
    weights = np.linalg.solve(
        scatter[:-1, :-1] + penalty * np.eye(len(features)), scatter[:-1, -1]
    )
    intercept = float(means[-1] - weights @ means[:-1])
    coefficients = dict(zip(features, weights.tolist()))
    return LinearModel(intercept, coefficients, dict(zip(features, means)), count)


def fill_with_means(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Impute null features with the column mean, or with 0 if the column is entirely null."""
    examples = examples.withColumns({name: col(name).cast(DOUBLE) for name in features})
    means = examples.select(*map(avg, features)).first()
    return examples.fillna({name: mean or 0.0 for name, mean in zip(features, means)})


def build_coefficient_table(
    examples: DataFrame, target: str, features: Sequence[str]
) -> DataFrame:
    """Return one row per ridge coefficient, including the intercept, or no rows for empty input."""
    spark = examples.sparkSession
    model = fit_ridge(examples, target, features)
    if model is None:
        return empty_dataframe(spark, _COEFFICIENT_SCHEMA)
    terms = {"intercept": model.intercept, **model.coefficients}
    rows = (
        F.struct(lit(term), lit(value), lit(model.example_count)).cast(
            _COEFFICIENT_SCHEMA
        )
        for term, value in terms.items()
    )
    return spark.tvf.inline(array(*rows))


def plane_moments(
    a: Column, b: Column, y: Column, weight: Column | int = 1
) -> dict[str, Column]:
    """Return the per-row moments to sum over a group to regress ``y`` on ``a`` and ``b``."""
    values = {"a": a, "b": b, "y": y}
    moments = {"sum_1": lit(weight)}
    for name, value in values.items():
        moments[f"sum_{name}"] = weight * value
    for left, right in ("aa", "ab", "bb", "ay", "by"):
        moments[f"sum_{left}{right}"] = moments[f"sum_{left}"] * values[right]
    return moments


def solve_plane(
    sums: DataFrame, penalty_a: Column | float, penalty_b: Column | float
) -> DataFrame:
    """Add ``level``, ``slope_a`` and ``slope_b`` to rows of summed ``plane_moments``.

    They minimise the squared errors of ``level + slope_a * a + slope_b * b`` plus each penalty
    times its squared slope. Positive penalties make the fit unique even if a feature is constant.
    """
    # Centre integer sums as exact decimals; doubles would lose precision to cancellation.
    sum_type = "decimal(19,0)" if sums.schema["sum_ay"].dataType == LONG else "double"

    def scatter(left: str, right: str) -> Column:
        count, product_sum, left_sum, right_sum = (
            col(f"sum_{name}").cast(sum_type)
            for name in ("1", left + right, left, right)
        )
        return (count * product_sum - left_sum * right_sum).cast(DOUBLE) / col("sum_1")

    centred = {
        "_aa": scatter("a", "a") + penalty_a,
        "_bb": scatter("b", "b") + penalty_b,
        "_ab": scatter("a", "b"),
        "_ay": scatter("a", "y"),
        "_by": scatter("b", "y"),
    }
    slopes = {
        "slope_a": expr("(_ay * _bb - _by * _ab) / (_aa * _bb - _ab * _ab)"),
        "slope_b": expr("(_by * _aa - _ay * _ab) / (_aa * _bb - _ab * _ab)"),
    }
    intercept = expr("(sum_y - slope_a * sum_a - slope_b * sum_b) / sum_1")
    return (
        sums.withColumns(centred)
        .withColumns(slopes)
        .withColumn("level", intercept)
        .drop(*centred)
    )
