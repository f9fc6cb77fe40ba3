"""Grouped ordinary least squares regression in a single aggregation."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, try_divide, when

# A feature is collinear if the others explain all but this fraction of its variance.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], target: Column, features: Mapping[str, Column]
) -> DataFrame:
    """Fit a linear regression for each key.

    Returns ``rows``, ``intercept``, a coefficient column named after each feature and
    ``r_squared``. Only means and covariances are shuffled, so group size does not matter. The
    estimates are null if the fit is not unique, and ``r_squared`` is null for a constant target.
    """
    variables = [column.cast("double") for column in (*features.values(), target)]
    target_idx = len(features)
    upper_triangle = list(combinations_with_replacement(range(target_idx + 1), 2))

    def cell(i: int, j: int) -> Column:
        return col(f"cell_{min(i, j)}_{max(i, j)}")

    matrix = df.groupBy(*keys).agg(
        count("*").alias("rows"),
        # Compare min and max, since the computed variance of a constant may not be exactly zero.
        *((F.min(v) < F.max(v)).alias(f"varies_{i}") for i, v in enumerate(variables)),
        *(avg(v).alias(f"mean_{i}") for i, v in enumerate(variables)),
        *(
            covar_pop(variables[i], variables[j]).alias(f"cell_{i}_{j}")
            for i, j in upper_triangle
        ),
    )
    matrix = matrix.withColumns(
        {f"variance_{i}": cell(i, i) for i in range(target_idx + 1)}
    )

    # Applying the sweep operator to each feature leaves the coefficients in the last column and the
    # residual variance in the last diagonal cell. A collinear feature makes every cell null.
    for k in range(target_idx):
        is_independent = cell(k, k) > _COLLINEARITY_TOLERANCE * col(f"variance_{k}")
        pivot = when(col(f"varies_{k}") & is_independent, cell(k, k))
        swept = {}
        for i, j in upper_triangle:
            if i == j == k:
                swept[f"cell_{i}_{j}"] = -1 / pivot
            elif k in (i, j):
                swept[f"cell_{i}_{j}"] = cell(i, j) / pivot
            else:
                swept[f"cell_{i}_{j}"] = cell(i, j) - cell(i, k) * cell(k, j) / pivot
        matrix = matrix.withColumns(swept)

    explained_mean = sum(
        cell(i, target_idx) * col(f"mean_{i}") for i in range(target_idx)
    )
    unexplained_fraction = try_divide(
        cell(target_idx, target_idx), f"variance_{target_idx}"
    )
    return matrix.select(
        *keys,
        "rows",
        (col(f"mean_{target_idx}") - explained_mean).alias("intercept"),
        *(cell(i, target_idx).alias(name) for i, name in enumerate(features)),
        when(col(f"varies_{target_idx}"), 1 - unexplained_fraction).alias("r_squared"),
    )
