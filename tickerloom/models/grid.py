"""Hyperparameter grids and model selection. A candidate's id is its index in the grid."""

from collections.abc import Sequence
from dataclasses import fields
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, lit, stddev_pop, when

from tickerloom.models.boosting import TreeParams
from tickerloom.operators.series import series_keys, series_window

Grid = tuple[TreeParams, ...]

PARAMETER_TYPES = {
    f.name: "int" if f.type == "int" else "double" for f in fields(TreeParams)
}


def parameter_grid(**values: Sequence[float]) -> Grid:
    """Return all combinations of ``values``. The alphabetically last parameter varies fastest."""
    names = sorted(values)
    combinations = product(*(values[name] for name in names))
    return tuple(
        TreeParams(**dict(zip(names, combination))) for combination in combinations
    )


# The six default candidates used for forecasting.
DEFAULT_GRID = parameter_grid(
    n_estimators=[25, 50, 100],
    max_depth=[1],
    learning_rate=[0.1],
    min_child_weight=[1],
    subsample=[0.5],
    colsample_bytree=[1],
    gamma=[0, 5],
    reg_alpha=[0],
)

# A grid over all eight hyperparameters: 384 candidates, including the six defaults.
WIDE_GRID = parameter_grid(
    n_estimators=[25, 50, 100],
    max_depth=[1, 2],
    learning_rate=[0.1, 0.03],
    min_child_weight=[1, 120],
    subsample=[0.5, 0.8],
    colsample_bytree=[1, 0.5],
    gamma=[0, 5],
    reg_alpha=[0, 10],
)


def with_parameters(df: DataFrame, grid: Grid) -> DataFrame:
    """Add the eight hyperparameter columns, looked up by ``candidate_id``."""

    def lookup_parameter(name: str) -> Column:
        values = lit([float(getattr(candidate, name)) for candidate in grid])
        return get(values, "candidate_id").cast(PARAMETER_TYPES[name])

    return df.withColumns({name: lookup_parameter(name) for name in PARAMETER_TYPES})


def rank_candidates(fold_scores: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Aggregate each candidate's ``mae`` across folds and flag the best candidate per series.

    Selects the lowest ``mean_mae``, breaking ties within ``tolerance`` by lowest ``candidate_id``.
    """
    keys = series_keys(fold_scores)
    window = series_window(fold_scores)
    summary = (
        fold_scores.repartition(*keys)
        .groupBy(*keys, "candidate_id")
        .agg(
            count("*").cast("int").alias("n_folds"),
            avg("mae").alias("mean_mae"),
            stddev_pop("mae").alias("std_mae"),
        )
    )
    within_tolerance = col("mean_mae") <= F.min("mean_mae").over(window) + tolerance
    best_candidate_id = F.min(when(col("contends"), col("candidate_id"))).over(window)
    return (
        summary.withColumn("contends", within_tolerance)
        .withColumn("is_best", col("candidate_id") == best_candidate_id)
        .drop("contends")
    )
