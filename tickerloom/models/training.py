"""Parallel training of one boosted model per series.

Spark derives the features, labels and folds and groups them by series in a single shuffle. Each
series is then sent to a Python worker once for validation, refitting and scoring, so the examples
are never cached or persisted. A task holds only one series at a time, with at most one row per day.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnotnull, lit, sequence, when
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tickerloom import schemas
from tickerloom.models import boosting, tasks
from tickerloom.models.settings import ForecastSettings
from tickerloom.models.tasks import Columns, TaskSettings, SeriesData
from tickerloom.operators.features import FEATURES, build_feature_matrix
from tickerloom.operators.folds import filter_training_rows, training_status, with_folds
from tickerloom.operators.labels import with_labels, with_price_prediction, with_roles
from tickerloom.operators.series import series_keys
from tickerloom.operators.skew import shuffle_partitions
from tickerloom.schemas import DATE, DOUBLE, INT, LONG

# Pickle the task modules by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(boosting)
cloudpickle.register_pickle_by_value(tasks)

_GROUP_COLUMN = "candidate_group"
_FOLD_SCORE_SCHEMA = schemas.build_schema(
    fold=INT,
    candidate_id=INT,
    n_fit=LONG,
    valid_start=DATE,
    mae=DOUBLE,
    baseline_mae=DOUBLE,
)
_PREDICTION_SCHEMA = schemas.build_schema(
    candidate_id=INT, mae=DOUBLE, prediction=DOUBLE
)
_NODE_SCHEMA = schemas.build_schema(
    value=DOUBLE, feature=INT, threshold=DOUBLE, gain=DOUBLE, left=INT
)
MODEL_SCHEMA = schemas.build_schema(
    candidate_id=INT,
    depth=INT,
    base=DOUBLE,
    trees=ArrayType(ArrayType(_NODE_SCHEMA)),
    train_rmse=ArrayType(DOUBLE),
)


def build_examples(
    panel: DataFrame, settings: ForecastSettings, keep_last: bool = False
) -> DataFrame:
    """Build the feature rows of ``panel`` with their label, role, fold and series ``status``.

    With ``keep_last``, a series without any feature row is represented by its last panel row.
    """
    features = build_feature_matrix(
        panel, settings.window, settings.volume_direction, keep_last
    )
    rows = with_roles(
        with_labels(features, settings.window, settings.label_kind), settings.window
    )
    n_train = when(col("lo") < col("hi"), col("n_labels")).otherwise(0)
    return with_folds(rows, n_train, settings.folds).withColumn(
        "status", training_status()
    )


def cross_validate(examples: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Compute the ``mae``, in scaled units, for each trainable series, candidate and fold.

    Candidates with different sampling parameters share no work, so they run in separate tasks.
    """
    rows = filter_training_rows(examples)
    by_sampling = defaultdict(list)
    for candidate_id, params in enumerate(settings.grid):
        by_sampling[params.sampling].append(candidate_id)
    groups = list(by_sampling.values())
    if len(groups) == 1:
        return _apply_per_series(
            rows, settings, SeriesData.fold_scores, _FOLD_SCORE_SCHEMA
        )

    def score_candidate_group(series: SeriesData) -> Columns:
        ids = groups[series.rows[_GROUP_COLUMN][0].as_py()]
        task_settings = series.recipe
        group_settings = task_settings._replace(
            grid=[task_settings.grid[i] for i in ids]
        )
        scores = SeriesData(series.rows, group_settings).fold_scores()
        return scores | {
            "candidate_id": [ids[local_id] for local_id in scores["candidate_id"]]
        }

    replicated = rows.withColumn(
        _GROUP_COLUMN, explode(sequence(lit(0), lit(len(groups) - 1)))
    )
    n_partitions = len(groups) * shuffle_partitions(rows.sparkSession)
    replicated = replicated.repartition(n_partitions, *series_keys(rows), _GROUP_COLUMN)
    return _apply_per_series(
        replicated, settings, score_candidate_group, _FOLD_SCORE_SCHEMA
    )


def cross_validate_leak_free(panel: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Like :func:`cross_validate`, but in unscaled returns and without look-ahead leakage.

    The volume ratio is trailing, rows whose label overlaps the validation period are purged from
    training, and each fold scales the labels using only its own training rows.
    """
    lookahead = settings.window - 1 if settings.label_kind == "max" else settings.window
    purged_folds = replace(settings.folds, gap=lookahead)
    leak_free_settings = replace(
        settings, folds=purged_folds, volume_direction="trailing"
    )
    # Include series with constant labels, since nothing is scaled by their label range here.
    rows = filter_training_rows(
        with_folds(
            build_examples(panel, leak_free_settings), col("n_labels"), purged_folds
        )
    )
    task = partial(SeriesData.fold_scores, scale_per_fold=True)
    return _apply_per_series(
        rows, leak_free_settings, task, _FOLD_SCORE_SCHEMA, target="label"
    )


def tune_and_score(
    examples: DataFrame, settings: ForecastSettings, score_filter: Column
) -> DataFrame:
    """Refit each series' best candidate and predict the scoring rows that match ``score_filter``.

    ``mae`` is the best candidate's mean validation error. Series that cannot be trained get nulls.
    """
    rows = examples.where(isnotnull("fold") | ((col("role") == "score") & score_filter))
    passthrough_cols = ["date", "status", "adj_close", "lo", "hi"]
    return with_price_prediction(
        _apply_per_series(
            rows, settings, SeriesData.forecast, _PREDICTION_SCHEMA, passthrough_cols
        )
    )


def predict_out_of_fold(examples: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Return the best candidate's out-of-fold prediction for every validation row."""
    passthrough_cols = ["date", "fold", "scaled"]
    return _apply_per_series(
        filter_training_rows(examples),
        settings,
        SeriesData.out_of_fold,
        _PREDICTION_SCHEMA,
        passthrough_cols,
    )


def fit_models(examples: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Fit one model per trainable series and candidate, and attach the series' label range."""
    return _apply_per_series(
        filter_training_rows(examples),
        settings,
        SeriesData.models,
        MODEL_SCHEMA,
        ["lo", "hi"],
    )


def tune_models(examples: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Like :func:`fit_models` for each series' best candidate only, with its validation ``mae``."""
    result_schema = schemas.concat_schemas(
        MODEL_SCHEMA, schemas.build_schema(mae=DOUBLE)
    )
    return _apply_per_series(
        filter_training_rows(examples),
        settings,
        SeriesData.tuned_model,
        result_schema,
        ["lo", "hi"],
    )


def _apply_per_series(
    rows: DataFrame,
    settings: ForecastSettings,
    task: Callable[[SeriesData], Columns],
    result_schema: StructType,
    passthrough_cols: Sequence[str] = (),
    target: str = "scaled",
) -> DataFrame:
    """Run ``task`` on each series. Return the keys, ``passthrough_cols`` and results, in order.

    A passthrough column that the task does not return must be constant within a series.
    """
    if settings.estimator and "trees" in result_schema.names:
        raise ValueError("only the built-in trees can be stored or inspected")
    keys = series_keys(rows)
    schema = schemas.concat_schemas(
        StructType([rows.schema[name] for name in (*keys, *passthrough_cols)]),
        result_schema,
    )
    arrow_schema = to_arrow_schema(schema)
    task_settings = TaskSettings(
        features=FEATURES,
        target=target,
        grid=settings.grid,
        gap=settings.folds.gap,
        max_bins=settings.max_bins,
        seed=settings.seed,
        estimator=settings.estimator,
    )

    def run_task(group: pa.Table) -> pa.Table:
        columns = task(SeriesData(group, task_settings))
        n_rows = len(columns["candidate_id"])
        constants = {
            name: pa.repeat(group[name][0], n_rows)
            for name in (*keys, *passthrough_cols)
        }
        return pa.table({**constants, **columns}, schema=arrow_schema)

    group_keys = [*keys, _GROUP_COLUMN] if _GROUP_COLUMN in rows.columns else keys
    input_cols = dict.fromkeys(
        [*group_keys, "date", "fold", target, *FEATURES, *passthrough_cols]
    )
    return rows.select(*input_cols).groupBy(*group_keys).applyInArrow(run_task, schema)
