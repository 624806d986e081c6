"""Simple baselines, implemented entirely in Spark, for benchmarking the boosted models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    lead,
    lit,
    max_by,
    percentile,
    posexplode,
    struct,
    when,
)

from tickerloom.functions.numbers import TOLERANCE
from tickerloom.models.boosting import TIE_TOLERANCE, TreeParams
from tickerloom.models.grid import rank_candidates
from tickerloom.operators.features import feature_name, unpivot_features
from tickerloom.operators.folds import (
    WalkForward,
    is_fit_row,
    explode_folds,
    filter_training_rows,
)
from tickerloom.operators.series import (
    date_window,
    series_keys,
    cumulative_window,
    unbounded_window,
    series_window,
)


def validate_constant_baselines(examples: DataFrame, folds: WalkForward) -> DataFrame:
    """Compute the walk-forward MAE of predicting the mean, median or last scaled training label."""
    keys = series_keys(examples)
    is_train = col("fits")
    scaled_label = col("scaled")
    # Listed in tie-break order.
    baselines = {
        "mean": avg(when(is_train, scaled_label)),
        "median": percentile(when(is_train, scaled_label), 0.5),
        "last": max_by(scaled_label, when(is_train, col("position"))),
    }
    fold_window = Window.partitionBy(*keys, "fold")
    errors = array(*(avg(F.abs(scaled_label - col(name))) for name in baselines))
    scores = (
        explode_folds(examples, folds)
        .withColumns(
            {name: baseline.over(fold_window) for name, baseline in baselines.items()}
        )
        .where(~is_train)
        .groupBy(*keys, "fold")
        .agg(errors.alias("errors"))
        .select(*keys, posexplode("errors").alias("candidate_id", "mae"))
    )
    predictor = get(lit(list(baselines)), "candidate_id")
    return rank_candidates(scores, TOLERANCE).withColumn("predictor", predictor)


def predict_mean_returns(examples: DataFrame, folds: WalkForward) -> DataFrame:
    """Return each series' latest row, with its mean label as ``predict_pct`` if it is trainable.

    ``mae`` is the walk-forward error of predicting the mean. All folds are the same length, so it
    is computed as a single average over all validation rows.
    """
    full_window = unbounded_window(date_window(examples))
    fold = col("fold")
    scaled_label = col("scaled")
    fitted_means = [
        avg(when(is_fit_row(lit(fold_idx), folds), scaled_label)).over(full_window)
        for fold_idx in range(folds.max_folds)
    ]
    return (
        examples.withColumn("guess", get(array(*fitted_means), fold))
        .groupBy(*series_keys(examples), "status")
        .agg(
            F.max("date").alias("date"),
            max_by("adj_close", "date").alias("adj_close"),
            avg(F.abs(scaled_label - col("guess"))).alias("mae"),
            avg(when(fold.isNotNull(), col("label"))).alias("predict_pct"),
        )
    )


def find_best_splits(examples: DataFrame) -> DataFrame:
    """Find each feature's best split of a series' training rows: the first tree's candidates.

    Running sums over the sorted values give the gain of every threshold in one pass.
    """
    keys = series_keys(examples)
    stump_params = TreeParams()
    residual = col("scaled") - avg("scaled").over(series_window(examples))
    train_df = filter_training_rows(examples).withColumn("residual", residual)
    feature_values = unpivot_features(train_df, *keys, "residual")

    value_window = Window.partitionBy(*keys, "feature_no").orderBy("value")
    thresholds = feature_values.withColumns(
        {
            "next_value": lead("value").over(value_window),
            "n_left": count("*").over(cumulative_window(value_window)),
            "left_sum": F.sum("residual").over(cumulative_window(value_window)),
            "n_rows": count("*").over(unbounded_window(value_window)),
            "total": F.sum("residual").over(unbounded_window(value_window)),
        }
    ).where(col("next_value") - col("value") > TIE_TOLERANCE)

    parent = col("total"), col("n_rows")
    left = col("left_sum"), col("n_left")
    right = parent[0] - left[0], parent[1] - left[1]
    gain = (
        stump_params.score(*left)
        + stump_params.score(*right)
        - stump_params.score(*parent)
    )
    split = struct(
        ((col("value") + col("next_value")) / 2).alias("threshold"),
        "gain",
        "n_left",
        stump_params.leaf_value(*left).alias("left_value"),
        stump_params.leaf_value(*right).alias("right_value"),
    )
    return (
        thresholds.withColumn("gain", gain)
        .withColumn("best_gain", F.max("gain").over(unbounded_window(value_window)))
        .where(col("gain") >= col("best_gain") - TIE_TOLERANCE)
        .groupBy(*keys, "feature_no")
        .agg(F.min(split).alias("split"))
        .select(*keys, feature_name(col("feature_no")).alias("feature"), "split.*")
    )
