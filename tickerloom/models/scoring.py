"""Model scoring and inspection. Models are stored as rows, so no Python UDFs are needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from tickerloom.models.boosting import LEFT_MARGIN
from tickerloom.operators.features import FEATURES, feature_name
from tickerloom.operators.labels import with_price_prediction
from tickerloom.operators.series import series_keys


def predict(features: DataFrame, models: DataFrame) -> DataFrame:
    """Score the feature rows of the series that have a model.

    Adds ``prediction`` in scaled units, the return ``predict_pct`` and the price ``predict``.
    """
    values = array(*(col(name).cast("double") for name in FEATURES))
    rows = features.join(models, series_keys(models))
    return with_price_prediction(
        rows.withColumn("prediction", _model_prediction(values))
    )


def _model_prediction(feature_values: Column) -> Column:
    """Return the base score plus the sum of each tree's leaf value for the given features."""

    def score_row(row: Column) -> Column:
        def leaf_value(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_right = (
                    row["values"][node["feature"]] >= node["threshold"] - LEFT_MARGIN
                )
                return coalesce(tree[node["left"] + goes_right.cast("int")], node)

            return aggregate(row["levels"], tree[0], descend)["value"]

        return aggregate("trees", col("base"), lambda acc, tree: acc + leaf_value(tree))

    # Binding the two arrays to a lambda variable builds them once per row, not once per tree.
    levels = sequence(lit(1), col("depth"))
    row = struct(feature_values.alias("values"), levels.alias("levels"))
    return transform(array(row), score_row)[0]


def list_stumps(models: DataFrame) -> DataFrame:
    """Explode depth-1 models to one row per tree. Unsplit trees get equal left and right values."""
    trees = models.select("*", posexplode("trees").alias("at", "tree"))
    root, left, right = (get("tree", i) for i in range(3))
    return trees.select(
        *series_keys(models),
        "candidate_id",
        (col("at") + 1).alias("round_no"),
        feature_name(root["feature"]).alias("feature"),
        root["threshold"].alias("threshold"),
        coalesce(left["value"], root["value"]).alias("left_value"),
        coalesce(right["value"], root["value"]).alias("right_value"),
        get("train_rmse", "at").alias("train_rmse"),
    )


def compute_feature_importance(models: DataFrame) -> DataFrame:
    """Compute the split count and gain share per model and feature, including unused features."""

    def total_gain(splits_col: str) -> Column:
        return aggregate(splits_col, lit(0.0), lambda acc, node: acc + node["gain"])

    splits = F.filter(flatten("trees"), lambda node: node["feature"].isNotNull())
    return (
        models.withColumn("splits", splits)
        .select("*", posexplode(lit(list(FEATURES))).alias("feature_no", "feature"))
        .withColumn(
            "own", F.filter("splits", lambda node: node["feature"] == col("feature_no"))
        )
        .select(
            *series_keys(models),
            "feature",
            size("trees").alias("n_estimators"),
            size("own").alias("n_splits"),
            zeroifnull(try_divide(total_gain("own"), total_gain("splits"))).alias(
                "gain_share"
            ),
        )
    )
