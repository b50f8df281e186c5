"""Predict video view counts to impute missing values and detect outliers."""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.functions.times import SECONDS_PER_DAY
from clipledger.functions.values import or_default
from clipledger.learning.examples import is_train, assign_split
from clipledger.operators.dedup import unique_videos
from clipledger.plans.joins import spread_join
from clipledger.plans.scratch import materialize_with_metric

FEATURE_BUCKETS = 256
RIDGE_PENALTY = 0.01

# Shrink each channel's effect toward zero, as if it had this many extra videos with a zero residual.
CHANNEL_PRIOR_VIDEOS = 1.0


def predict_views(videos: DataFrame) -> DataFrame:
    """Return each video's ``label``, ln(1 + views), and its ``predicted`` value.

    Fits a ridge regression on age, length and category, then estimates each channel's effect from its
    training residuals. Channel effects are kept in a DataFrame because of their high cardinality.
    """
    label = F.when(F.col("views") >= 0, F.log1p("views"))
    examples, latest_train_day = materialize_with_metric(
        unique_videos(videos).select(
            "video_id",
            assign_split(label.isNotNull()),
            label.alias("label"),
            "channel_id",
            "category",
            "length_seconds",
            (F.unix_seconds("published_at") / SECONDS_PER_DAY).alias("day"),
        ),
        F.max(F.when(is_train(), or_default("day", 0))),
    )
    if latest_train_day is None:
        return examples.select(
            "video_id", "role", "label", F.lit(None).cast("double").alias("predicted")
        )

    # Timestamps at the Unix epoch and non-positive lengths are sentinels for unparseable values.
    numeric_cols = {
        "age": F.when(
            F.col("day") >= 1, F.greatest(latest_train_day - F.col("day"), F.lit(0))
        ),
        "length": F.when(F.col("length_seconds") > 0, F.col("length_seconds")),
    }
    feature_cols = {f"log_{name}": F.log1p(col) for name, col in numeric_cols.items()}
    feature_cols |= {
        f"lacks_{name}": col.isNull().cast("double")
        for name, col in numeric_cols.items()
    }
    hasher = FeatureHasher(
        inputCols=[*feature_cols, "category"],
        outputCol="features",
        numFeatures=FEATURE_BUCKETS,
    )
    featurized = hasher.transform(examples.withColumns(feature_cols))
    predictions = (
        LinearRegression(regParam=RIDGE_PENALTY)
        .fit(featurized.where(is_train()))
        .transform(featurized)
    )

    effect = F.sum(F.col("label") - F.col("prediction")) / (
        F.count("*") + CHANNEL_PRIOR_VIDEOS
    )
    channel_effects = (
        predictions.where(is_train()).groupBy("channel_id").agg(effect.alias("effect"))
    )
    predicted = F.greatest(F.col("prediction") + or_default("effect", 0), F.lit(0))
    return spread_join(predictions, channel_effects, "channel_id", "left").select(
        "video_id", "role", "label", predicted.alias("predicted")
    )
