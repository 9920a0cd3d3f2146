"""Predict annual membership from trip characteristics, never from rider identity."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    floor,
    hour,
    log2,
    weekday,
    when,
)

from spokehouse.literals import create_literal_df
from spokehouse.models.features import (
    normalise_category,
    has_plausible_duration,
    is_round_trip,
)
from spokehouse.workspace import materialize

_NUM_HASHED_FEATURES = 2048


def is_annual() -> Column:
    """Return the label: whether the membership type is exactly 'annual', or null if unknown."""
    return (col("membership_type") == "annual").alias("is_annual")


def train_membership_model(trips: DataFrame, path: str) -> None:
    """Fit a logistic regression on the labelled trips and save it to a new directory.

    All features are categorical, so trips are first aggregated into weighted examples. The
    optimizer iterates over those rather than over individual trips.
    """
    features = _feature_columns()
    weighted_examples = (
        trips.withColumns({**features, "label": is_annual().cast("double")})
        .dropna(subset=["label"])
        .groupBy(*features, "label")
        .agg(count("*").alias("weight"))
    )
    # Add one featureless example per class so the fit is well defined when a class is missing.
    prior = create_literal_df(
        trips.sparkSession, [(0.0, 1), (1.0, 1)], "label double, weight bigint"
    )
    examples = materialize(
        weighted_examples.unionByName(prior, allowMissingColumns=True), "examples"
    )
    stages = [
        FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(examples).save(path)


def predict_membership(trips: DataFrame, path: str) -> DataFrame:
    """Add ``annual_probability`` using a saved model. Null and unseen inputs are allowed."""
    scored = PipelineModel.load(path).transform(trips.withColumns(_feature_columns()))
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return scored.select(*trips.columns, probability.alias("annual_probability"))


def _feature_columns() -> dict[str, Column]:
    is_weekend = weekday("starttime") >= 5
    duration_bucket = when(has_plausible_duration(), floor(log2("duration")))
    return {
        "_ride": normalise_category("ride_type"),
        "_bike": normalise_category("bike_type"),
        "_hour": concat_ws(
            " ", is_weekend.cast("string"), hour("starttime").cast("string")
        ),
        "_length": duration_bucket.cast("string"),
        "_round_trip": is_round_trip(),
    }
