"""Label cleaning, holdout folds and scoring shared by the quality and toxicity classifiers."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, exp, isnotnull

from spokehouse.functions.columns import exactly


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``folds`` equals ``fold``. False for null ids."""
    return (crc32(exactly(id_column).cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def clean_labels(labels_df: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """Deduplicate to one binary ``label`` per ``id``.

    Null ids and labels other than 0 and 1 are dropped. Conflicting labels resolve to 1.
    """
    selected_df = labels_df.select(
        exactly(id_column), exactly(label_column).try_cast("int")
    )
    valid_df = selected_df.toDF("id", "label").filter(
        isnotnull("id") & col("label").isin(0, 1)
    )
    return valid_df.groupBy("id").agg(F.max("label").alias("label"))


def smoothed_log_odds(positives: float, negatives: float) -> float:
    """Return the log odds of the positive class with add-one (Laplace) smoothing."""
    return math.log((positives + 1) / (negatives + 1))


def with_score(df: DataFrame, margin: Column, threshold: float) -> DataFrame:
    """Add ``score`` (sigmoid of ``margin``) and ``predicted`` (1 if ``score >= threshold``)."""
    scored_df = df.withColumn("score", 1 / (1 + exp(-margin)))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
