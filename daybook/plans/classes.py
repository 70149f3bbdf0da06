"""Jobs that profile and classify every stored series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators import classify
from daybook.operators import packed as pk
from daybook.operators.series import SERIES
from daybook.plans.profile import load_points


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One wide feature row per stored series."""
    return classify.feature_table(load_points(spark, root))


def classify_by_features(spark: SparkSession, root: str) -> DataFrame:
    """Predictability class of every stored series from its features."""
    return classify.with_class(classify.stored_features(load_points(spark, root))).select(*SERIES, "category", "rule", "reason")


def explain_class(spark: SparkSession, root: str) -> DataFrame:
    """Why each series got its class: graded factors and top concerns."""
    return classify.explain_class(classify.with_class(classify.stored_features(load_points(spark, root))))


def adaptive_params(spark: SparkSession, root: str) -> DataFrame:
    """Forecast model parameters adapted to each series' class and features."""
    classified = classify.with_class(classify.stored_features(load_points(spark, root)))
    return classify.with_params(classified).select(*SERIES, "category", "params")


@F.pandas_udf(T.DoubleType())
def median_abs_dev(y: pd.Series) -> pd.Series:
    """Mean absolute deviation from the median, an example of a user function over whole series."""
    return pd.Series([np.mean(np.abs(v - np.median(v))) if len(v) else np.nan for v in y], dtype="float64")


def default_custom_features() -> dict[str, Column]:
    """Example user features of a series' grid values ``y``, an array in order of time."""
    return {
        "p10": pk.quantile(F.array_sort("y"), 0.1),
        "p90": pk.quantile(F.array_sort("y"), 0.9),
        "positive_share": pk.count(F.col("y"), lambda x, i: x > 0) / F.size("y"),
        "max_drawup": pk.max_drawup(F.col("y")),
        "median_abs_dev": median_abs_dev("y"),
    }


def custom_features(spark: SparkSession, root: str, features: dict[str, Column] | None = None) -> DataFrame:
    """User-defined columns of the feature table, null where a series is too short or constant.

    ``features`` maps names to Columns over the arrays ``ds`` and ``y`` of a series:
    built-in functions, or pandas functions from a series of arrays to numbers.
    """
    features = default_custom_features() if features is None else features
    return classify.feature_table(load_points(spark, root), features).select(*SERIES, *features)
