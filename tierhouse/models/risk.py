"""Predict the risk that an active business is decommissioned within four weeks, using logistic regression.

Features are point-in-time correct: they use only order periods up to the as-of date, and versions that had
started by then, without their end dates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.history import BEGIN, valid_on
from tierhouse.operators.rows import (
    PERIOD,
    filter_not_deleted,
    through_period,
    union_by_name,
)
from tierhouse.sources.scratch import materialize

HORIZON = timedelta(days=28)
NUM_FEATURES = 512
REGULARISATION = 0.002


def build_day_samples(
    history: DataFrame, raw_orders: DataFrame, deletions: DataFrame, day: date
) -> DataFrame:
    """Build one feature row per business active on `day`, labelled by whether it was `decommissioned` in the horizon.

    The three inputs are unioned and aggregated once, which takes a single shuffle and no join.
    """
    versions = history.filter(F.col(BEGIN) <= day).select(
        "buid",
        valid_on(day).alias("active"),
        F.struct(BEGIN, "order_price").alias("version"),
    )
    known_channel = F.when(
        F.col("recept_channel").isNotNull(),
        F.struct(PERIOD, "update_time", "recept_channel"),
    )
    orders = through_period(raw_orders, f"{day:%Y%m%d}").select(
        "buid", PERIOD, "edition", known_channel.alias("sale")
    )
    in_horizon = (
        F.col("delete_time")
        .cast("date")
        .between(day + timedelta(days=1), day + HORIZON)
    )
    decommissions = (
        filter_not_deleted(deletions)
        .filter((F.col("edition") != 0) & in_horizon)
        .select("buid", "delete_time")
    )

    latest_version = F.max("version")
    return (
        union_by_name(versions, orders, decommissions)
        .groupBy("buid")
        .agg(
            F.bool_or("active").alias("active"),
            (F.count("delete_time") > 0).alias("decommissioned"),
            F.log1p(F.greatest(latest_version["order_price"], F.lit(0))).alias(
                "log_price"
            ),
            F.log1p(F.datediff(F.lit(day), latest_version[BEGIN])).alias(
                "log_days_unchanged"
            ),
            F.log1p(F.log1p(F.count(PERIOD))).alias("order_volume"),
            F.coalesce(F.max("edition").cast("string"), F.lit("unknown")).alias(
                "edition"
            ),
            F.coalesce(F.max("sale")["recept_channel"], F.lit("unknown")).alias(
                "channel"
            ),
        )
        .filter("active")
        .drop("active")
    )


def predict_risk(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Train on one day's `build_day_samples` output, and predict the `risk` for another day's samples."""
    train_df = materialize(train_df).withColumn(
        "label", F.col("decommissioned").cast("double")
    )
    base_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return scoring_df.select(
            "buid", "decommissioned", F.lit(base_rate).alias("risk")
        )

    feature_columns = [
        name for name in scoring_df.columns if name not in ("buid", "decommissioned")
    ]
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=NUM_FEATURES
    )
    # Iteratively reweighted least squares converges in a few passes over the data; gradient methods need dozens.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARISATION, tol=1e-3, predictionCol="risk"
    )
    model = regression.fit(hasher.transform(train_df))
    return model.transform(hasher.transform(scoring_df)).select(
        "buid", "decommissioned", "risk"
    )


def compute_auc(scores: DataFrame) -> float | None:
    """Return the ROC AUC of the risk scores, or None unless both classes are present."""
    if scores.select("decommissioned").distinct().count() < 2:
        return None
    labelled = scores.withColumn("label", F.col("decommissioned").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled
    )
