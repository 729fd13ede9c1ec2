"""Approximate aggregates and ML predictions, for cases where exact values are too expensive or unavailable."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.predicates import non_blank
from tierhouse.models import industry, risk
from tierhouse.operators import sketches
from tierhouse.operators.rows import union_with_label
from tierhouse.plans.marts import completion_seconds
from tierhouse.plans.model import open_tables
from tierhouse.plans.orders import get_current_orders
from tierhouse.queries.common import create_warehouse, overwrite_table

log = logging.getLogger(__name__)

BUSINESS_TABLES = (
    "biz_order_ods",
    "biz_order_his",
    "industry",
    "site",
    "site_del",
    "work_job",
    "work_job_del",
)


def approx_business_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct businesses with orders per day, per month and overall, from stored per-period sketches."""
    warehouse = create_warehouse(spark, folder)
    orders_with_buid = warehouse.read("input.biz_order_ods").filter(non_blank("buid"))
    period_sketches = overwrite_table(
        warehouse,
        "mart.business_summaries",
        sketches.build_period_sketches(orders_with_buid, "buid"),
    )
    return sketches.estimate_distinct_counts(period_sketches, "business_estimate")


def approx_completion_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 completion times of current orders per area."""
    orders = get_current_orders(open_tables(spark, folder)["biz_order_ods"]).withColumn(
        "seconds", completion_seconds()
    )
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    return sketches.estimate_quantiles(
        orders, ["area_code"], "seconds", quantiles, count="order_rows"
    )


def approx_hot_keys(
    spark: SparkSession, folder: str, min_support: float = 0.01
) -> DataFrame:
    """Find business keys frequent enough in a table to cause data skew in ranking windows and joins."""
    tables = open_tables(spark, folder)
    hot_keys_by_table = {
        name: sketches.find_frequent_values(tables[name], "buid", min_support)
        for name in BUSINESS_TABLES
    }
    return union_with_label("table_name", hot_keys_by_table)


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each order column: null count, blank count, maximum length and approximate distinct count."""
    return sketches.profile_columns(open_tables(spark, folder)["biz_order_ods"])


def industry_class_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each business's industry class from its names. The holdout accuracy is stored and logged."""
    warehouse = create_warehouse(spark, folder)
    predictions = industry.predict_classes(
        warehouse.read("input.biz_order_ods"), warehouse.read("input.industry")
    )
    stored_predictions = overwrite_table(
        warehouse, "model.industry_classes", predictions
    )
    accuracy_report = overwrite_table(
        warehouse,
        "model.industry_accuracy",
        industry.evaluate_accuracy(stored_predictions),
    )
    log.info("industry classes: %s", accuracy_report.first().asDict())
    return stored_predictions


def decommission_risk_model(
    spark: SparkSession, folder: str, scoring_date: date = date(2019, 2, 12)
) -> DataFrame:
    """Score the decommissioning risk of businesses active on `scoring_date`.

    The model is trained on the latest day whose labels were known by then. The ROC AUC on the scoring date is
    stored and logged.
    """
    warehouse = create_warehouse(spark, folder)
    inputs = [
        warehouse.read(f"input.{name}")
        for name in ("biz_info", "biz_order_ods", "biz_order_his")
    ]
    training_df = risk.build_day_samples(*inputs, scoring_date - risk.HORIZON)
    scoring_df = risk.build_day_samples(*inputs, scoring_date)
    scores = overwrite_table(
        warehouse,
        "model.decommission_risks",
        risk.predict_risk(training_df, scoring_df),
    )
    auc = risk.compute_auc(scores)
    overwrite_table(
        warehouse,
        "model.risk_quality",
        spark.range(1).select(F.lit(auc).cast("double").alias("area_under_roc")),
    )
    log.info(
        "decommissioning risk on %s: area under the ROC curve %s", scoring_date, auc
    )
    return scores
