"""Predict a business's industry class from its names.

Names indicate the industry but have no spaces between words, so the features are character
bigrams. Naive Bayes trains on them in a single pass over the data.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.business import OTHER_INDUSTRY
from tierhouse.functions.predicates import non_blank
from tierhouse.operators.skew import aggregate_for_skew_join
from tierhouse.plans.dimension import get_latest_industries
from tierhouse.plans.model import BUSINESS_KEY
from tierhouse.sources.scratch import materialize

NUM_FEATURES = 2**15
SMOOTHING = 0.05
HOLDOUT_SUFFIXES = ("0", "5")


def get_class_labels(industry: DataFrame) -> DataFrame:
    """Return each classified business's label: null unless its latest classifications agree and are not 'other'."""
    min_class = F.min("fix_industry_type")
    max_class = F.max("fix_industry_type")
    label = F.when((min_class == max_class) & (min_class != OTHER_INDUSTRY), min_class)
    return aggregate_for_skew_join(
        get_latest_industries(industry), BUSINESS_KEY, label.alias("known_class")
    )


def build_name_samples(raw_orders: DataFrame, industry: DataFrame) -> DataFrame:
    """Build one sample per business and name, weighted by its share of the business's rows, so a chain counts once."""
    orders = raw_orders.filter(non_blank("buid"))
    split = (
        F.when(F.col("known_class").isNull(), "unlabelled")
        .when(F.substring("buid", -1, 1).isin(*HOLDOUT_SUFFIXES), "test")
        .otherwise("train")
    )
    return (
        aggregate_for_skew_join(
            orders, ["buid", "cust_name"], F.count("*").alias("uses")
        )
        .join(
            aggregate_for_skew_join(orders, BUSINESS_KEY, F.count("*").alias("rows")),
            "buid",
        )
        .join(get_class_labels(industry), "buid", "left")
        .select(
            "buid",
            split.alias("data_split"),
            "known_class",
            "cust_name",
            F.expr("uses / rows AS weight"),
        )
    )


def predict_classes(raw_orders: DataFrame, industry: DataFrame) -> DataFrame:
    """Fit on the 'train' split, and predict each business's class by weighted mean probability over its names."""
    samples = materialize(build_name_samples(raw_orders, industry))
    business_columns = ["buid", "data_split", "known_class"]
    is_training = F.col("data_split") == "train"
    # Each class is a single capital letter, so the list is small enough to collect.
    classes = sorted(
        samples.filter(is_training).agg(F.collect_set("known_class")).first()[0]
    )
    if not classes:
        null_predictions = {
            "predicted_class": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        return (
            samples.select(*business_columns).distinct().withColumns(null_predictions)
        )

    bigrams = F.regexp_extract_all(
        F.coalesce("cust_name", F.lit("")), F.lit("(?s)(?=(..))."), 1
    )
    hasher = HashingTF(
        inputCol="pairs", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    features_df = hasher.transform(samples.withColumn("pairs", bigrams))
    label = F.array_position(F.lit(classes), F.col("known_class")) - 1
    train_df = features_df.filter(is_training).withColumn("label", label)
    model = NaiveBayes(smoothing=SMOOTHING, weightCol="weight").fit(train_df)

    probabilities = F.col("chances")
    candidates = [
        F.struct(
            F.sum(probabilities[index] * F.col("weight")).alias("chance"),
            F.lit(class_code).alias("letter"),
        )
        for index, class_code in enumerate(classes)
    ]
    return (
        model.transform(features_df)
        .withColumn("chances", vector_to_array("probability"))
        .groupBy(*business_columns)
        .agg(F.array_max(F.array(*candidates)).alias("best"))
        .select(
            *business_columns,
            F.col("best.letter").alias("predicted_class"),
            F.least("best.chance", F.lit(1.0)).alias("confidence"),
        )
    )


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the business count, accuracy and majority-class baseline of the 'test' split."""
    return (
        predictions.filter(F.col("data_split") == "test")
        .groupBy("known_class")
        .agg(
            F.count("*").alias("all"),
            F.count_if(F.col("predicted_class") == F.col("known_class")).alias("right"),
        )
        .agg(
            F.sum("all").alias("test_businesses"),
            (F.sum("right") / F.sum("all")).alias("accuracy"),
            (F.max("all") / F.sum("all")).alias("commonest_share"),
        )
    )
