"""Logistic regression baseline and isotonic risk calibration for the tree models."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.predicates import has_variance
from sensorlens.models.boosting import BoostingParams
from sensorlens.schema import FEATURES
from sensorlens.session import materialize, create_small_df

# Responses report risk scores to four decimal places.
RISK_STEPS = 10_000

_COEFFICIENT_SCHEMA = "term string, coefficient double"


def fit_logistic_coefficients(
    train_df: DataFrame,
    anomaly_weight: float = BoostingParams.anomaly_weight,
    l2_penalty: float = 0.005,
) -> DataFrame:
    """Fit a weighted logistic regression on standardized features and return its coefficients.

    Minimizes the weighted mean log loss plus ``l2_penalty`` times the sum of squared feature coefficients.
    The result is empty if either class is missing.
    """
    spark = train_df.sparkSession
    stat_exprs = (
        F.struct(F.avg(name), F.when(has_variance(name), F.stddev_pop(name)))
        for name in FEATURES
    )
    has_both_classes, *feature_stats = train_df.agg(
        has_variance("is_anomaly"), *stat_exprs
    ).first()
    if not has_both_classes:
        return create_small_df(spark, [], _COEFFICIENT_SCHEMA)
    # MLlib's built-in standardization uses sample weights, so disable it and standardize here instead.
    standardized = train_df.select(
        *(
            ((F.col(name) - mean) / std if std else F.lit(0.0)).alias(name)
            for name, (mean, std) in zip(FEATURES, feature_stats)
        ),
        F.col("is_anomaly").alias("label"),
        F.when(F.col("is_anomaly") == 1, anomaly_weight).otherwise(1.0).alias("weight"),
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-9,
        maxIter=500,
    )
    model = regression.fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            standardized
        )
    )
    return create_small_df(
        spark,
        [("intercept", model.intercept), *zip(FEATURES, model.coefficients.toArray())],
        _COEFFICIENT_SCHEMA,
    )


def build_calibration_table(scored: DataFrame) -> DataFrame:
    """Map each reported risk score to a calibrated anomaly rate using isotonic regression on the labelled rows."""
    bins = materialize(
        scored.groupBy(
            F.round(F.col("risk") * RISK_STEPS).cast("int").alias("risk_step")
        ).agg(F.count("*").alias("row_count"), F.sum("is_anomaly").alias("anomalies"))
    )
    points = bins.withColumns(
        {
            "risk": F.col("risk_step").cast("double"),
            "rate": F.expr("anomalies / row_count"),
        }
    )
    if bins.isEmpty():
        return points.select(*bins.columns, F.col("rate").alias("calibrated_rate"))
    regression = IsotonicRegression(
        featuresCol="risk",
        labelCol="rate",
        weightCol="row_count",
        predictionCol="calibrated_rate",
    )
    # One partition is enough: there are at most RISK_STEPS + 1 points.
    return (
        regression.fit(points.coalesce(1))
        .transform(points)
        .select(*bins.columns, "calibrated_rate")
    )
