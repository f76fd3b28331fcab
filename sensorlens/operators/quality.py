"""Data quality audits for invalid, duplicate, unmatched and late readings and labels."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.predicates import is_in_range, is_bad_value, is_finite
from sensorlens.functions.times import HOUR, seconds_between
from sensorlens.operators import running
from sensorlens.operators.contracts import ANOMALY_RATE_RANGE
from sensorlens.operators.features import usable
from sensorlens.operators.shards import Shards, salted_join
from sensorlens.schema import ARRIVAL_ORDER, READING_KEY
from sensorlens.session import materialize, create_small_df

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def device_summary(
    readings: DataFrame,
    labels: DataFrame,
    devices: DataFrame,
    rate_range: tuple[float, float] = ANOMALY_RATE_RANGE,
) -> DataFrame:
    """Compute data contract metrics for every device that appears in any of the three tables."""
    combined_df = (
        readings.select(
            "device_id", "timestamp", is_bad_value(F.col("value")).alias("is_bad")
        )
        .unionByName(
            labels.select("device_id", "is_anomaly", F.lit(True).alias("is_label")),
            allowMissingColumns=True,
        )
        .unionByName(
            devices.select("device_id", F.lit(True).alias("is_listed")),
            allowMissingColumns=True,
        )
    )
    return (
        combined_df.dropna(subset="device_id")
        .groupBy("device_id")
        .agg(
            (F.count("is_listed") > 0).alias("registered"),
            F.count("is_bad").alias("reading_rows"),
            F.count_if("is_bad").alias("bad_values"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.count("is_label").alias("label_rows"),
            F.count_if(F.col("is_anomaly") == 1).alias("anomalies"),
            F.avg("is_anomaly").alias("anomaly_rate"),
        )
        .withColumn("rate_in_band", is_in_range(F.col("anomaly_rate"), rate_range))
    )


def find_orphan_labels(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labels that have no reading with the same device and timestamp.

    ``reason`` is ``unknown_timestamp`` for labels that violate the data contract. It is ``unmatched_key`` for
    labels that pass because another device has a reading at that timestamp, but are still excluded from training.
    """
    labels = labels.select("label_id", *READING_KEY, "is_anomaly")
    # Wrap the join keys in structs for null-safe equality.
    reading_key = F.struct(*READING_KEY).alias("key")
    timestamp_key = F.struct("timestamp").alias("moment")

    def find_label_only_keys(keys_df: DataFrame) -> DataFrame:
        """Find label keys missing from ``keys_df``. Unlike an anti join, aggregating deduplicates map-side."""
        tagged_df = keys_df.select("*", F.lit(False).alias("is_label")).union(
            labels.select(*keys_df.columns, F.lit(True))
        )
        return (
            tagged_df.groupBy(*keys_df.columns)
            .agg(F.bool_and("is_label").alias("is_label"))
            .where("is_label")
        )

    unmatched_keys_df = find_label_only_keys(
        readings.select(*READING_KEY).dropna()
    ).select(reading_key)
    unknown_times_df = find_label_only_keys(readings.select("timestamp")).select(
        timestamp_key, F.lit("unknown_timestamp").alias("reason")
    )
    orphans_df = materialize(
        salted_join(
            labels.select("*", reading_key, timestamp_key),
            unmatched_keys_df,
            ["key"],
            "label_id",
        )
    )
    classified_df = salted_join(
        orphans_df, unknown_times_df, ["moment"], "label_id", "left"
    )
    return classified_df.select(
        *labels.columns, F.coalesce("reason", F.lit("unmatched_key")).alias("reason")
    )


def find_duplicate_keys(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (device, timestamp) keys duplicated in either table, with their row count after a label join."""
    finite_value = F.when(is_finite(F.col("value")), F.col("value")).alias("value")
    combined_df = readings.select(
        *READING_KEY, F.lit(True).alias("is_reading"), finite_value
    ).unionByName(
        labels.select(*READING_KEY, F.lit(False).alias("is_reading"), "is_anomaly"),
        allowMissingColumns=True,
    )

    def has_label(label_value: int) -> Column:
        return F.count_if(F.col("is_anomaly") == label_value) > 0

    return (
        combined_df.dropna(subset=list(READING_KEY))
        .groupBy(*READING_KEY)
        .agg(
            F.count_if("is_reading").alias("reading_rows"),
            F.count_if(~F.col("is_reading")).alias("label_rows"),
            F.count_distinct("value").alias("distinct_values"),
            (has_label(0) & has_label(1)).alias("labels_conflict"),
        )
        .where("reading_rows > 1 OR label_rows > 1")
        .withColumn("joined_rows", F.expr("reading_rows * greatest(label_rows, 1)"))
    )


def arrival_summary(readings: DataFrame, late_threshold: timedelta = HOUR) -> DataFrame:
    """Count the usable readings per device that arrived late, early or out of order."""
    shards = Shards.of(
        usable(readings).select("device_id", "timestamp", *ARRIVAL_ORDER),
        ["device_id"],
        ARRIVAL_ORDER,
    )
    event_time = F.col("timestamp")
    arrival_time = F.col("received_at")
    return (
        running.before(shards, newest_landed=running.running_max(event_time))
        .rows.groupBy("device_id")
        .agg(
            F.count("*").alias("reading_rows"),
            F.count_if(arrival_time > event_time + late_threshold).alias("late_rows"),
            F.count_if(arrival_time < event_time).alias("early_rows"),
            F.count_if(F.col("newest_landed") > event_time).alias("out_of_order_rows"),
            F.max(seconds_between(event_time, arrival_time)).alias("max_delay_seconds"),
        )
    )


def key_cardinality(readings: DataFrame) -> DataFrame:
    """Estimate distinct devices and keys per arrival day. The ``all`` row merges the daily HLL sketches."""
    daily_df = (
        readings.dropna(subset=list(READING_KEY))
        .groupBy(F.col("received_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("reading_rows"),
            F.hll_sketch_agg(F.xxhash64("device_id"), SKETCH_BITS).alias("devices"),
            F.hll_sketch_agg(F.xxhash64(*READING_KEY), SKETCH_BITS).alias("keys"),
        )
        .withColumn(
            "arrival_day", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
        )
    )
    default_total_df = create_small_df(
        readings.sparkSession, [("all", 0)], "arrival_day string, reading_rows bigint"
    )
    return (
        daily_df.unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("arrival_day")
        .agg(
            F.sum("reading_rows").alias("reading_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("device_count"),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("key_count"),
        )
    )
