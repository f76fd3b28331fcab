"""Derive maintenance alerts from risk scores: verdicts, episodes, lead times and daily alert counts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.predicates import RISK_THRESHOLD, verdict
from sensorlens.functions.times import HOUR, seconds_between
from sensorlens.models.trees import TreeModel
from sensorlens.operators import running
from sensorlens.operators.features import model_features, usable
from sensorlens.operators.labels import mark_anomalies
from sensorlens.operators.shards import Shards
from sensorlens.schema import READING_ID
from sensorlens.session import materialize


def scored_readings(
    readings: DataFrame, model: TreeModel, threshold: float = RISK_THRESHOLD
) -> DataFrame:
    """Return each valid reading with its ``risk``, ``verdict`` and per-device row number (``seen_rows``)."""
    features = model_features(readings.drop("sensor_type", "received_at"))
    scored = features.select(*READING_ID, "seen_rows", model.risk().alias("risk"))
    return scored.withColumn("verdict", verdict(F.col("risk"), threshold))


def flagged(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("verdict") == "anomaly").drop("verdict")


def find_episode_starts(flagged_df: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Return the first flagged reading of each anomaly episode."""
    return _mark_episode_starts(flagged_df, max_gap).rows.where("opens").drop("opens")


def assign_episodes(scored: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Return each flagged reading with the ``first_row_id`` and ``start_time`` of its episode."""
    start = F.when(
        F.col("opens"),
        F.struct(
            F.col("row_id").alias("first_row_id"),
            F.col("timestamp").alias("start_time"),
        ),
    )
    sessionized = running.with_running_aggregates(
        _mark_episode_starts(materialize(flagged(scored)), max_gap),
        episode=running.latest(start),
    )
    return sessionized.rows.select(*READING_ID, "risk", "episode.*")


def build_episodes(scored: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Return one row per episode: a device's consecutive anomaly verdicts at most ``max_gap`` apart."""
    return (
        assign_episodes(scored, max_gap)
        .groupBy("first_row_id", "device_id", "start_time")
        .agg(
            F.max("timestamp").alias("end_time"),
            F.count("*").alias("reading_rows"),
            F.max("risk").alias("peak_risk"),
        )
    )


def compute_lead_times(
    readings: DataFrame, scored: DataFrame, labels: DataFrame, max_gap: timedelta = HOUR
) -> DataFrame:
    """Count each device's labelled anomalies and summarize the lead times from episode start to anomaly."""
    anomalies = (
        mark_anomalies(usable(readings).select(*READING_ID), labels)
        .where("labelled")
        .select("device_id")
    )
    detected = mark_anomalies(
        materialize(assign_episodes(scored, max_gap)), labels
    ).where("labelled")
    lead_times = detected.select(
        "device_id",
        seconds_between(F.col("start_time"), F.col("timestamp")).alias("lead"),
    )
    return (
        anomalies.unionByName(lead_times, allowMissingColumns=True)
        .groupBy("device_id")
        .agg(
            F.count_if(F.col("lead").isNull()).alias("anomalies"),
            F.count("lead").alias("warned"),
            F.avg("lead").alias("mean_lead_seconds"),
            F.max("lead").alias("max_lead_seconds"),
        )
    )


def summarize_rig_days(scored: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each rig's daily alert counts and highest-risk bearing.

    Readings are pre-aggregated by device and day before the join with ``devices``.
    """
    device_days = scored.groupBy(
        "device_id", F.col("timestamp").cast("date").alias("reading_date")
    ).agg(
        F.count("*").alias("reading_rows"),
        F.count_if(F.col("verdict") == "anomaly").alias("flagged_rows"),
        F.sum("risk").alias("total_risk"),
        F.max("risk").alias("peak_risk"),
    )
    riskiest_device = F.min(
        F.struct((-F.col("peak_risk")).alias("falling_risk"), "device_id")
    )
    return (
        device_days.join(devices.select("device_id", "rig_id").dropna(), "device_id")
        .groupBy("rig_id", "reading_date")
        .agg(
            F.count("*").alias("device_count"),
            F.sum("reading_rows").alias("reading_rows"),
            F.sum("flagged_rows").alias("flagged_rows"),
            (F.sum("total_risk") / F.sum("reading_rows")).alias("mean_risk"),
            F.max("peak_risk").alias("peak_risk"),
            riskiest_device["device_id"].alias("riskiest_device"),
        )
    )


def count_verdict_changes(
    features: DataFrame,
    current: TreeModel,
    candidate: TreeModel,
    threshold: float = RISK_THRESHOLD,
) -> DataFrame:
    """Count the verdicts per device that would change if ``candidate`` replaced ``current``."""
    current_flagged = F.col("current_risk") >= threshold
    candidate_flagged = F.col("candidate_risk") >= threshold
    return (
        features.select(
            "device_id",
            current.risk().alias("current_risk"),
            candidate.risk().alias("candidate_risk"),
        )
        .groupBy("device_id")
        .agg(
            F.count("*").alias("reading_rows"),
            F.count_if(current_flagged & candidate_flagged).alias("both_flag"),
            F.count_if(~current_flagged & candidate_flagged).alias("newly_flagged"),
            F.count_if(current_flagged & ~candidate_flagged).alias("no_longer_flagged"),
            F.max(F.abs(F.col("candidate_risk") - F.col("current_risk"))).alias(
                "max_risk_change"
            ),
        )
    )


def find_verdict_flips(
    features: DataFrame, model: TreeModel, threshold: float = RISK_THRESHOLD
) -> DataFrame:
    """Return the rows whose verdict differs between the model features and the store features.

    Expects the output of :func:`~sensorlens.operators.features.compute_model_and_store_features`.
    """
    store_cols = {
        name: F.coalesce(f"store_{name}", F.lit(0.0)) for name in model.features
    }
    risks = features.select(
        *READING_ID,
        model.risk().alias("model_risk"),
        model.risk(store_cols).alias("store_risk"),
    )
    return risks.where(
        (F.col("model_risk") >= threshold) != (F.col("store_risk") >= threshold)
    )


def _mark_episode_starts(flagged_df: DataFrame, max_gap: timedelta) -> Shards:
    """Flag episode starts in ``opens``. Gaps in ``seen_rows`` imply normal readings, so those need not be sorted."""
    shards = Shards.of(flagged_df, ["device_id"], ["seen_rows"])
    lagged = running.before(
        shards, previous=running.latest(F.struct("seen_rows", "timestamp"))
    )
    is_adjacent = F.col("seen_rows") == F.col("previous.seen_rows") + 1
    is_same_episode = is_adjacent & (
        F.col("timestamp") <= F.col("previous.timestamp") + max_gap
    )
    return lagged.transform(
        lambda df: df.withColumn("opens", ~is_same_episode.eqNullSafe(True)).drop(
            "previous"
        )
    )
