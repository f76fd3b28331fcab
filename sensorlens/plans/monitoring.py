"""Jobs that batch-score the fleet's stored readings and derive maintenance alerts from the risk scores.

Except in jobs that compare versions, ``model`` is either a model name, which resolves to its active version, or
``name/version`` to pin a specific version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.predicates import RISK_THRESHOLD
from sensorlens.models.diagnostics import estimate_risk_cutoffs
from sensorlens.models.explanation import add_shapley_values
from sensorlens.models.registry import MAIN_MODEL
from sensorlens.operators import alerts
from sensorlens.operators.features import (
    compute_model_and_store_features,
    model_features,
)
from sensorlens.operators.metrics import INSPECTED_FRACTION
from sensorlens.operators.ranking import top_fraction
from sensorlens.schema import FEATURES, READING_ID, TIME_ORDER
from sensorlens.session import materialize
from sensorlens.sources.landed import DataLocation
from sensorlens.workspace import Workspace


def score_readings(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
) -> DataFrame:
    """Score every usable reading and overwrite the model version's stored risk scores and verdicts."""
    ws = Workspace(spark, data, out_dir)
    scorer = ws.registry.resolve(model)
    table = ws.output(
        f"scores/{scorer.name}/v{scorer.version}", partition_by="timestamp"
    )
    return table.replace(
        alerts.scored_readings(ws.readings, scorer).drop("seen_rows")
    ).read()


def top_risk_fraction(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
    fraction: float = INSPECTED_FRACTION,
) -> DataFrame:
    """Return the top ``fraction`` of readings by risk score as a ranked inspection queue."""
    scored_df = materialize(
        _score_with_model(Workspace(spark, data, out_dir), model).select(
            *READING_ID, "risk"
        )
    )
    queue_df = top_fraction(scored_df, "risk", ("device_id", *TIME_ORDER), fraction)
    return queue_df.select(
        *scored_df.columns, (F.col("position") + 1).alias("queue_rank")
    )


def explain_alerts(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
) -> DataFrame:
    """Compute per-feature Shapley values for each flagged reading, using the feature means as the baseline."""
    ws = Workspace(spark, data, out_dir)
    scorer = ws.registry.resolve(model)
    features_df = model_features(ws.readings.select(*READING_ID, "value"))
    scored_df = materialize(
        features_df.select(*READING_ID, *FEATURES, scorer.risk().alias("risk"))
    )
    baseline = (
        scored_df.agg(*(F.avg(name).alias(name) for name in FEATURES)).first().asDict()
    )
    effect_cols = dict(
        zip(FEATURES, ("value_effect", "mean_effect", "std_effect", "deviation_effect"))
    )
    return add_shapley_values(
        scored_df.where(F.col("risk") >= RISK_THRESHOLD), scorer, baseline, effect_cols
    ).drop(*FEATURES)


def alert_episodes(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
) -> DataFrame:
    """Group consecutive anomaly verdicts into episodes so that each fault raises a single ticket."""
    return alerts.build_episodes(
        _score_with_model(Workspace(spark, data, out_dir), model)
    )


def alert_lead_time(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
) -> DataFrame:
    """Measure the lead time from the start of an alert episode to each labelled anomaly, aggregated per device."""
    ws = Workspace(spark, data, out_dir)
    return alerts.compute_lead_times(
        ws.readings, _score_with_model(ws, model), ws.labels
    )


def daily_rig_risk(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
) -> DataFrame:
    """Report each rig's daily alert volume and highest-risk bearing for maintenance planning."""
    ws = Workspace(spark, data, out_dir)
    return alerts.summarize_rig_days(_score_with_model(ws, model), ws.devices)


def version_verdict_changes(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
) -> DataFrame:
    """Count the verdicts per device that would change if the latest model version replaced the active one."""
    ws = Workspace(spark, data, out_dir)
    return alerts.count_verdict_changes(
        _features(ws), ws.registry.resolve(model), ws.registry.load_newest(model)
    )


def profile_verdict_flips(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
) -> DataFrame:
    """Return the readings whose verdict would change if scored with features from the feature store."""
    ws = Workspace(spark, data, out_dir)
    return alerts.find_verdict_flips(
        compute_model_and_store_features(ws.readings), ws.registry.resolve(model)
    )


def approx_risk_cutoff(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
    fraction: float = INSPECTED_FRACTION,
) -> DataFrame:
    """Estimate each model version's risk threshold for flagging the top ``fraction`` of readings for inspection."""
    ws = Workspace(spark, data, out_dir)
    return estimate_risk_cutoffs(
        _features(ws), ws.registry.load_every_version(model), fraction
    )


def _features(ws: Workspace) -> DataFrame:
    return model_features(ws.readings.select(*READING_ID, "value"))


def _score_with_model(ws: Workspace, model: str) -> DataFrame:
    return alerts.scored_readings(ws.readings, ws.registry.resolve(model))
