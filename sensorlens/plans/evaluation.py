"""Jobs that evaluate registered models on the holdout bearings.

Unless a job compares versions, ``model`` is either a model name, which resolves to the serving version,
or ``name/version`` to pin a specific one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.predicates import RISK_THRESHOLD
from sensorlens.models import diagnostics, promotion
from sensorlens.models.baselines import build_calibration_table
from sensorlens.models.registry import MAIN_MODEL
from sensorlens.models.trees import TreeModel
from sensorlens.operators import metrics
from sensorlens.operators.bootstrap import bootstrap_recall_interval
from sensorlens.operators.features import model_features
from sensorlens.operators.labels import assign_device_splits
from sensorlens.operators.metrics import MIN_RECALL
from sensorlens.plans.ingestion import publish_and_get_store
from sensorlens.schema import FEATURES, TIE_BREAK, to_ddl
from sensorlens.session import materialize, create_small_df
from sensorlens.sources.landed import DataLocation
from sensorlens.stores.report import Report
from sensorlens.stores.run_log import RunEntry
from sensorlens.workspace import Workspace, make_run_name

_RESCORE_METRICS = {
    "test_rows": "bigint",
    "test_anomaly_count": "bigint",
    "caught": "bigint",
    "recall_at_10pct": "double",
}


def promotion_gate(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str | None = None,
    floor: float = MIN_RECALL,
) -> DataFrame:
    """Check whether the latest version of one or every model meets the minimum recall without regressing."""
    workspace = Workspace(spark, data, out_dir)
    versions = (
        workspace.registry.catalog()
        if model is None
        else {model: workspace.registry.versions(model)}
    )
    return promotion.gate_versions(
        workspace.labelled("test"), workspace.registry, versions, floor
    )


def evaluation_report(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
    report_dir: str | None = None,
) -> DataFrame:
    """Report the latest version's recall overall and per life stage, with score histograms and a version list."""
    workspace = Workspace(spark, data, out_dir)
    latest_version = workspace.registry.versions(model)[-1]
    return write_report(
        workspace,
        workspace.labelled("test"),
        model,
        latest_version,
        report_dir or workspace.path(f"reports/{model}"),
    )


def write_report(
    workspace: Workspace,
    holdout_df: DataFrame,
    model: str,
    version: int,
    report_dir: str,
) -> DataFrame:
    """Atomically replace the report's ``slices``, ``histogram`` and ``versions`` tables, and return ``slices``."""
    scored_df = _score_holdout(holdout_df, workspace.registry.load(model, version))
    slices_df = metrics.recall_by_stage(scored_df).select(
        "stage",
        F.lit(version).alias("model_version"),
        "row_count",
        "anomalies",
        _recall_column(),
        "meets_floor",
    )
    versions_df = create_small_df(
        workspace.spark,
        [(model, workspace.registry.versions(model))],
        "model_name string, versions array<int>",
    )
    report = Report(workspace.spark, report_dir)
    report.replace(
        slices=slices_df,
        histogram=metrics.class_histograms(scored_df),
        versions=versions_df,
    )
    return report.read("slices")


def backtest_dataset_versions(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    dataset: str | None = None,
    version: int | None = None,
    model: str = MAIN_MODEL,
) -> DataFrame:
    """Publish the datasets, then evaluate a model on the holdout bearings of one or every dataset version."""
    workspace = Workspace(spark, data, out_dir)
    version_keys = ["dataset_name", "dataset_version"]
    scorer = workspace.registry.resolve(model)
    versions_df = (
        publish_and_get_store(workspace)
        .entries(dataset, version)
        .select(*version_keys)
        .distinct()
    )
    holdout_df = workspace.labelled_datasets(dataset, version, "test")
    scored_df = materialize(
        holdout_df.select(
            *version_keys, *TIE_BREAK, "is_anomaly", scorer.risk().alias("risk")
        )
    )
    flagged_counts_df = scored_df.groupBy(*version_keys).agg(
        F.count_if(F.col("risk") >= RISK_THRESHOLD).alias("flagged_rows")
    )
    metrics_df = metrics.recall_at_fraction(scored_df, version_keys).join(
        flagged_counts_df, version_keys
    )
    count_cols = F.col("row_count").alias("test_rows"), F.col("anomalies").alias(
        "test_anomaly_count"
    )
    return (
        versions_df.join(metrics_df, version_keys, "left")
        .select(*version_keys, *count_cols, "flagged_rows", "caught", _recall_column())
        .fillna(0)
    )


def recall_by_version(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Rescore the holdout set with every registered version, and log the results once per run.

    The default ``run_id`` is derived from the input files and model versions, so it only changes when they do.
    """
    workspace = Workspace(spark, data, out_dir)
    model_versions = [
        (name, version)
        for name, versions in workspace.registry.catalog().items()
        for version in versions
    ]
    run_id = run_id or make_run_name(
        "rescore",
        workspace.fingerprint("readings", "anomaly_labels", "devices"),
        model_versions,
    )
    if not workspace.run_log.has(run_id, "rescore"):
        recall_df = promotion.recall_of_models(
            workspace.labelled("test"), workspace.registry.load_all(model_versions)
        )
        entries = [
            RunEntry(
                {"model_name": name, "model_version": version},
                dict(zip(_RESCORE_METRICS, values)),
            )
            for name, version, *values in recall_df.drop("inspected").collect()
        ]
        workspace.run_log.record(run_id, "rescore", entries)
    return workspace.run_log.entries(
        run_id,
        "rescore",
        f"model_name string, model_version int, {to_ddl(_RESCORE_METRICS)}",
    )


def recall_by_device(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Compute recall per holdout bearing, to expose poor results that overall recall masks.

    ``scores`` is the path to a Parquet table of ``row_id`` and ``risk`` to evaluate instead of a model.
    """
    workspace = Workspace(spark, data, out_dir)
    holdout_df = workspace.labelled("test")
    if scores is None:
        scored_df = _score_holdout(holdout_df, workspace.registry.resolve(model))
    else:
        labelled_df = materialize(holdout_df.select(*TIE_BREAK, "is_anomaly"))
        scored_df = materialize(
            metrics.join_scores(labelled_df, spark.read.parquet(scores))
        )
    return metrics.recall_at_fraction(scored_df, ["device_id"]).withColumnRenamed(
        "recall", "recall_at_10pct"
    )


def recall_by_label_source(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
) -> DataFrame:
    """Compute holdout recall per label source, to show its sensitivity to the labelling method."""
    workspace = Workspace(spark, data, out_dir)
    holdout_devices_df = (
        assign_device_splits(workspace.devices)
        .where("split = 'test'")
        .select("device_id")
    )
    features_df = model_features(
        workspace.readings.drop("sensor_type"), groups=holdout_devices_df
    )
    recall_df = diagnostics.compute_recall_by_label_source(
        features_df, workspace.labels, workspace.registry.resolve(model)
    )
    return recall_df.select(
        "label_source", "row_count", "anomalies", "caught", _recall_column()
    )


def recall_curve(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
    percents: tuple[int, ...] = (1, 2, 5, 10, 20, 50, 100),
) -> DataFrame:
    """Compute recall at each inspection budget."""
    workspace = Workspace(spark, data, out_dir)
    return metrics.budget_curve(
        _score_holdout(workspace.labelled("test"), workspace.registry.resolve(model)),
        percents,
    )


def score_histogram(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
) -> DataFrame:
    """Compute histograms of the latest version's risk scores for normal and anomalous rows."""
    workspace = Workspace(spark, data, out_dir)
    return metrics.class_histograms(
        _score_holdout(
            workspace.labelled("test"), workspace.registry.load_newest(model), keep=()
        )
    )


def threshold_sweep(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
    percents: tuple[int, ...] = tuple(range(5, 100, 5)),
) -> DataFrame:
    """Compute the confusion matrix at a range of thresholds, to assess the serving threshold."""
    workspace = Workspace(spark, data, out_dir)
    risk = workspace.registry.resolve(model).risk()
    return metrics.confusion_by_threshold(
        workspace.labelled("test").select("is_anomaly", risk.alias("risk")), percents
    )


def calibrate_risk(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
) -> DataFrame:
    """Calibrate a class-weighted model's inflated risk scores to the anomaly rates observed in the holdout set."""
    workspace = Workspace(spark, data, out_dir)
    risk = workspace.registry.resolve(model).risk()
    return build_calibration_table(
        workspace.labelled("test").select("is_anomaly", risk.alias("risk"))
    )


def recall_bootstrap_interval(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
    resamples: int = 1000,
) -> DataFrame:
    """Estimate a 95% bootstrap confidence interval for holdout recall by resampling bearings."""
    workspace = Workspace(spark, data, out_dir)
    scored_df = _score_holdout(
        workspace.labelled("test"), workspace.registry.resolve(model)
    )
    return bootstrap_recall_interval(scored_df, resamples).withColumnRenamed(
        "recall", "recall_at_10pct"
    )


def ranking_quality(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
) -> DataFrame:
    """Compare a model's versions by ROC AUC and average precision, for when recall cannot distinguish them."""
    workspace = Workspace(spark, data, out_dir)
    versions = workspace.registry.load_every_version(model)
    return diagnostics.compute_ranking_metrics(
        workspace.labelled("test"), versions
    ).drop("model_name")


def single_feature_recall(
    spark: SparkSession, data: DataLocation, *, floor: float = MIN_RECALL
) -> DataFrame:
    """Compute recall using each feature alone as the score, as a baseline for models to beat."""
    cases_df = metrics.score_cases(
        Workspace(spark, data).labelled("test"), [F.col(name) for name in FEATURES]
    )
    recall_df = metrics.recall_by_case(
        cases_df,
        create_small_df(spark, enumerate(FEATURES), "case int, feature string"),
    )
    return recall_df.select(
        "feature",
        "anomalies",
        "caught",
        _recall_column(),
        (F.col("recall") >= floor).alias("meets_floor"),
    )


def feature_ablation(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
) -> DataFrame:
    """Measure feature importance by replacing one feature at a time with its training mean."""
    workspace = Workspace(spark, data, out_dir)
    effects_df = diagnostics.compute_ablation_effects(
        materialize(workspace.labelled()), workspace.registry.resolve(model)
    )
    return effects_df.select(
        "blanked", _recall_column(), "flagged_rows", "changed_verdicts"
    )


def _score_holdout(
    holdout_df: DataFrame, model: TreeModel, keep: tuple[str, ...] = TIE_BREAK
) -> DataFrame:
    return materialize(
        holdout_df.select(*keep, "is_anomaly", model.risk().alias("risk"))
    )


def _recall_column() -> Column:
    return F.col("recall").alias("recall_at_10pct")
