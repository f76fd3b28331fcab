"""Model diagnostics: ranking metrics, risk cutoffs, feature ablation and recall by label source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.predicates import RISK_THRESHOLD
from sensorlens.models.promotion import model_cases
from sensorlens.models.trees import TreeModel
from sensorlens.operators.control_chart import flag_outliers
from sensorlens.operators.labels import join_labels
from sensorlens.operators.metrics import (
    INSPECTED_FRACTION,
    recall_at_fraction,
    recall_by_case,
    score_cases,
    whole_ranking_quality,
)
from sensorlens.operators.reports import with_all_groups
from sensorlens.operators.revisions import last_labels
from sensorlens.schema import FEATURES, READING_ID
from sensorlens.session import materialize, create_small_df


def compute_ranking_metrics(
    holdout: DataFrame, models: Sequence[TreeModel]
) -> DataFrame:
    """Compute ``roc_auc`` and ``average_precision`` for each model."""
    risks = holdout.select(
        "is_anomaly", F.array(*(model.risk() for model in models)).alias("risks")
    )
    metrics = whole_ranking_quality(
        risks.select("is_anomaly", F.posexplode("risks").alias("case", "risk")),
        ["case"],
    )
    return model_cases(holdout, models).join(metrics, "case", "left").drop("case")


def estimate_risk_cutoffs(
    features: DataFrame,
    models: Sequence[TreeModel],
    fraction: float = INSPECTED_FRACTION,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate each model's risk cutoff for the top ``fraction`` of rows."""
    risks = features.select(
        *(model.risk().alias(f"risk_{i}") for i, model in enumerate(models))
    )
    estimates = (
        F.struct(
            F.lit(model.version).alias("model_version"),
            F.count("*").alias("reading_rows"),
            F.percentile_approx(column, 1 - fraction, round(1 / rank_error)).alias(
                "cutoff"
            ),
        )
        for model, column in zip(models, risks.columns)
    )
    return risks.agg(F.array(*estimates).alias("estimates")).select(
        F.inline("estimates")
    )


def compute_ablation_effects(
    labelled: DataFrame, model: TreeModel, threshold: float = RISK_THRESHOLD
) -> DataFrame:
    """Compute holdout recall and verdict counts with each feature in turn replaced by its training mean.

    ``blanked`` holds the name of the ablated feature, or ``none`` for the baseline.
    """
    means = (
        labelled.where("split = 'train'")
        .agg(*(F.avg(name) for name in FEATURES))
        .first()
    )
    risks = [
        model.risk(),
        *(
            model.risk({name: F.lit(mean or 0.0)})
            for name, mean in zip(FEATURES, means)
        ),
    ]
    cases = score_cases(labelled.where("split = 'test'"), risks)
    flagged = F.col("risk") >= threshold
    baseline_flagged = F.col("risks")[0] >= threshold
    verdict_counts = cases.groupBy("case").agg(
        F.count_if(flagged).alias("flagged_rows"),
        F.count_if(flagged != baseline_flagged).alias("changed_verdicts"),
    )
    case_names = create_small_df(
        labelled.sparkSession,
        enumerate(("none", *FEATURES)),
        "case int, blanked string",
    )
    return recall_by_case(cases, case_names.join(verdict_counts, "case", "left")).drop(
        "case"
    )


def compute_recall_by_label_source(
    features: DataFrame, labels: DataFrame, model: TreeModel
) -> DataFrame:
    """Compute recall for the same risk scores against each ``label_source``.

    The sources are all ``delivered`` labels, only the ``last_revision`` of each, and the ``control_chart``.
    Control chart labels are almost fully determined by the features, so they inflate any model's recall.
    """
    scored = materialize(
        features.select(*READING_ID, "value", "received_at", model.risk().alias("risk"))
    )
    sources = {"delivered": labels, "last_revision": materialize(last_labels(labels))}
    risks = scored.select(*READING_ID, "risk")
    labelled = flag_outliers(scored).select(
        *risks.columns,
        F.col("flagged").cast("int").alias("is_anomaly"),
        F.lit("control_chart").alias("label_source"),
    )
    for name, source in sources.items():
        joined = join_labels(risks, source).withColumn("label_source", F.lit(name))
        labelled = labelled.unionByName(joined, allowMissingColumns=True)
    recalls = recall_at_fraction(materialize(labelled), ["label_source"])
    return with_all_groups(recalls, label_source=(*sources, "control_chart")).fillna(0)
