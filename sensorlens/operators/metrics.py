"""Evaluation metrics for anomaly scores. All metrics are exact.

Input DataFrames need ``is_anomaly`` (0 or 1), a ``risk`` score and the tie-breaker columns, and are
scanned more than once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.ratios import row_budget, safe_ratio
from sensorlens.operators import running
from sensorlens.operators.labels import LIFE_STAGES, with_life_stage
from sensorlens.operators.ranking import count_in_top, top_fraction
from sensorlens.operators.reports import with_all_groups
from sensorlens.operators.shards import Shards, salted_join
from sensorlens.schema import TIE_BREAK
from sensorlens.session import materialize, create_small_df

# The fraction of rows that can be inspected, and the minimum recall a model must reach within that budget.
INSPECTED_FRACTION = 0.10
MIN_RECALL = 0.90

HISTOGRAM_BINS = 40


def recall_at_fraction(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    fraction: float = INSPECTED_FRACTION,
    ties: Sequence[str] = TIE_BREAK,
) -> DataFrame:
    """Compute ``recall`` in each group's top ``max(1, floor(n * fraction))`` rows by risk, or 0 if it has no anomalies.

    Also returns the underlying counts: ``row_count``, ``anomalies``, ``inspected`` and ``caught``.
    """
    counts = count_in_top(
        scored, F.col("is_anomaly") == 1, "risk", ties, fraction, group_cols
    )
    renamed = counts.toDF(*group_cols, "row_count", "anomalies", "inspected", "caught")
    return renamed.withColumn("recall", safe_ratio("caught", "anomalies"))


def detections_by_device(
    labelled: DataFrame, splits: DataFrame, risk: Column
) -> DataFrame:
    """Return the row count, anomaly count and time range for each device in ``splits``.

    For test devices, ``caught`` counts the device's anomalies in the top 10% of the entire test set by risk.
    """
    is_test = F.col("split") == "test"
    scored = materialize(
        labelled.where(is_test).select(*TIE_BREAK, "is_anomaly", risk.alias("risk"))
    )
    inspected = top_fraction(scored, "risk", TIE_BREAK, INSPECTED_FRACTION)
    device_stats = labelled.groupBy("device_id").agg(
        F.count("*").alias("row_count"),
        F.sum("is_anomaly").alias("anomalies"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return (
        splits.join(device_stats, "device_id", "left")
        .join(
            inspected.groupBy("device_id").agg(F.sum("is_anomaly").alias("caught")),
            "device_id",
            "left",
        )
        .fillna(0)
        .withColumn("caught", F.when(is_test, F.col("caught")))
    )


def join_scores(labelled: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join ``scores`` (one ``risk`` per ``row_id``) onto labelled rows. Unscored rows rank last."""
    return salted_join(
        labelled, scores.select("row_id", "risk"), ["row_id"], "label_id", "left"
    )


def score_cases(
    labelled: DataFrame,
    risk_exprs: Sequence[Column],
    keep_cols: Sequence[str] = TIE_BREAK,
) -> DataFrame:
    """Apply each risk expression, returning one row per input row and ``case`` (the index into ``risk_exprs``).

    All scores are computed in one pass and materialized as an array, which is only exploded on read.
    """
    wide_df = materialize(
        labelled.select(
            *keep_cols,
            "is_anomaly",
            F.array(*risk_exprs).cast("array<double>").alias("risks"),
        )
    )
    return wide_df.select("*", F.posexplode("risks").alias("case", "risk"))


def recall_by_case(cases: DataFrame, case_names: DataFrame) -> DataFrame:
    """Compute recall for each case from :func:`score_cases` and join it to ``case_names`` (one row per ``case``)."""
    return case_names.join(recall_at_fraction(cases, ["case"]), "case", "left").fillna(
        0
    )


def recall_by_stage(scored: DataFrame, min_recall: float = MIN_RECALL) -> DataFrame:
    """Compute recall ``overall`` and per life stage. Each slice has its own inspection budget."""
    with_stage = materialize(
        with_life_stage(scored, TIE_BREAK[1:]).drop("life_position")
    )
    slices = with_stage.withColumn(
        "stage", F.explode(F.array("stage", F.lit("overall")))
    )
    recalls = with_all_groups(
        recall_at_fraction(slices, ["stage"]), stage=(*LIFE_STAGES, "overall")
    ).fillna(0)
    return recalls.withColumn("meets_floor", F.col("recall") >= min_recall)


def promotion_gate_outcome(
    latest_recall: Column, previous_recall: Column, min_recall: float = MIN_RECALL
) -> Column:
    """Return the gate outcome. To pass, a version must reach ``min_recall`` and not regress from the previous one, if any."""
    return (
        F.when(latest_recall < min_recall, "below_floor")
        .when(latest_recall < previous_recall, "regressed")
        .otherwise("passed")
    )


def budget_curve(
    scored: DataFrame, percents: Sequence[int], ties: Sequence[str] = TIE_BREAK
) -> DataFrame:
    """Compute recall, precision and the lowest inspected risk at each inspection budget, ranking only once."""
    is_anomaly = F.col("is_anomaly") == 1

    def aggregate_at_budget(percent: int) -> Column:
        is_inspected = F.col("position") < row_budget(
            F.col("group_rows"), percent / 100
        )
        return F.struct(
            F.lit(percent).alias("budget_pct"),
            F.count_if(is_inspected).alias("inspected"),
            F.count_if(is_inspected & is_anomaly).alias("caught"),
            F.min(F.when(is_inspected, F.col("risk"))).alias("lowest_risk"),
        )

    return (
        top_fraction(scored, "risk", ties, 1.0)
        .agg(
            F.count_if(is_anomaly).alias("anomalies"),
            F.array(*map(aggregate_at_budget, percents)).alias("budgets"),
        )
        .select("anomalies", F.inline("budgets"))
        .where("inspected > 0")
        .withColumns(
            {
                "recall_rate": safe_ratio("caught", "anomalies"),
                "precision_rate": safe_ratio("caught", "inspected"),
            }
        )
        .select(
            "budget_pct",
            "inspected",
            "caught",
            "recall_rate",
            "precision_rate",
            "lowest_risk",
        )
    )


def confusion_by_threshold(scored: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each threshold in a single pass."""

    def count_at_threshold(percent: int) -> Column:
        is_flagged = f"risk >= {percent / 100}D"
        return F.expr(
            f"struct({percent} AS threshold_pct, count_if({is_flagged} AND is_anomaly = 1) AS true_positives,"
            f" count_if({is_flagged} AND is_anomaly = 0) AS false_positives)"
        )

    return (
        scored.agg(
            F.count_if(F.col("is_anomaly") == 1).alias("anomalies"),
            F.count_if(F.col("is_anomaly") == 0).alias("normals"),
            F.array(*map(count_at_threshold, percents)).alias("thresholds"),
        )
        .select("anomalies", "normals", F.inline("thresholds"))
        .withColumns(
            {
                "false_negatives": F.expr("anomalies - true_positives"),
                "true_negatives": F.expr("normals - false_positives"),
                "precision_rate": F.expr(
                    "try_divide(true_positives, true_positives + false_positives)"
                ),
                "recall_rate": safe_ratio("true_positives", "anomalies"),
            }
        )
        .drop("anomalies", "normals")
    )


def whole_ranking_quality(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC and average precision for each group, without binning.

    Rows are aggregated by risk score. Cumulative counts over the distinct scores avoid a pairwise
    comparison of every anomaly with every normal row.
    """
    counts_by_risk = scored.groupBy(
        *group_cols, (-F.col("risk")).alias("falling_risk")
    ).agg(
        F.count_if(F.col("is_anomaly") == 1).cast("double").alias("anomalies"),
        F.count_if(F.col("is_anomaly") == 0).cast("double").alias("normals"),
    )
    cumulative = running.with_running_aggregates(
        Shards.of(materialize(counts_by_risk), group_cols, ["falling_risk"]),
        anomalies_reached=running.total(F.col("anomalies")),
        rows_reached=running.total(F.col("anomalies") + F.col("normals")),
    )
    mann_whitney_u = F.expr("sum(normals * (anomalies_reached - anomalies / 2))")
    precision_sum = F.expr("sum(anomalies * anomalies_reached / rows_reached)")
    return cumulative.rows.groupBy(*group_cols).agg(
        F.try_divide(mann_whitney_u, F.sum("anomalies") * F.sum("normals")).alias(
            "roc_auc"
        ),
        F.try_divide(precision_sum, F.sum("anomalies")).alias("average_precision"),
    )


def class_histograms(scored: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build an equal-width histogram over each class's own risk range. The last bin includes the maximum.

    If a class has one distinct risk, its range is padded by 0.5 on each side. An empty class spans 0 to 1.
    """
    risk_ranges = {
        label: (low, high)
        for label, low, high in scored.groupBy("is_anomaly")
        .agg(F.min("risk"), F.max("risk"))
        .collect()
    }
    edges = {
        label: _bin_edges(*risk_ranges.get(label, (0.0, 1.0)), num_bins)
        for label in (0, 1)
    }
    bin_no = F.when(F.col("is_anomaly") == 1, _bin_index(edges[1])).otherwise(
        _bin_index(edges[0])
    )
    counts = scored.groupBy("is_anomaly", bin_no.alias("bin_no")).agg(
        F.count("*").alias("row_count")
    )
    all_bins = create_small_df(
        scored.sparkSession,
        [
            (label, i + 1, edges[label][i], edges[label][i + 1])
            for label in edges
            for i in range(num_bins)
        ],
        "is_anomaly int, bin_no int, bin_low double, bin_high double",
    )
    return all_bins.join(counts, ["is_anomaly", "bin_no"], "left").fillna(
        0, "row_count"
    )


def _bin_edges(low: float, high: float, num_bins: int) -> list[float]:
    if low == high:
        return [low + (i / num_bins - 0.5) for i in range(num_bins + 1)]
    return [low + (high - low) * i / num_bins for i in range(num_bins)] + [high]


def _bin_index(edges: Sequence[float]) -> Column:
    """Return the 1-based bin for ``risk``. Compares directly with the reported edges to avoid rounding into an adjacent bin."""
    when_clauses = " ".join(
        f"WHEN risk < {edge!r}D THEN {bin_no}"
        for bin_no, edge in enumerate(edges[1:], 1)
    )
    return F.expr(f"CASE {when_clauses} ELSE {len(edges) - 1} END")
