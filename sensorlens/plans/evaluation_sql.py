"""DuckDB reference queries for the jobs in :mod:`sensorlens.plans.evaluation`."""

from sensorlens.plans.common_sql import (
    ALL_VERSIONS_FILTER,
    FEATURE_NAMES_SUBQUERY,
    IS_USABLE,
    LABELLED_CTE,
    LATEST_VERSION_FILTER,
    LATEST_VERSION_SUBQUERY,
    SERVING_MODEL_FILTER,
    TIE_BREAK_COLUMNS,
    unpivot_features_sql,
    build_model_features_cte,
    recalls,
    scored,
)
from sensorlens.plans.ingestion_sql import DELIVERY_GATE_CTE, INGEST_LABELS_CSV
from sensorlens.plans.labels_sql import IS_OUTLIER, LIFE_STAGE_EXPR
from sensorlens.schema import FEATURES


def _scored_holdout_cte(model_filter: str = SERVING_MODEL_FILTER) -> str:
    return f"RECURSIVE {LABELLED_CTE}, {scored('scored', 'holdout', model_filter)}"


RECALL_BY_VERSION = f"""
WITH {_scored_holdout_cte("true")}, {recalls("scored", "model_name, model_version")}
SELECT model_name, model_version, coalesce(row_count, 0) AS test_rows, coalesce(anomalies, 0) AS test_anomaly_count,
       coalesce(caught, 0) AS caught, coalesce(recall, 0) AS recall_at_10pct
FROM (SELECT model_name, model_version::INT AS model_version FROM model_versions)
LEFT JOIN recalls USING (model_name, model_version)"""

PROMOTION_GATE = f"""
SELECT *, CASE WHEN latest_recall < 0.9 THEN 'below_floor' WHEN latest_recall < previous_recall THEN 'regressed'
               ELSE 'passed' END AS outcome
FROM (SELECT model_name, model_version AS latest_version, lag(model_version) OVER versions AS previous_version,
             recall_at_10pct AS latest_recall, lag(recall_at_10pct) OVER versions AS previous_recall
      FROM ({RECALL_BY_VERSION})
      WINDOW versions AS (PARTITION BY model_name ORDER BY model_version)
      QUALIFY lead(model_version) OVER versions IS NULL)"""

EVALUATION_REPORT = f"""
WITH {_scored_holdout_cte(LATEST_VERSION_FILTER)},
    slices AS (
        SELECT *, unnest([{LIFE_STAGE_EXPR}, 'overall']) AS stage
        FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY {TIE_BREAK_COLUMNS}) - 1 AS i,
                     count(*) OVER (PARTITION BY device_id) AS n FROM scored)),
    {recalls("slices", "stage")}
SELECT stage, {LATEST_VERSION_SUBQUERY} AS model_version, coalesce(row_count, 0) AS row_count,
       coalesce(anomalies, 0) AS anomalies,
       coalesce(recall, 0) AS recall_at_10pct, recall_at_10pct >= 0.9 AS meets_floor
FROM (SELECT unnest(['early', 'mid', 'late', 'overall']) AS stage) LEFT JOIN recalls USING (stage)"""

RECALL_BY_DEVICE = f"""
WITH {_scored_holdout_cte()}, {recalls("scored", "device_id")}
SELECT * RENAME (recall AS recall_at_10pct) FROM recalls"""

RECALL_BY_LABEL_SOURCE = f"""
WITH {_scored_holdout_cte()},
    risks AS (SELECT DISTINCT row_id, device_id, timestamp, rms_value AS value, risk FROM scored),
    last_labels AS (
        SELECT device_id, timestamp, last(is_anomaly ORDER BY received_at, label_id) AS judgement
        FROM anomaly_labels WHERE is_anomaly IN (0, 1) GROUP BY ALL),
    sources AS (
        SELECT 'delivered' AS label_source, * FROM scored
        UNION ALL BY NAME
        SELECT 'last_revision' AS label_source, *, coalesce(judgement, 0) AS is_anomaly
        FROM risks LEFT JOIN last_labels USING (device_id, timestamp)
        UNION ALL BY NAME
        SELECT 'control_chart' AS label_source, *, ({IS_OUTLIER})::INT AS is_anomaly
        FROM risks WINDOW device AS (PARTITION BY device_id)),
    {recalls("sources", "label_source")}
SELECT label_source, coalesce(row_count, 0) AS row_count, coalesce(anomalies, 0) AS anomalies,
       coalesce(caught, 0) AS caught, coalesce(recall, 0) AS recall_at_10pct
FROM (SELECT unnest(['delivered', 'last_revision', 'control_chart']) AS label_source)
LEFT JOIN recalls USING (label_source)"""

RECALL_CURVE = f"""
WITH {_scored_holdout_cte()},
    ranked AS (SELECT *, row_number() OVER (ORDER BY risk DESC, {TIE_BREAK_COLUMNS}) AS place, count(*) OVER () AS n FROM scored)
SELECT budget_pct, count(*) AS inspected, sum(is_anomaly)::BIGINT AS caught,
       coalesce(caught / nullif((SELECT sum(is_anomaly) FROM scored), 0), 0) AS recall_rate,
       caught / inspected AS precision_rate, arg_max(risk, place) AS lowest_risk
FROM (SELECT unnest([1, 2, 5, 10, 20, 50, 100]) AS budget_pct)
JOIN ranked ON place <= greatest(1, n * budget_pct // 100)
GROUP BY budget_pct"""

SCORE_HISTOGRAM = f"""
WITH {_scored_holdout_cte(LATEST_VERSION_FILTER)},
    ranges AS (
        SELECT is_anomaly, coalesce(min(risk), 0) AS low, coalesce(max(risk), 1) AS high
        FROM (SELECT unnest([0, 1]) AS is_anomaly) LEFT JOIN scored USING (is_anomaly) GROUP BY ALL),
    edges AS (
        SELECT is_anomaly,
               [if(low = high, low + (i - 20) / 40, low + (high - low) * i / 40) FOR i IN range(41)] AS edge,
               unnest(range(1, 41))::INT AS bin_no
        FROM ranges)
SELECT e.is_anomaly, bin_no, edge[bin_no] AS bin_low, edge[bin_no + 1] AS bin_high, count(risk) AS row_count
FROM edges e LEFT JOIN scored s
  ON s.is_anomaly = e.is_anomaly AND risk >= edge[bin_no] AND risk < if(bin_no = 40, 2, edge[bin_no + 1])
GROUP BY ALL"""

THRESHOLD_SWEEP = f"""
WITH {_scored_holdout_cte()},
    counts AS (
        SELECT threshold_pct::INT AS threshold_pct, count(*) FILTER (is_anomaly = 1) AS true_positives,
               count(*) FILTER (is_anomaly = 0) AS false_positives
        FROM range(5, 100, 5) t(threshold_pct) LEFT JOIN scored ON risk >= threshold_pct / 100 GROUP BY ALL)
SELECT *, (SELECT count(*) FROM scored WHERE is_anomaly = 1) - true_positives AS false_negatives,
       (SELECT count(*) FROM scored WHERE is_anomaly = 0) - false_positives AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       coalesce(true_positives / nullif((SELECT sum(is_anomaly) FROM scored), 0), 0) AS recall_rate
FROM counts"""

RANKING_QUALITY = f"""
WITH {_scored_holdout_cte(ALL_VERSIONS_FILTER)},
    per_anomaly AS (
        SELECT a.model_version, a.row_id, a.label_id,
               avg((sign(a.risk - b.risk) + 1) / 2) FILTER (b.is_anomaly = 0) AS beaten,
               avg(b.is_anomaly) FILTER (b.risk >= a.risk) AS hit_rate
        FROM scored a JOIN scored b USING (model_version) WHERE a.is_anomaly = 1 GROUP BY ALL)
SELECT model_version, avg(beaten) AS roc_auc, avg(hit_rate) AS average_precision
FROM (SELECT model_version::INT AS model_version FROM model_versions WHERE {ALL_VERSIONS_FILTER})
LEFT JOIN per_anomaly USING (model_version) GROUP BY ALL"""

SINGLE_FEATURE_RECALL = f"""
WITH {LABELLED_CTE}, ranked AS (SELECT *, value AS risk FROM {unpivot_features_sql("holdout")}), {recalls("ranked", "feature")}
SELECT feature, coalesce(anomalies, 0) AS anomalies, coalesce(caught, 0) AS caught,
       coalesce(recall, 0) AS recall_at_10pct, recall_at_10pct >= 0.9 AS meets_floor
FROM {FEATURE_NAMES_SUBQUERY} LEFT JOIN recalls USING (feature)"""

_ABLATED_FEATURES = ", ".join(
    f"if(blanked = '{name}', (SELECT coalesce(avg({name}), 0) FROM labelled WHERE split = 'train'), {name}) AS {name}"
    for name in FEATURES
)
_ABLATION_CASES = f"unnest({['none', *FEATURES]}) AS blanked"

FEATURE_ABLATION = f"""
WITH RECURSIVE {LABELLED_CTE},
    variants AS (SELECT * REPLACE ({_ABLATED_FEATURES}) FROM (SELECT *, {_ABLATION_CASES} FROM holdout)),
    {scored("scored", "variants")}, {recalls("scored", "blanked")},
    verdicts AS (
        SELECT blanked, count(*) FILTER (risk >= 0.5) AS flagged, count(*) FILTER ((risk >= 0.5) <> intact) AS changed
        FROM (SELECT *, bool_or(blanked = 'none' AND risk >= 0.5) OVER (PARTITION BY row_id) AS intact FROM scored)
        GROUP BY ALL)
SELECT blanked, coalesce(recall, 0) AS recall_at_10pct, coalesce(flagged, 0) AS flagged_rows,
       coalesce(changed, 0) AS changed_verdicts
FROM (SELECT {_ABLATION_CASES}) LEFT JOIN recalls USING (blanked) LEFT JOIN verdicts USING (blanked)"""

# Isotonic regression by the max-min formula: the fitted value at a step is the maximum, over all starts
# at or before it, of the minimum pooled rate over all ends at or after it.
CALIBRATE_RISK = f"""
WITH {_scored_holdout_cte()},
    steps AS (
        SELECT round(risk * 10000)::INT AS risk_step, count(*) AS row_count, sum(is_anomaly)::BIGINT AS anomalies
        FROM scored GROUP BY ALL),
    pooled AS (
        SELECT a.risk_step AS first_step, b.risk_step, sum(b.anomalies) OVER run / sum(b.row_count) OVER run AS rate
        FROM steps a JOIN steps b ON b.risk_step >= a.risk_step
        WINDOW run AS (PARTITION BY a.risk_step ORDER BY b.risk_step)),
    lowest AS (SELECT risk_step, min(rate) OVER (PARTITION BY first_step ORDER BY risk_step DESC) AS rate FROM pooled)
SELECT risk_step, row_count, anomalies, max(rate) AS calibrated_rate
FROM steps JOIN lowest USING (risk_step) GROUP BY ALL"""

# Per-device anomaly and true positive counts, which are the input to bootstrap resampling.
CAUGHT_BY_DEVICE = f"""
WITH {_scored_holdout_cte()}
SELECT device_id, sum(is_anomaly)::BIGINT AS anomalies, count(*) FILTER (in_top AND is_anomaly = 1) AS caught
FROM (SELECT *, row_number() OVER (ORDER BY risk DESC, {TIE_BREAK_COLUMNS}) <= greatest(1, count(*) OVER () // 10) AS in_top
      FROM scored)
GROUP BY ALL"""

# Prefix device IDs with the delivery ID to isolate each dataset version's device history.
BACKTEST_DATASET_VERSIONS = f"""
WITH RECURSIVE {DELIVERY_GATE_CTE},
    lines AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY delivery_id, line_no) AS row_id, delivery_id,
               delivery_id || ' ' || device_id AS device_id, timestamp, value
        FROM versions JOIN typed_readings USING (delivery_id) JOIN devices USING (device_id)
        WHERE bearing_no = 4 AND {IS_USABLE}),
    {build_model_features_cte("lines")},
    holdout AS (
        SELECT featured.*, label_id, if(is_anomaly = 1, 1, 0) AS is_anomaly
        FROM featured LEFT JOIN (
            SELECT line_no AS label_id, delivery_id || ' ' || device_id AS device_id, timestamp, is_anomaly
            FROM ({INGEST_LABELS_CSV})) USING (device_id, timestamp)),
    {scored("scored", "holdout")}, {recalls("scored", "delivery_id")}
SELECT dataset_name, dataset_version, coalesce(row_count, 0) AS test_rows, coalesce(anomalies, 0) AS test_anomaly_count,
       (SELECT count(*) FROM scored WHERE delivery_id = versions.delivery_id AND risk >= 0.5) AS flagged_rows,
       coalesce(caught, 0) AS caught, coalesce(recall, 0) AS recall_at_10pct
FROM versions LEFT JOIN recalls USING (delivery_id)"""
