"""DuckDB reference queries for the jobs in :mod:`sensorlens.plans.serving`."""

from sensorlens.plans.common_sql import (
    FEATURE_LIST,
    LABELLED_CTE,
    USABLE_CTE,
    unpivot_features_sql,
    parse_number_sql,
    scored,
    parse_timestamp_sql,
)

# DuckDB keeps the first of any duplicate JSON keys and accepts trailing commas; unit tests cover those cases.
VALIDATED_REQUESTS_CTE = f"""
    bodies AS (
        SELECT DISTINCT request_id, received_at,
               CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
        FROM endpoint_requests),
    texts AS (
        SELECT *, doc ->> 'timestamp' AS timestamp_text, doc ->> 'value' AS value_text,
               if(json_type(doc, 'device_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), doc ->> 'device_id', NULL)
                   AS device_id
        FROM bodies),
    validated AS (
        SELECT *, CASE WHEN doc IS NULL THEN 'malformed request'
                       WHEN NOT json_exists(doc, 'device_id') THEN 'missing required field: device_id'
                       WHEN NOT json_exists(doc, 'timestamp') THEN 'missing required field: timestamp'
                       WHEN NOT json_exists(doc, 'value') THEN 'missing required field: value'
                       WHEN isfinite(value) IS NOT TRUE THEN 'bad field value: value'
                       WHEN timestamp IS NULL THEN 'bad field value: timestamp'
                       WHEN device_id IS NULL THEN 'bad field value: device_id'
                       WHEN value < 0 THEN 'value must be non-negative' END AS error
        FROM (SELECT *, {parse_timestamp_sql("timestamp_text")} AS timestamp, {parse_number_sql("value_text")} AS value FROM texts)),
    accepted AS (SELECT request_id, device_id, timestamp, timestamp_text, value FROM validated WHERE error IS NULL)"""

# Requires the `usable` CTE.
_REQUEST_FEATURES_CTE = f"""{VALIDATED_REQUESTS_CTE},
    seen AS (
        SELECT request_id, value AS seen_value, true AS recent FROM accepted
        UNION ALL
        SELECT request_id, u.value, u.timestamp > a.timestamp - INTERVAL 1 HOUR
        FROM accepted a JOIN usable u ON u.device_id = a.device_id AND u.timestamp <= a.timestamp),
    served AS (
        SELECT request_id, device_id, timestamp, timestamp_text, value AS rms_value,
               avg(seen_value) FILTER (recent) AS rolling_mean_1h,
               coalesce(stddev_samp(seen_value) FILTER (recent), 0) AS rolling_std_1h,
               value - avg(seen_value) AS deviation_from_baseline
        FROM accepted JOIN seen USING (request_id) GROUP BY request_id, device_id, timestamp, timestamp_text, value)"""

REQUEST_VALIDATION = f"""
WITH {VALIDATED_REQUESTS_CTE}
SELECT request_id, a.device_id, a.timestamp, a.value, error FROM validated LEFT JOIN accepted a USING (request_id)"""

REQUEST_FEATURES = f"WITH {USABLE_CTE}, {_REQUEST_FEATURES_CTE} SELECT request_id, device_id, timestamp, {FEATURE_LIST} FROM served"

SCORE_REQUESTS = f"""
WITH RECURSIVE {USABLE_CTE}, {_REQUEST_FEATURES_CTE}, {scored("scored", "served")}
SELECT request_id, device_id, timestamp_text, round(risk, 4) AS risk_score,
       if(risk >= 0.5, 'anomaly', 'normal') AS verdict, model_version::VARCHAR AS model_version, NULL AS error
FROM scored
UNION ALL BY NAME
SELECT request_id, error FROM validated WHERE error IS NOT NULL"""

REQUEST_HISTORY_COVERAGE = f"""
WITH {USABLE_CTE}, {VALIDATED_REQUESTS_CTE},
    ages AS (
        SELECT a.device_id, (epoch_us(a.timestamp) - epoch_us(u.timestamp)) / 1e6 AS age
        FROM accepted a ASOF LEFT JOIN usable u ON a.device_id = u.device_id AND a.timestamp >= u.timestamp)
SELECT device_id, count(*) AS requests, count(*) FILTER (age IS NULL) AS no_history,
       count(*) FILTER (age >= 3600) AS stale, count(*) FILTER (age < 3600) AS covered, max(age) AS max_age_seconds
FROM ages GROUP BY ALL"""

REQUEST_FEATURE_DRIFT = f"""
WITH {LABELLED_CTE}, {_REQUEST_FEATURES_CTE},
    training AS (SELECT * FROM {unpivot_features_sql("labelled")} WHERE split = 'train'),
    levels AS (
        SELECT feature, [mean + k * std FOR k IN [-2, -1, -0.5, 0, 0.5, 1, 2]] AS edges
        FROM (SELECT feature, avg(value) AS mean, stddev_samp(value) AS std FROM training
              GROUP BY ALL HAVING count(*) > 1)),
    binned AS (
        SELECT feature, request_date, len([edge FOR edge IN edges IF edge <= value]) AS bin
        FROM (SELECT feature, timestamp::DATE AS request_date, value FROM {unpivot_features_sql("served")}
              UNION ALL SELECT feature, NULL, value FROM training) JOIN levels USING (feature)),
    shares AS (
        SELECT feature, request_date, n, bin, (coalesce(counts[bin], 0) + 0.5) / (n + 4) AS share
        FROM (SELECT *, unnest(range(8)) AS bin
              FROM (SELECT feature, request_date, count(*) AS n, histogram(bin) AS counts FROM binned GROUP BY ALL)))
SELECT q.request_date, feature, q.n AS requests, sum((q.share - p.share) * ln(q.share / p.share)) AS drift
FROM shares q JOIN shares p USING (feature, bin)
WHERE q.request_date IS NOT NULL AND p.request_date IS NULL GROUP BY ALL"""

SERVED_VERDICT_OUTCOMES = f"""
WITH RECURSIVE {USABLE_CTE}, {_REQUEST_FEATURES_CTE}, {scored("scored", "served")},
    last_labels AS (
        SELECT device_id, timestamp, is_anomaly FROM anomaly_labels WHERE is_anomaly IN (0, 1)
        QUALIFY row_number() OVER (PARTITION BY device_id, timestamp ORDER BY received_at DESC, label_id DESC) = 1)
SELECT received_at::DATE AS served_date, count(*) AS answered, count(*) FILTER (risk >= 0.5) AS flagged,
       count(*) FILTER (is_anomaly IS NULL) AS unlabelled,
       count(*) FILTER (risk >= 0.5 AND is_anomaly = 1) AS true_positives,
       count(*) FILTER (risk >= 0.5 AND is_anomaly = 0) AS false_positives,
       count(*) FILTER (risk < 0.5 AND is_anomaly = 1) AS false_negatives,
       count(*) FILTER (risk < 0.5 AND is_anomaly = 0) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall_rate
FROM scored LEFT JOIN last_labels USING (device_id, timestamp)
JOIN (SELECT request_id, received_at FROM validated) USING (request_id) GROUP BY served_date"""
