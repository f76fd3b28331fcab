"""DuckDB reference queries for the final results of the jobs in :mod:`sensorlens.plans.streams`."""

from sensorlens.plans.common_sql import (
    FEATURE_LIST,
    IS_BAD_VALUE,
    MODEL_FEATURES_CTE,
    USABLE_CTE,
    build_model_features_cte,
    scored,
)
from sensorlens.plans.ingestion_sql import DELIVERY_GATE_CTE
from sensorlens.plans.monitoring_sql import EPISODE_STARTS_CTE
from sensorlens.plans.serving_sql import SCORE_REQUESTS, VALIDATED_REQUESTS_CTE

_PUNCTUAL = f"{USABLE_CTE}, punctual AS (SELECT * FROM usable WHERE received_at <= timestamp + INTERVAL 1 HOUR)"

STREAM_FEATURES = f"""
WITH {_PUNCTUAL}, {build_model_features_cte("punctual")}
SELECT row_id, device_id, timestamp, {FEATURE_LIST} FROM featured"""

STREAM_LATEST_FEATURES = f"""
WITH {MODEL_FEATURES_CTE}
SELECT device_id, count(*) OVER (PARTITION BY device_id) AS reading_rows, row_id, timestamp, {FEATURE_LIST}
FROM featured QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, row_id DESC) = 1"""

STREAM_LIVE_ALERTS = f"""
WITH RECURSIVE {_PUNCTUAL}, {build_model_features_cte("punctual")}, {scored("scored", "featured")}, {EPISODE_STARTS_CTE}
SELECT row_id, device_id, timestamp, risk FROM openings WHERE opens"""

STREAM_CONTROL_CHART = f"""
WITH {_PUNCTUAL}
SELECT row_id, device_id, timestamp, value, (value - avg(value) OVER past) / stddev_samp(value) OVER past AS z_score
FROM punctual
WINDOW past AS (PARTITION BY device_id ORDER BY timestamp, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER past >= 30 AND min(value) OVER past < max(value) OVER past AND abs(z_score) > 3"""

STREAM_HOURLY_VIBRATION = f"""
WITH {_PUNCTUAL}
SELECT device_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS reading_rows, avg(value) AS mean_value,
       coalesce(stddev_samp(value), 0) AS std_value, max(value) AS max_value
FROM punctual GROUP BY ALL"""

STREAM_SILENT_DEVICES = """
SELECT device_id, received_at AS last_heard_at,
       lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT device_id, received_at FROM readings WHERE device_id IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM readings)) > received_at + INTERVAL 1 HOUR"""

STREAM_DROP_RESENDS = f"""
WITH {USABLE_CTE}
SELECT row_id, timestamp, device_id, sensor_type, value, received_at
FROM usable WHERE received_at <= timestamp + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY device_id, timestamp, sensor_type, value ORDER BY received_at, row_id) = 1"""

STREAM_LABEL_JOIN = f"""
WITH {USABLE_CTE}
SELECT row_id, label_id, u.device_id, u.timestamp, value, if(is_anomaly = 1, 1, 0) AS is_anomaly
FROM usable u LEFT JOIN anomaly_labels l ON l.device_id = u.device_id AND l.timestamp = u.timestamp
 AND l.received_at BETWEEN u.received_at - INTERVAL 48 HOURS AND u.received_at + INTERVAL 48 HOURS"""

STREAM_CONTRACT_MONITOR = f"""
WITH sent AS (
        SELECT received_at::DATE AS arrival_date, count(*) AS n, count(*) FILTER {IS_BAD_VALUE} AS bad
        FROM readings GROUP BY ALL),
    judged AS (
        SELECT received_at::DATE AS arrival_date, count(*) AS n, avg(is_anomaly) AS anomaly_rate
        FROM anomaly_labels GROUP BY ALL)
SELECT arrival_date, coalesce(sent.n, 0) AS sensor_rows, coalesce(bad, 0) AS bad_values, bad_values = 0 AS values_ok,
       coalesce(judged.n, 0) AS label_rows, anomaly_rate,
       coalesce(anomaly_rate BETWEEN 0.004 AND 0.02, false) AS rate_ok
FROM sent FULL JOIN judged USING (arrival_date)"""

STREAM_PUBLISH_DELIVERIES = f"""
WITH {DELIVERY_GATE_CTE},
    counts AS (SELECT dataset_name, count(*) AS delivered, count(failed_rule) AS rejected FROM gated GROUP BY ALL),
    newest AS (FROM versions QUALIFY dataset_version = max(dataset_version) OVER (PARTITION BY dataset_name))
SELECT counts.*, dataset_version AS current_version, delivery_id AS current_delivery_id, sensor_rows AS current_rows
FROM counts LEFT JOIN newest USING (dataset_name)"""

STREAM_REQUEST_ERRORS = f"""
WITH {VALIDATED_REQUESTS_CTE}
SELECT *, requests / sum(requests) OVER (PARTITION BY hour_start) AS hour_share
FROM (SELECT date_trunc('hour', received_at) AS hour_start, coalesce(error, 'valid') AS outcome, count(*) AS requests
      FROM validated GROUP BY ALL)"""

SCORE_REQUEST_STREAM = SCORE_REQUESTS
