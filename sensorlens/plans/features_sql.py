"""DuckDB reference queries for the jobs in :mod:`sensorlens.plans.features`."""

from sensorlens.plans import common_sql
from sensorlens.plans.common_sql import FEATURE_LIST, STORE_FEATURES_CTE, USABLE_CTE

MODEL_FEATURES = f"""
WITH {common_sql.MODEL_FEATURES_CTE}
SELECT row_id, timestamp, device_id, sensor_type, value, received_at, {FEATURE_LIST} FROM featured"""

MATERIALIZE_FEATURE_STORE = f"WITH {USABLE_CTE}, {STORE_FEATURES_CTE} SELECT * EXCLUDE (window_rows) FROM stored"

BACKFILL_FEATURE_RANGE = f"{MATERIALIZE_FEATURE_STORE} WHERE timestamp >= '2025-03-17' AND timestamp < '2025-03-24'"

REFRESH_FEATURE_STORE = f"""
WITH {USABLE_CTE}, {STORE_FEATURES_CTE}, second_load AS (SELECT * FROM usable WHERE received_at >= '2025-03-24')
SELECT * EXCLUDE (window_rows),
       CASE WHEN row_id IN (SELECT row_id FROM second_load) THEN 'inserted'
            WHEN EXISTS (SELECT 1 FROM second_load n WHERE n.device_id = s.device_id
                         AND date_trunc('second', n.timestamp) <= date_trunc('second', s.timestamp)) THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM stored s"""

FEATURES_AS_OF = f"""
WITH {USABLE_CTE}, {STORE_FEATURES_CTE},
    last_of_time AS (FROM stored QUALIFY row_id = max(row_id) OVER (PARTITION BY device_id, timestamp))
SELECT observation_id, o.device_id, o.timestamp, row_id, f.timestamp AS feature_time, {FEATURE_LIST}
FROM observations o ASOF LEFT JOIN last_of_time f ON o.device_id = f.device_id AND o.timestamp >= f.timestamp"""

DECLARED_FEATURE_TRANSFORMER = f"""
WITH {USABLE_CTE}
SELECT row_id, device_id, sensor_type, timestamp, count(*) OVER last_day AS rolling_count_24h,
       avg(value) OVER last_day AS rolling_mean_24h, stddev_samp(value) OVER last_day AS rolling_std_24h
FROM usable
WINDOW last_day AS (PARTITION BY device_id, sensor_type ORDER BY date_trunc('second', timestamp)
                    RANGE BETWEEN INTERVAL 86400 SECONDS PRECEDING AND CURRENT ROW)"""

PER_DEVICE_SERIES_FUNCTION = f"""
WITH RECURSIVE {USABLE_CTE},
    series AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp, row_id) AS place FROM usable),
    steps AS (
        SELECT place, row_id, device_id, timestamp, value AS smoothed FROM series WHERE place = 1
        UNION ALL
        SELECT n.place, n.row_id, n.device_id, n.timestamp, 0.1 * n.value + 0.9 * p.smoothed
        FROM steps p JOIN series n ON n.device_id = p.device_id AND n.place = p.place + 1)
SELECT * EXCLUDE (place) FROM steps"""

FEATURE_PROFILE_SKEW = f"""
WITH {common_sql.MODEL_FEATURES_CTE}, {STORE_FEATURES_CTE}
SELECT m.device_id, count(*) AS reading_rows, count(*) FILTER (m.window_rows <> s.window_rows) AS window_differs,
       count(*) FILTER (s.rolling_std_1h IS NULL) AS null_std_rows,
       max(abs(m.rolling_mean_1h - s.rolling_mean_1h)) AS max_mean_gap,
       max(abs(m.rolling_std_1h - coalesce(s.rolling_std_1h, 0))) AS max_std_gap,
       max(abs(m.deviation_from_baseline - s.deviation_from_baseline)) AS max_deviation_gap
FROM featured m JOIN stored s USING (row_id) GROUP BY ALL"""
