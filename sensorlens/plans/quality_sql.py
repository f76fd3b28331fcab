"""DuckDB reference queries for the jobs in :mod:`sensorlens.plans.quality`."""

from sensorlens.plans.common_sql import IS_BAD_VALUE, IS_USABLE, USABLE_CTE

# This query itself depends on the required columns, so rules 1 and 4 always report zero missing columns.
TABLE_CONTRACT_REPORT = f"""
WITH observations(rule_no, observed) AS (
    SELECT 1, 0::DOUBLE
    UNION ALL SELECT 2, count(*) FROM readings
    UNION ALL SELECT 3, count(*) FROM readings WHERE {IS_BAD_VALUE}
    UNION ALL SELECT 4, 0
    UNION ALL SELECT 5, avg(is_anomaly) FROM anomaly_labels
    UNION ALL SELECT 6, count(*) FROM anomaly_labels l
              WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.timestamp IS NOT DISTINCT FROM l.timestamp)),
    judged AS (
        SELECT *, coalesce(CASE rule_no WHEN 2 THEN observed BETWEEN 8000 AND 9500
                                        WHEN 5 THEN observed BETWEEN 0.004 AND 0.02
                                        ELSE observed = 0 END, false) AS passed
        FROM observations)
SELECT *, rule_no IS NOT DISTINCT FROM (SELECT min(rule_no) FROM judged WHERE NOT passed) AS first_breach FROM judged"""

DEVICE_CONTRACT_REPORT = f"""
WITH sent AS (
        SELECT device_id, count(*) AS n, count(*) FILTER {IS_BAD_VALUE} AS bad,
               min(timestamp) AS first_time, max(timestamp) AS last_time
        FROM readings GROUP BY ALL),
    judged AS (
        SELECT device_id, count(*) AS n, count(*) FILTER (is_anomaly = 1) AS ones, avg(is_anomaly) AS anomaly_rate
        FROM anomaly_labels GROUP BY ALL),
    named AS (SELECT device_id FROM sent UNION SELECT device_id FROM judged UNION SELECT device_id FROM devices)
SELECT device_id, device_id IN (SELECT device_id FROM devices) AS registered,
       coalesce(sent.n, 0) AS reading_rows, coalesce(bad, 0) AS bad_values, first_time, last_time,
       coalesce(judged.n, 0) AS label_rows, coalesce(ones, 0) AS anomalies, anomaly_rate,
       coalesce(anomaly_rate BETWEEN 0.004 AND 0.02, false) AS rate_in_band
FROM named LEFT JOIN sent USING (device_id) LEFT JOIN judged USING (device_id) WHERE device_id IS NOT NULL"""

QUARANTINE_READINGS = f"""
SELECT row_id, device_id, timestamp,
       CASE WHEN value IS NULL OR isnan(value) THEN 'missing_value' WHEN value < 0 THEN 'negative_value'
            WHEN isinf(value) THEN 'infinite_value' WHEN device_id IS NULL THEN 'missing_device'
            ELSE 'missing_timestamp' END AS reason
FROM readings WHERE ({IS_USABLE}) IS NOT TRUE"""

ORPHAN_LABELS = """
SELECT label_id, device_id, timestamp, is_anomaly,
       if(EXISTS (SELECT 1 FROM readings r WHERE r.timestamp IS NOT DISTINCT FROM l.timestamp),
          'unmatched_key', 'unknown_timestamp') AS reason
FROM anomaly_labels l
WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.device_id = l.device_id AND r.timestamp = l.timestamp)"""

REPEATED_KEYS_AUDIT = """
WITH sent AS (
        SELECT device_id, timestamp, count(*) AS n, count(DISTINCT value) FILTER (isfinite(value)) AS kinds
        FROM readings GROUP BY ALL),
    judged AS (
        SELECT device_id, timestamp, count(*) AS n, bool_or(is_anomaly = 0) AND bool_or(is_anomaly = 1) AS conflict
        FROM anomaly_labels GROUP BY ALL)
SELECT device_id, timestamp, coalesce(sent.n, 0) AS reading_rows, coalesce(judged.n, 0) AS label_rows,
       coalesce(kinds, 0) AS distinct_values, coalesce(conflict, false) AS labels_conflict,
       reading_rows * greatest(label_rows, 1) AS joined_rows
FROM sent FULL JOIN judged USING (device_id, timestamp)
WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND (sent.n > 1 OR judged.n > 1)"""

LATE_ARRIVAL_REPORT = f"""
WITH {USABLE_CTE}
SELECT device_id, count(*) AS reading_rows,
       count(*) FILTER (received_at > timestamp + INTERVAL 1 HOUR) AS late_rows,
       count(*) FILTER (received_at < timestamp) AS early_rows,
       count(*) FILTER (newest > timestamp) AS out_of_order_rows,
       max(epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS max_delay_seconds
FROM (SELECT *, max(timestamp) OVER (PARTITION BY device_id ORDER BY received_at, row_id) AS newest FROM usable)
GROUP BY ALL"""

# Exact counts, used to check the approximate distinct counts.
EXACT_KEY_CARDINALITY = """
SELECT coalesce(day, 'all') AS arrival_day, count(*) AS reading_rows, count(DISTINCT device_id) AS device_count,
       count(DISTINCT (device_id, timestamp)) AS key_count
FROM (SELECT *, strftime(received_at, '%Y-%m-%d') AS day FROM readings)
WHERE device_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ROLLUP (day)"""

UPSERT_READINGS = f"""
WITH {USABLE_CTE}
SELECT device_id, timestamp, row_id, sensor_type, value, received_at,
       count(*) OVER (PARTITION BY device_id, timestamp) AS merged_rows
FROM usable QUALIFY row_number() OVER (PARTITION BY device_id, timestamp ORDER BY received_at DESC, row_id DESC) = 1"""

MERGE_LABEL_REVISIONS = """
WITH changes AS (
    SELECT * FROM anomaly_labels WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND is_anomaly IN (0, 1)
    QUALIFY is_anomaly IS DISTINCT FROM
            lag(is_anomaly) OVER (PARTITION BY device_id, timestamp ORDER BY received_at, label_id))
SELECT device_id, timestamp, row_number() OVER arrival::INT AS revision, label_id, is_anomaly,
       received_at AS valid_from, lead(received_at) OVER arrival AS valid_to
FROM changes WINDOW arrival AS (PARTITION BY device_id, timestamp ORDER BY received_at, label_id)"""

LABELS_KNOWN_AT = f"""
SELECT label_id, timestamp, device_id, is_anomaly, valid_from AS received_at
FROM ({MERGE_LABEL_REVISIONS}) WHERE valid_from <= '2025-03-24'
QUALIFY revision = max(revision) OVER (PARTITION BY device_id, timestamp)"""
