"""DuckDB reference queries for the jobs in :mod:`sensorlens.plans.labels`."""

from sensorlens.plans.common_sql import (
    FEATURE_NAMES_SUBQUERY,
    ANOMALY_FLAG_CTE,
    LABELLED_CTE,
    USABLE_CTE,
    unpivot_features_sql,
)

IS_OUTLIER = """
    min(value) OVER device < max(value) OVER device
    AND abs(value - avg(value) OVER device) > 3 * stddev_samp(value) OVER device"""
_POSITION_COLUMNS = """
    row_number() OVER (PARTITION BY device_id ORDER BY timestamp, row_id) - 1 AS i,
    count(*) OVER (PARTITION BY device_id) AS n"""
LIFE_STAGE_EXPR = "CASE WHEN 3 * i <= n - 1 THEN 'early' WHEN 3 * i <= 2 * (n - 1) THEN 'mid' ELSE 'late' END"

LABELLED_FEATURES = f"WITH {LABELLED_CTE} SELECT * FROM labelled"

SPLIT_SUMMARY = f"""
WITH {USABLE_CTE},
    joined AS (
        SELECT device_id, row_id, label_id, is_anomaly,
               CASE WHEN bearing_no IN (1, 2, 3) THEN 'train' WHEN bearing_no = 4 THEN 'test'
                    ELSE 'dropped' END AS split
        FROM usable LEFT JOIN devices USING (device_id) LEFT JOIN anomaly_labels USING (device_id, timestamp))
SELECT split, count(DISTINCT device_id) AS device_count, count(DISTINCT row_id) AS reading_rows,
       count(row_id) FILTER (label_id IS NULL) AS unlabelled_rows, count(row_id) AS row_count,
       count(*) FILTER (is_anomaly = 1) AS anomalies, anomalies / nullif(row_count, 0) AS anomaly_rate
FROM (SELECT unnest(['train', 'test', 'dropped']) AS split) LEFT JOIN joined USING (split) GROUP BY split"""

LIFE_STAGES = f"""
WITH {USABLE_CTE}
SELECT row_id, device_id, timestamp, i AS life_position, {LIFE_STAGE_EXPR} AS stage FROM (SELECT *, {_POSITION_COLUMNS} FROM usable)"""

ANOMALIES_OVER_LIFE = f"""
WITH {USABLE_CTE}, {ANOMALY_FLAG_CTE},
    tenths AS (
        SELECT life_tenth::INT AS life_tenth, count(row_id) AS reading_rows, count(*) FILTER (labelled) AS anomalies
        FROM range(1, 11) t(life_tenth) LEFT JOIN (SELECT *, {_POSITION_COLUMNS} FROM judged) ON life_tenth = 10 * i // n + 1
        GROUP BY ALL)
SELECT *, anomalies / nullif(reading_rows, 0) AS anomaly_rate,
       sum(anomalies) OVER (ORDER BY life_tenth) / nullif(sum(anomalies) OVER (), 0) AS cumulative_share
FROM tenths"""

LABEL_FEATURE_AFFINITY = f"""
WITH {LABELLED_CTE}
SELECT split, feature, avg(value) FILTER (is_anomaly = 0) AS mean_normal,
       avg(value) FILTER (is_anomaly = 1) AS mean_anomaly, stddev_samp(value) AS std_all,
       if(count(DISTINCT value) > 1 AND count(DISTINCT is_anomaly) > 1, corr(value, is_anomaly), NULL) AS correlation
FROM (SELECT unnest(['train', 'test']) AS split, feature FROM {FEATURE_NAMES_SUBQUERY})
LEFT JOIN {unpivot_features_sql("labelled")} USING (split, feature) GROUP BY ALL"""

CONTROL_CHART_LABELS = f"""
WITH {USABLE_CTE}
SELECT row_id, device_id, timestamp, ({IS_OUTLIER})::INT AS is_anomaly
FROM usable WINDOW device AS (PARTITION BY device_id)"""

LABEL_AGREEMENT = f"""
WITH {USABLE_CTE}, {ANOMALY_FLAG_CTE}
SELECT device_id, count(*) FILTER (flagged AND labelled) AS both_rows,
       count(*) FILTER (flagged AND NOT labelled) AS chart_only,
       count(*) FILTER (NOT flagged AND labelled) AS label_only,
       count(*) FILTER (NOT flagged AND NOT labelled) AS neither_rows
FROM (SELECT *, {IS_OUTLIER} AS flagged FROM judged WINDOW device AS (PARTITION BY device_id)) GROUP BY ALL"""

TRIMMED_CONTROL_LIMITS = f"""
WITH RECURSIVE {USABLE_CTE},
    steps AS (
        SELECT device_id, count(*) AS reading_rows, list(value) AS kept, 0 AS rounds FROM usable GROUP BY device_id
        UNION ALL
        SELECT device_id, reading_rows, inside, rounds + 1
        FROM (SELECT *, [v FOR v IN kept IF abs(v - mean) <= 3 * std] AS inside
              FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS std FROM steps
                    WHERE list_min(kept) < list_max(kept)))
        WHERE len(inside) < len(kept))
SELECT device_id, reading_rows, len(kept) AS kept_rows, rounds, list_avg(kept) AS healthy_mean,
       coalesce(list_stddev_samp(kept), 0) AS healthy_std, healthy_mean + 3 * healthy_std AS upper_limit
FROM steps QUALIFY rounds = max(rounds) OVER (PARTITION BY device_id)"""
