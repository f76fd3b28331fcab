"""DuckDB reference queries for the jobs in :mod:`sensorlens.plans.monitoring`."""

from sensorlens.plans.common_sql import (
    ALL_VERSIONS_FILTER,
    ANOMALY_FLAG_CTE,
    MODEL_FEATURES_CTE,
    LATEST_VERSION_FILTER,
    STORE_FEATURES_CTE,
    scored,
)
from sensorlens.schema import FEATURES

_SCORED_CTE = f"RECURSIVE {MODEL_FEATURES_CTE}, {scored('scored', 'featured')}"

# Requires the `scored` CTE.
EPISODE_STARTS_CTE = """
    openings AS (
        SELECT *, risk >= 0.5 AND (lag(risk) OVER series >= 0.5
                                   AND timestamp <= lag(timestamp) OVER series + INTERVAL 1 HOUR) IS NOT TRUE AS opens
        FROM scored WINDOW series AS (PARTITION BY device_id ORDER BY timestamp, row_id))"""

_EPISODE_MEMBERS_CTE = f"""{_SCORED_CTE}, {EPISODE_STARTS_CTE},
    members AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY device_id ORDER BY timestamp, row_id) AS episode
        FROM openings WHERE risk >= 0.5)"""

SCORE_READINGS = f"""
WITH {_SCORED_CTE}
SELECT row_id, device_id, timestamp, risk, if(risk >= 0.5, 'anomaly', 'normal') AS verdict FROM scored"""

TOP_RISK_FRACTION = f"""
WITH {_SCORED_CTE}
SELECT row_id, device_id, timestamp, risk,
       row_number() OVER (ORDER BY risk DESC, device_id, timestamp, row_id) AS queue_rank
FROM scored QUALIFY queue_rank <= greatest(1, count(*) OVER () // 10)"""

ALERT_EPISODES = f"""
WITH {_EPISODE_MEMBERS_CTE}
SELECT max(row_id) FILTER (opens) AS first_row_id, device_id, min(timestamp) AS start_time, max(timestamp) AS end_time,
       count(*) AS reading_rows, max(risk) AS peak_risk
FROM members GROUP BY device_id, episode"""

ALERT_LEAD_TIME = f"""
WITH {_EPISODE_MEMBERS_CTE}, {ANOMALY_FLAG_CTE},
    leads AS (
        SELECT row_id,
               (epoch_us(timestamp) - min(epoch_us(timestamp)) OVER (PARTITION BY device_id, episode)) / 1e6 AS lead
        FROM members)
SELECT device_id, count(*) AS anomalies, count(lead) AS warned,
       avg(lead) AS mean_lead_seconds, max(lead) AS max_lead_seconds
FROM judged LEFT JOIN leads USING (row_id) WHERE labelled GROUP BY ALL"""

DAILY_RIG_RISK = f"""
WITH {_SCORED_CTE}
SELECT rig_id, timestamp::DATE AS reading_date, count(DISTINCT device_id) AS device_count, count(*) AS reading_rows,
       count(*) FILTER (risk >= 0.5) AS flagged_rows, avg(risk) AS mean_risk, max(risk) AS peak_risk,
       first(device_id ORDER BY risk DESC, device_id) AS riskiest_device
FROM scored JOIN devices USING (device_id) WHERE rig_id IS NOT NULL GROUP BY ALL"""

VERSION_VERDICT_CHANGES = f"""
WITH {_SCORED_CTE}, {scored("newest", "featured", LATEST_VERSION_FILTER)}
SELECT s.device_id, count(*) AS reading_rows, count(*) FILTER (s.risk >= 0.5 AND n.risk >= 0.5) AS both_flag,
       count(*) FILTER (s.risk < 0.5 AND n.risk >= 0.5) AS newly_flagged,
       count(*) FILTER (s.risk >= 0.5 AND n.risk < 0.5) AS no_longer_flagged,
       max(abs(s.risk - n.risk)) AS max_risk_change
FROM scored s JOIN newest n USING (row_id) GROUP BY ALL"""

PROFILE_VERDICT_FLIPS = f"""
WITH {_SCORED_CTE}, {STORE_FEATURES_CTE},
    filled AS (SELECT * REPLACE (coalesce(rolling_std_1h, 0) AS rolling_std_1h) FROM stored),
    {scored("from_store", "filled")}
SELECT row_id, m.device_id, m.timestamp, m.risk AS model_risk, s.risk AS store_risk
FROM scored m JOIN from_store s USING (row_id) WHERE (m.risk >= 0.5) <> (s.risk >= 0.5)"""

# The risk scores per model version, used to check the approximate 90th percentile.
RISKS_BY_VERSION = f"""
WITH RECURSIVE {MODEL_FEATURES_CTE}, {scored("scored", "featured", ALL_VERSIONS_FILTER)}
SELECT model_version, list(risk) AS risks FROM scored GROUP BY ALL"""

# `known` is a coalition bitmask: bit i is set if feature i uses the reading's value rather than the mean. Each
# coalition's margin is added for the features it contains and subtracted for the rest, weighted by the fraction
# of permutations in which the feature completes or immediately follows that coalition (the Shapley weight).
_COALITION_FEATURES = ", ".join(
    f"if(known & {1 << i} > 0, {name}, (SELECT avg({name}) FROM featured)) AS {name}"
    for i, name in enumerate(FEATURES)
)
_SHAPLEY_VALUES = ", ".join(
    f"sum(if(known & {1 << i} > 0, shares[size], -shares[size + 1]) * margin) AS {name}_effect"
    for i, name in enumerate(("value", "mean", "std", "deviation"))
)

EXPLAIN_ALERTS = f"""
WITH {_SCORED_CTE},
    mixed AS (
        SELECT row_id, device_id, timestamp, known, {_COALITION_FEATURES} FROM scored, range(16) sets(known) WHERE risk >= 0.5),
    {scored("worths", "mixed")}
SELECT row_id, device_id, timestamp, max(risk) FILTER (known = 15) AS risk,
       max(margin) FILTER (known = 0) AS base_margin, {_SHAPLEY_VALUES}
FROM (SELECT *, ln(risk / (1 - risk)) AS margin, bit_count(known) AS size, [1 / 4, 1 / 12, 1 / 12, 1 / 4] AS shares
      FROM worths)
GROUP BY row_id, device_id, timestamp"""
