"""Reference SQL for :mod:`sensorlens.plans.training`. SQL can only verify the rows used to fit the models."""

from sensorlens.plans.common_sql import IS_USABLE
from sensorlens.plans.ingestion_sql import DELIVERY_GATE_CTE, INGEST_LABELS_CSV

PINNED_TRAINING_COUNTS = f"""
WITH {DELIVERY_GATE_CTE}, pinned AS (SELECT delivery_id FROM versions WHERE dataset_version = 1)
SELECT (SELECT count(*) FROM pinned) AS datasets,
       count(*) FILTER (bearing_no IN (1, 2, 3)) AS train_rows,
       count(*) FILTER (bearing_no IN (1, 2, 3) AND is_anomaly = 1) AS train_anomalies,
       count(*) FILTER (bearing_no = 4) AS test_rows,
       count(*) FILTER (bearing_no = 4 AND is_anomaly = 1) AS test_anomaly_count
FROM pinned JOIN typed_readings USING (delivery_id) JOIN devices USING (device_id)
LEFT JOIN ({INGEST_LABELS_CSV}) USING (delivery_id, device_id, timestamp)
WHERE {IS_USABLE}"""
