"""DuckDB reference queries for the jobs in :mod:`sensorlens.plans.ingestion`."""

from sensorlens.plans.common_sql import parse_number_sql, parse_timestamp_sql
from sensorlens.schema import LABEL_COLUMNS, READING_COLUMNS


def _build_file_ctes(asset: str, columns: tuple[str, ...]) -> str:
    """Build the CTEs that parse an asset's CSV text into ``<asset>_headers`` and ``<asset>_lines``."""
    select_list = ", ".join(
        f"fields[list_position(header, '{name}')] AS {name}" for name in columns
    )
    return f"""
    {asset}_split AS (
        SELECT delivery_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
        FROM (SELECT delivery_id,
                     [line FOR line IN
                          regexp_split_to_array(regexp_replace({asset}_csv, '^' || chr(65279), ''), '\\r?\\n')
                      IF line <> ''] AS lines
              FROM deliveries)),
    {asset}_fields AS (
        SELECT delivery_id, line_no,
               [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM {asset}_split),
    {asset}_headers AS (
        SELECT delivery_id, coalesce(fields, []) AS header, {list(columns)} AS required
        FROM deliveries LEFT JOIN (SELECT * FROM {asset}_fields WHERE line_no = 0) USING (delivery_id)),
    {asset}_lines AS (
        SELECT delivery_id, line_no::INT AS line_no, {select_list}
        FROM {asset}_fields JOIN {asset}_headers USING (delivery_id) WHERE line_no > 0)"""


_FILES_CTE = f"""{_build_file_ctes("readings", READING_COLUMNS)}, {_build_file_ctes("labels", LABEL_COLUMNS)},
    typed_readings AS (
        SELECT delivery_id, line_no, {parse_timestamp_sql("timestamp")} AS timestamp, device_id, sensor_type,
               {parse_number_sql("value")} AS value
        FROM readings_lines)"""

DELIVERY_GATE_CTE = f"""{_FILES_CTE},
    measured AS (
        SELECT d.delivery_id, dataset_name, received_at, min_rows, max_rows,
               (SELECT list_has_all(header, required) FROM readings_headers
                WHERE delivery_id = d.delivery_id) AS rule_1,
               (SELECT list_has_all(header, required) FROM labels_headers WHERE delivery_id = d.delivery_id) AS rule_4,
               (SELECT count(*) FROM readings_lines WHERE delivery_id = d.delivery_id) AS sensor_rows,
               (SELECT count(*) FROM labels_lines WHERE delivery_id = d.delivery_id) AS label_rows,
               (SELECT count(*) FROM typed_readings
                WHERE delivery_id = d.delivery_id AND (value IS NULL OR value < 0)) AS bad_values,
               (SELECT avg({parse_number_sql("is_anomaly")}) FROM labels_lines WHERE delivery_id = d.delivery_id) AS rate,
               d.delivery_id IN (SELECT delivery_id FROM (SELECT delivery_id, timestamp FROM labels_lines
                                 EXCEPT SELECT delivery_id, timestamp FROM readings_lines)) AS has_orphans
        FROM deliveries d),
    gated AS (
        SELECT *, CASE WHEN NOT rule_1 THEN 1
                       WHEN sensor_rows NOT BETWEEN coalesce(min_rows, 8000) AND coalesce(max_rows, 9500) THEN 2
                       WHEN bad_values > 0 THEN 3
                       WHEN NOT rule_4 THEN 4
                       WHEN rate IS NULL OR rate NOT BETWEEN 0.004 AND 0.02 THEN 5
                       WHEN has_orphans THEN 6 END AS failed_rule
        FROM measured),
    versions AS (
        SELECT *,
               row_number() OVER (PARTITION BY dataset_name ORDER BY received_at, delivery_id)::INT AS dataset_version
        FROM gated WHERE failed_rule IS NULL)"""

# `detail` is omitted because it is free-form text.
GATE_VERDICTS = f"""
WITH {DELIVERY_GATE_CTE}
SELECT delivery_id, failed_rule IS NULL AS passed, failed_rule, sensor_rows, label_rows FROM gated"""

MISSING_COLUMNS_REPORT = f"""
WITH {_FILES_CTE},
    headers AS (SELECT 'readings' AS asset, * FROM readings_headers UNION ALL SELECT 'labels', * FROM labels_headers),
    present AS (SELECT delivery_id, asset, unnest(header) AS column_name FROM headers),
    wanted AS (SELECT delivery_id, asset, unnest(required) AS column_name FROM headers)
SELECT *, 'missing' AS finding FROM (FROM wanted EXCEPT FROM present)
UNION ALL
SELECT *, 'extra' FROM (FROM present EXCEPT FROM wanted) WHERE column_name IS NOT NULL"""

INGEST_READINGS_CSV = f"WITH {_FILES_CTE} SELECT * FROM typed_readings"

INGEST_LABELS_CSV = f"""
WITH {_FILES_CTE}
SELECT delivery_id, line_no, {parse_timestamp_sql("timestamp")} AS timestamp, device_id,
       CASE {parse_number_sql("is_anomaly")} WHEN 0 THEN 0 WHEN 1 THEN 1 END AS is_anomaly
FROM labels_lines"""

# `location` is omitted because it varies between runs.
DATASET_REGISTER = f"""
WITH {DELIVERY_GATE_CTE}
SELECT dataset_name, dataset_version, unnest(['readings', 'labels']) AS asset, delivery_id,
       unnest([sensor_rows, label_rows]) AS row_count
FROM versions"""

READ_PINNED_DATASET = f"""
WITH {DELIVERY_GATE_CTE}
SELECT dataset_name, line_no, timestamp, device_id, sensor_type, value
FROM versions JOIN typed_readings USING (delivery_id) WHERE dataset_version = 1"""

DATASET_VERSION_DIFF = f"""
WITH {DELIVERY_GATE_CTE},
    keyed AS (
        SELECT dataset_name, dataset_version, device_id, timestamp, arg_max(value, line_no) AS value
        FROM versions JOIN typed_readings USING (delivery_id)
        WHERE device_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
    paired AS (
        SELECT dataset_name, dataset_version, newer.value AS new_value, older.value AS old_value
        FROM keyed newer FULL JOIN (SELECT * REPLACE (dataset_version + 1 AS dataset_version) FROM keyed) older
             USING (dataset_name, dataset_version, device_id, timestamp))
SELECT dataset_name, dataset_version,
       count(new_value) FILTER (old_value IS NULL) AS added, count(old_value) FILTER (new_value IS NULL) AS removed,
       count(*) FILTER (new_value <> old_value) AS changed, count(*) FILTER (new_value = old_value) AS unchanged
FROM versions LEFT JOIN paired USING (dataset_name, dataset_version) WHERE dataset_version > 1 GROUP BY ALL"""
