"""DuckDB CTEs shared by the jobs' reference queries.

They favour clarity over performance, for example by expressing a window as a self-join.
"""

IS_USABLE = (
    "device_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(value) AND value >= 0"
)
IS_BAD_VALUE = "(value IS NULL OR isnan(value) OR value < 0)"
FEATURE_LIST = "rms_value, rolling_mean_1h, rolling_std_1h, deviation_from_baseline"
TIE_BREAK_COLUMNS = "device_id, timestamp, row_id, label_id"

USABLE_CTE = f"usable AS (SELECT * FROM readings WHERE {IS_USABLE})"


def parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' THEN try_cast({expr} AS TIMESTAMP) END"


def parse_number_sql(expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?inf"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def build_model_features_cte(source: str) -> str:
    """Build the ``featured`` CTE, which adds the model features to each row of ``source``."""
    return f"""
    last_hour AS (
        SELECT a.row_id, count(*) AS window_rows, avg(b.value) AS rolling_mean_1h,
               coalesce(stddev_samp(b.value), 0) AS rolling_std_1h
        FROM {source} a JOIN {source} b
          ON a.device_id = b.device_id AND b.timestamp > a.timestamp - INTERVAL 1 HOUR
         AND b.timestamp <= a.timestamp AND (b.timestamp < a.timestamp OR b.row_id <= a.row_id)
        GROUP BY a.row_id),
    featured AS (
        SELECT *, value AS rms_value,
               value - avg(value) OVER (PARTITION BY device_id ORDER BY timestamp, row_id)
                   AS deviation_from_baseline
        FROM {source} JOIN last_hour USING (row_id))"""


MODEL_FEATURES_CTE = f"{USABLE_CTE}, {build_model_features_cte('usable')}"

# Requires the `usable` CTE.
STORE_FEATURES_CTE = """
    stored AS (
        SELECT row_id, device_id, timestamp, value AS rms_value,
               avg(value) OVER last_hour AS rolling_mean_1h,
               stddev_samp(value) OVER last_hour AS rolling_std_1h,
               value - avg(value) OVER (PARTITION BY device_id ORDER BY date_trunc('second', timestamp))
                   AS deviation_from_baseline,
               count(*) OVER last_hour AS window_rows
        FROM usable
        WINDOW last_hour AS (PARTITION BY device_id ORDER BY date_trunc('second', timestamp)
                             RANGE BETWEEN INTERVAL 3600 SECONDS PRECEDING AND CURRENT ROW))"""

LABELLED_CTE = f"""{MODEL_FEATURES_CTE},
    labelled AS (
        SELECT row_id, label_id, device_id, timestamp, {FEATURE_LIST},
               CASE WHEN is_anomaly = 1 THEN 1 ELSE 0 END AS is_anomaly,
               CASE WHEN bearing_no = 4 THEN 'test' ELSE 'train' END AS split
        FROM featured JOIN devices USING (device_id) LEFT JOIN anomaly_labels USING (device_id, timestamp)
        WHERE bearing_no IN (1, 2, 3, 4)),
    holdout AS (SELECT * FROM labelled WHERE split = 'test')"""

# Requires the `usable` CTE.
ANOMALY_FLAG_CTE = """
    judged AS (
        SELECT *, EXISTS (SELECT 1 FROM anomaly_labels l WHERE l.device_id = u.device_id
                          AND l.timestamp = u.timestamp AND l.is_anomaly = 1) AS labelled
        FROM usable u)"""

SERVING_MODEL_FILTER = "model_uri = 'bearing_risk/3'"
ALL_VERSIONS_FILTER = "model_name = 'bearing_risk'"
LATEST_VERSION_SUBQUERY = (
    f"(SELECT max(model_version::INT) FROM model_versions WHERE {ALL_VERSIONS_FILTER})"
)
LATEST_VERSION_FILTER = (
    f"{ALL_VERSIONS_FILTER} AND model_version::INT = {LATEST_VERSION_SUBQUERY}"
)


def scored(cte_name: str, source: str, model_filter: str = SERVING_MODEL_FILTER) -> str:
    """Build the CTE ``cte_name``, which computes ``risk`` per source row and matching model by tree traversal."""
    feature_cases = " ".join(
        f"WHEN '{feature}' THEN {feature}" for feature in FEATURE_LIST.split(", ")
    )
    return f"""
    {cte_name}_rows AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {source}),
    {cte_name}_nodes AS MATERIALIZED (
        SELECT model_name, model_version::INT AS model_version, unnest(nodes, recursive := true)
        FROM model_versions WHERE {model_filter}),
    {cte_name}_walk AS (
        SELECT row_no, {FEATURE_LIST}, n.* FROM {cte_name}_rows JOIN {cte_name}_nodes n ON n.node_no = 0
        UNION ALL
        SELECT row_no, {FEATURE_LIST}, n.*
        FROM {cte_name}_walk w JOIN {cte_name}_nodes n
          ON n.model_name = w.model_name AND n.model_version = w.model_version AND n.tree_no = w.tree_no
         AND n.node_no = if(CASE w.feature {feature_cases} END <= w.threshold, w.left_no, w.right_no)
        WHERE w.feature IS NOT NULL),
    {cte_name} AS (
        SELECT * EXCLUDE (row_no) FROM {cte_name}_rows JOIN (
            SELECT row_no, model_name, model_version, 1 / (1 + exp(-sum(leaf_value))) AS risk
            FROM {cte_name}_walk WHERE feature IS NULL GROUP BY ALL) USING (row_no))"""


def recalls(source: str, group_by: str) -> str:
    """Build the ``recalls`` CTE, with per-group counts and recall in the top 10% of rows by risk."""
    return f"""
    recalls AS (
        SELECT {group_by}, count(*) AS row_count, sum(is_anomaly)::BIGINT AS anomalies,
               count(*) FILTER (in_top) AS inspected, count(*) FILTER (in_top AND is_anomaly = 1) AS caught,
               coalesce(caught / nullif(anomalies, 0), 0) AS recall
        FROM (SELECT *, row_number() OVER (PARTITION BY {group_by} ORDER BY risk DESC, {TIE_BREAK_COLUMNS})
                        <= greatest(1, count(*) OVER (PARTITION BY {group_by}) // 10) AS in_top
              FROM {source})
        GROUP BY {group_by})"""


def unpivot_features_sql(source: str) -> str:
    """Build a subquery that unpivots the feature columns of ``source`` into ``feature`` and ``value``."""
    return f"(UNPIVOT {source} ON {FEATURE_LIST} INTO NAME feature VALUE value)"


FEATURE_NAMES_SUBQUERY = (
    f"(SELECT unnest(string_split('{FEATURE_LIST}', ', ')) AS feature)"
)
