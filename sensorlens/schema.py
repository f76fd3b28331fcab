"""Input table schemas and the column names shared by all stages."""

READINGS_SCHEMA = {
    "row_id": "bigint",
    "timestamp": "timestamp_ntz",
    "device_id": "string",
    "sensor_type": "string",
    "value": "double",
    "received_at": "timestamp_ntz",
}
LABELS_SCHEMA = {
    "label_id": "bigint",
    "timestamp": "timestamp_ntz",
    "device_id": "string",
    "is_anomaly": "int",
    "received_at": "timestamp_ntz",
}
DEVICES_SCHEMA = {"device_id": "string", "rig_id": "bigint", "bearing_no": "int"}
DELIVERIES_SCHEMA = {
    "delivery_id": "bigint",
    "dataset_name": "string",
    "received_at": "timestamp_ntz",
    "min_rows": "bigint",
    "max_rows": "bigint",
    "readings_csv": "string",
    "labels_csv": "string",
}
REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "body": "string",
}
OBSERVATIONS_SCHEMA = {
    "observation_id": "bigint",
    "device_id": "string",
    "timestamp": "timestamp_ntz",
}
MODEL_VERSIONS_SCHEMA = {
    "model_uri": "string",
    "model_name": "string",
    "model_version": "string",
    "registered_at": "timestamp_ntz",
    "nodes": "array<struct<tree_no:int,node_no:int,feature:string,threshold:double,"
    "left_no:int,right_no:int,leaf_value:double>>",
}

# Required columns in source files.
READING_COLUMNS = ("timestamp", "device_id", "sensor_type", "value")
LABEL_COLUMNS = ("timestamp", "device_id", "is_anomaly")

# Model input columns, in feature vector order.
FEATURES = ("rms_value", "rolling_mean_1h", "rolling_std_1h", "deviation_from_baseline")

# Join key between labels and readings.
READING_KEY = ("device_id", "timestamp")
# Columns that identify a reading in output tables.
READING_ID = ("row_id", "device_id", "timestamp")
# Sort keys for event-time order within a device, and for arrival order.
TIME_ORDER = ("timestamp", "row_id")
ARRIVAL_ORDER = ("received_at", "row_id")
# Tie-breaker columns for labelled rows with equal scores.
TIE_BREAK = ("device_id", "timestamp", "row_id", "label_id")


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
