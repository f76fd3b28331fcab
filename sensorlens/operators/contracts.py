"""The six data contracts that readings and labels must satisfy before downstream processing.

1. The readings have all four required columns.
2. The reading count is within the expected range.
3. No value is null, NaN or negative.
4. The labels have all three required columns.
5. The anomaly rate is defined and within the expected range.
6. Every label's timestamp exists in the readings, regardless of device.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.parsing import parse_number
from sensorlens.functions.predicates import is_in_range, is_bad_value
from sensorlens.schema import LABEL_COLUMNS, READING_COLUMNS
from sensorlens.sources.deliveries import Deliveries

log = logging.getLogger(__name__)

# Default inclusive ranges for the reading count per dataset and the fraction of anomalous labels.
ROW_COUNT_RANGE = (8000, 9500)
ANOMALY_RATE_RANGE = (0.004, 0.02)

VERDICT_COLUMNS = (
    "delivery_id",
    "passed",
    "failed_rule",
    "sensor_rows",
    "label_rows",
    "detail",
)

_COUNT_COLUMNS = ("sensor_rows", "bad_values", "label_rows", "orphan_labels")


class ContractViolation(Exception):
    """Raised when data violates a contract."""


@dataclass(frozen=True)
class _ContractRule:
    observed: Column
    passed: Column
    breach: Column


def validate_deliveries(
    deliveries: Deliveries, rate_range: tuple[float, float] = ANOMALY_RATE_RANGE
) -> DataFrame:
    """Return each upload with ``passed``, the first ``failed_rule``, its ``detail`` and both row counts.

    Timestamps are compared as raw strings, so labels in a different timestamp format count as orphans.
    """
    readings = deliveries.readings
    labels = deliveries.labels
    metrics = _compute_contract_metrics(
        readings.lines.withColumn("value", parse_number(F.col("value"))),
        labels.lines.withColumn("is_anomaly", parse_number(F.col("is_anomaly"))),
        ["delivery_id"],
    )
    observed = (
        deliveries.uploads.join(metrics, "delivery_id", "left")
        .join(
            readings.headers.withColumnRenamed("header", "reading_columns"),
            "delivery_id",
            "left",
        )
        .join(
            labels.headers.withColumnRenamed("header", "label_columns"),
            "delivery_id",
            "left",
        )
        .fillna(0, list(_COUNT_COLUMNS))
    )
    row_count_range = F.coalesce("min_rows", F.lit(ROW_COUNT_RANGE[0])), F.coalesce(
        "max_rows", F.lit(ROW_COUNT_RANGE[1])
    )
    rules = _rules(row_count_range, rate_range)
    failed_rule = F.coalesce(
        *(F.when(~rule.passed, rule_no) for rule_no, rule in rules.items())
    )
    return observed.select(
        *deliveries.uploads.columns,
        failed_rule.isNull().alias("passed"),
        failed_rule.alias("failed_rule"),
        "sensor_rows",
        "label_rows",
        F.coalesce(
            *(F.when(~rule.passed, rule.breach) for rule in rules.values())
        ).alias("detail"),
    )


def log_verdicts(verdicts: DataFrame) -> DataFrame:
    """Log row counts for passing deliveries and one line per failed rule, then return ``verdicts`` unchanged."""
    if log.isEnabledFor(logging.INFO):
        by_rule = verdicts.groupBy(F.coalesce("failed_rule", F.lit(0))).agg(
            F.count("*"),
            F.sum("sensor_rows"),
            F.sum("label_rows"),
            F.min(F.struct("delivery_id", "detail")),
        )
        for (
            rule_no,
            num_deliveries,
            num_readings,
            num_labels,
            (first_id, detail),
        ) in sorted(by_rule.collect()):
            if rule_no:
                log.info(
                    "rule %d rejected %d deliveries; the first is %d: %s",
                    rule_no,
                    num_deliveries,
                    first_id,
                    detail,
                )
            else:
                log.info(
                    "%d deliveries passed, with %d readings and %d labels",
                    num_deliveries,
                    num_readings,
                    num_labels,
                )
    return verdicts


def check_tables(
    readings: DataFrame,
    labels: DataFrame,
    row_count_range: tuple[int, int] = ROW_COUNT_RANGE,
    rate_range: tuple[float, float] = ANOMALY_RATE_RANGE,
) -> DataFrame:
    """Evaluate all rules and return one row per rule with its ``observed`` value. Missing columns are treated as null."""

    def add_missing_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
        return df.withColumns(
            {name: F.lit(None) for name in required if name not in df.columns}
        )

    observed = _compute_contract_metrics(
        add_missing_columns(readings, READING_COLUMNS),
        add_missing_columns(labels, LABEL_COLUMNS),
        [],
    ).withColumns(
        {
            "reading_columns": F.lit(readings.columns),
            "label_columns": F.lit(labels.columns),
        }
    )
    rules = _rules((F.lit(row_count_range[0]), F.lit(row_count_range[1])), rate_range)
    first_failed = F.coalesce(
        *(F.when(~rule.passed, rule_no) for rule_no, rule in rules.items())
    )
    rule_results = [
        F.struct(
            F.lit(rule_no).alias("rule_no"),
            rule.observed.cast("double").alias("observed"),
            rule.passed.alias("passed"),
            F.col("first_failed").eqNullSafe(rule_no).alias("first_breach"),
            F.when(~rule.passed, rule.breach).alias("detail"),
        )
        for rule_no, rule in rules.items()
    ]
    return (
        observed.fillna(0, list(_COUNT_COLUMNS))
        .withColumn("first_failed", first_failed)
        .select(F.inline(F.array(*rule_results)))
    )


def enforce_contracts(
    readings: DataFrame,
    labels: DataFrame,
    row_count_range: tuple[int, int] = ROW_COUNT_RANGE,
    rate_range: tuple[float, float] = ANOMALY_RATE_RANGE,
) -> None:
    """Raise :class:`ContractViolation` for the first rule that the two tables violate."""
    if (
        violation := check_tables(readings, labels, row_count_range, rate_range)
        .where("first_breach")
        .first()
    ):
        raise ContractViolation(f"rule {violation.rule_no}: {violation.detail}")


def find_column_mismatches(deliveries: Deliveries) -> DataFrame:
    """Return the missing required columns and the extra columns in each file."""

    def compare_headers(
        asset: str, headers: DataFrame, required: Sequence[str]
    ) -> DataFrame:
        extra = F.array_except(F.array_compact("header"), F.lit(list(required)))
        mismatches = F.create_map(
            F.lit("missing"),
            _missing_columns("header", required),
            F.lit("extra"),
            extra,
        )
        return headers.select(
            "delivery_id", F.explode(mismatches).alias("finding", "names")
        ).select(
            "delivery_id",
            F.lit(asset).alias("asset"),
            F.explode("names").alias("column_name"),
            "finding",
        )

    return compare_headers(
        "readings", deliveries.readings.headers, READING_COLUMNS
    ).union(compare_headers("labels", deliveries.labels.headers, LABEL_COLUMNS))


def _compute_contract_metrics(
    readings: DataFrame, labels: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the metrics that the rules check, in a single pass over each input.

    Both inputs are aggregated by timestamp, which detects orphan labels without a join. Partial
    aggregation also reduces a heavily skewed timestamp to one row per task before the shuffle.
    """
    combined = readings.select(
        *keys, "timestamp", is_bad_value(F.col("value")).alias("is_bad")
    ).unionByName(
        labels.select(
            *keys,
            "timestamp",
            F.lit(True).alias("is_label"),
            F.col("is_anomaly").cast("double"),
        ),
        allowMissingColumns=True,
    )
    per_timestamp = combined.groupBy(*keys, "timestamp").agg(
        F.count("is_bad").alias("sensor_rows"),
        F.count_if("is_bad").alias("bad_values"),
        F.count("is_label").alias("label_rows"),
        F.count("is_anomaly").alias("judgements"),
        F.sum("is_anomaly").alias("anomalies"),
    )
    return per_timestamp.groupBy(*keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("sensor_rows", "bad_values", "label_rows")
        ),
        F.try_divide(F.sum("anomalies"), F.sum("judgements")).alias("anomaly_rate"),
        F.sum(F.when(F.col("sensor_rows") == 0, F.col("label_rows"))).alias(
            "orphan_labels"
        ),
    )


def _missing_columns(header_col: str, required: Sequence[str]) -> Column:
    required_array = F.lit(list(required))
    return F.coalesce(F.array_except(required_array, header_col), required_array)


def _rules(
    row_count_range: tuple[Column, Column], rate_range: tuple[float, float]
) -> dict[int, _ContractRule]:
    def require_columns(
        asset: str, header_col: str, required: Sequence[str]
    ) -> _ContractRule:
        missing = _missing_columns(header_col, required)
        message = F.concat(
            F.lit(f"{asset} lack the columns "), F.array_join(missing, ", ")
        )
        return _ContractRule(F.array_size(missing), F.array_size(missing) == 0, message)

    def require_zero(count_col: str, message: str) -> _ContractRule:
        return _ContractRule(
            F.col(count_col), F.col(count_col) == 0, F.format_string(message, count_col)
        )

    row_count = F.col("sensor_rows")
    rate = F.col("anomaly_rate")
    rate_text = F.coalesce(F.round(rate, 6).cast("string"), F.lit("undefined"))
    low, high = rate_range
    return {
        1: require_columns("readings", "reading_columns", READING_COLUMNS),
        2: _ContractRule(
            row_count,
            row_count.between(*row_count_range),
            F.format_string(
                "%d readings, expected %d to %d", row_count, *row_count_range
            ),
        ),
        3: require_zero("bad_values", "%d values are missing, negative or not numbers"),
        4: require_columns("labels", "label_columns", LABEL_COLUMNS),
        5: _ContractRule(
            rate,
            is_in_range(rate, rate_range),
            F.format_string(f"anomaly rate is %s, expected {low} to {high}", rate_text),
        ),
        6: require_zero(
            "orphan_labels", "%d labels have a timestamp that no reading has"
        ),
    }
