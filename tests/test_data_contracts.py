import pytest

from sensorlens.operators.contracts import (
    ContractViolation,
    check_tables,
    enforce_contracts,
)
from sensorlens.plans.ingestion import contract_gate
from tests.rows import collect_sorted_tuples

TIMESTAMP_EXPR = (
    "TIMESTAMP_NTZ '2024-01-01 00:00:00' + INTERVAL 10 MINUTES * id AS timestamp"
)


def readings(spark, rows: int = 8624, first_value: str = "0.1"):
    value_expr = f"if(id = 0, double({first_value}), 0.1D) AS value"
    return spark.range(rows).selectExpr(
        value_expr,
        TIMESTAMP_EXPR,
        "'A' AS device_id",
        "'vibration' AS sensor_type",
        "id AS extra",
    )


def labels(spark, anomalies: int = 8, rows: int = 1000):
    """Build labels for a device with no readings, which the contracts allow."""
    return spark.range(rows).selectExpr(
        TIMESTAMP_EXPR, "'B' AS device_id", f"int(id < {anomalies}) AS is_anomaly"
    )


def get_failed_rules(readings_df, labels_df) -> list[int]:
    return [
        rule
        for (rule,) in collect_sorted_tuples(
            check_tables(readings_df, labels_df).where("NOT passed"), "rule_no"
        )
    ]


@pytest.mark.parametrize(
    ("rows", "failed"), [(7999, [2]), (8000, []), (9500, []), (9501, [2])]
)
def test_row_count_bounds_are_inclusive(spark, rows, failed):
    assert get_failed_rules(readings(spark, rows), labels(spark)) == failed


@pytest.mark.parametrize(
    ("value", "failed"),
    [("0", []), ("'inf'", []), ("NULL", [3]), ("'NaN'", [3]), ("-0.01", [3])],
)
def test_rejects_null_nan_and_negative_values(spark, value, failed):
    assert get_failed_rules(readings(spark, first_value=value), labels(spark)) == failed


@pytest.mark.parametrize(
    ("anomalies", "failed"), [(3, [5]), (4, []), (20, []), (21, [5])]
)
def test_anomaly_rate_bounds_are_inclusive(spark, anomalies, failed):
    assert get_failed_rules(readings(spark), labels(spark, anomalies)) == failed


def test_rejects_empty_and_orphaned_labels(spark):
    assert get_failed_rules(readings(spark), labels(spark, rows=0)) == [5]
    assert get_failed_rules(readings(spark), labels(spark, 80, rows=8625)) == [6]


def test_every_rule_is_evaluated_despite_missing_columns(spark):
    assert get_failed_rules(readings(spark).drop("sensor_type"), labels(spark)) == [1]
    assert get_failed_rules(
        readings(spark).drop("value", "timestamp"), labels(spark).drop("is_anomaly")
    ) == [1, 3, 4, 5, 6]


def test_enforce_contracts_raises_for_first_violation_only(spark):
    enforce_contracts(readings(spark), labels(spark))
    with pytest.raises(ContractViolation, match="anomaly rate is 0.12"):
        enforce_contracts(readings(spark), labels(spark, 120))
    with pytest.raises(
        ContractViolation, match="rule 1: readings lack the columns sensor_type"
    ):
        enforce_contracts(readings(spark).drop("sensor_type"), labels(spark, 120))


def test_each_rejected_delivery_has_failure_detail(spark, odd_data):
    result_df = (
        contract_gate(spark, odd_data)
        .selectExpr("failed_rule", "detail IS NOT NULL AS explained")
        .distinct()
    )
    assert collect_sorted_tuples(result_df) == [
        (None, False),
        *((rule, True) for rule in range(1, 7)),
    ]
