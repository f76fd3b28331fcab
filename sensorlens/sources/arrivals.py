"""Helpers to split a landed table into simulated loads by arrival time and detect dates with new rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.times import time_literal


def arrival_period_filters(df: DataFrame, num_periods: int) -> list[Column]:
    """Return filters for up to ``num_periods`` consecutive, equal-length ranges of ``received_at``.

    The first and last ranges are open-ended, so every row of any table matches exactly one filter.
    """
    received_at = F.col("received_at")
    first, last = df.agg(F.min(received_at), F.max(received_at)).first()
    cutoffs = (
        []
        if first == last
        else sorted(
            {first + (last - first) * i / num_periods for i in range(1, num_periods)}
        )
    )
    lower_bounds = [
        F.lit(True),
        *(received_at >= time_literal(cutoff) for cutoff in cutoffs),
    ]
    upper_bounds = [
        *(received_at < time_literal(cutoff) for cutoff in cutoffs),
        F.lit(True),
    ]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]


def count_arrivals_per_day(df: DataFrame) -> dict[str, int]:
    """Return row counts by arrival date. There is only one entry per date, so the result is safe to collect."""
    return dict(df.groupBy(_arrival_day()).count().collect())


def filter_changed_days(
    df: DataFrame, counts: Mapping[str, int], previous_counts: Mapping[str, int]
) -> DataFrame:
    """Filter to arrival dates whose row count changed. For an append-only table, this includes every new row."""
    return df.where(
        _arrival_day().isin(
            [day for day in counts if counts[day] != previous_counts.get(day)]
        )
    )


def _arrival_day() -> Column:
    return F.col("received_at").cast("date").cast("string")
