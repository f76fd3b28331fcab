"""Column expressions for ratios and inspection budgets."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def row_budget(row_count: Column, fraction: float) -> Column:
    """Compute ``max(1, floor(row_count * fraction))`` with integer arithmetic, so 29% of 100 rows is 29, not 28."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    scaled = row_count.cast("bigint") * ratio.numerator
    return F.greatest(
        F.call_function("div", scaled, F.lit(ratio.denominator)), F.lit(1)
    )
