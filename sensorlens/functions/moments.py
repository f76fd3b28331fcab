"""Mergeable summary statistics: count, mean and variance.

Summaries are only merged (Chan, Golub and LeVeque, 1979), never subtracted, so a stuck sensor keeps
zero variance and an outlier leaves no residual error once it drops out of the window.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Count, mean and population variance. Only summaries from :meth:`unpack` or :meth:`single` can be merged."""

    count: Column
    mean: Column
    variance: Column

    @classmethod
    def of(cls, value: Column, frame: WindowSpec | None = None) -> "Moments":
        """Compute the moments of the non-null values in a group or window frame."""
        aggregates = F.count(value), F.avg(value), F.var_pop(value)
        return cls(*(agg if frame is None else agg.over(frame) for agg in aggregates))

    @classmethod
    def single(cls, value: Column) -> "Moments":
        return cls(F.lit(1), value, F.lit(0.0))

    @classmethod
    def unpack(cls, name: str) -> "Moments":
        """Read a struct column created by :meth:`pack`. Null is treated as an empty summary."""
        return cls(
            *(
                F.expr(f"coalesce({name}.{field}, 0)")
                for field in ("count", "mean", "variance")
            )
        )

    def pack(self) -> Column:
        return F.struct(
            self.count.alias("count"),
            self.mean.alias("mean"),
            self.variance.alias("variance"),
        )

    def merge(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        divisor = F.greatest(count, F.lit(1))
        weight = self.count / divisor
        other_weight = other.count / divisor
        delta = other.mean - self.mean
        variance = (
            self.variance * weight
            + other.variance * other_weight
            + (delta * weight) * (delta * other_weight)
        )
        return Moments(count, self.mean + delta * other_weight, variance)

    @property
    def std(self) -> Column:
        """The sample standard deviation; null for fewer than two values."""
        return F.when(
            self.count > 1, F.sqrt(self.variance * self.count / (self.count - 1))
        )


def merge_over(rows: DataFrame, name: str, frame: WindowSpec) -> DataFrame:
    """Replace the packed summaries in column ``name`` with their cumulative merge over an expanding window.

    Means are centered on the first mean in the frame to keep the sums of squares small.
    """
    moments = Moments.unpack(name)
    row_mean = F.when(moments.count > 0, moments.mean)
    rows = rows.withColumn(
        "_origin", F.coalesce(F.first(row_mean, True).over(frame), row_mean)
    )
    delta = moments.mean - F.col("_origin")
    count = F.sum(moments.count).over(frame)
    mean_delta = F.try_divide(F.sum(moments.count * delta).over(frame), count)
    mean_square = F.try_divide(
        F.sum(moments.count * (moments.variance + delta * delta)).over(frame), count
    )
    merged = Moments(
        count,
        F.col("_origin") + mean_delta,
        F.greatest(mean_square - mean_delta * mean_delta, F.lit(0.0)),
    )
    return rows.withColumn(name, merged.pack()).drop("_origin")
