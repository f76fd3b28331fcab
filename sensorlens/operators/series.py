"""Apply user-defined series-to-series functions to each device's readings."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from sensorlens.operators.shards import IS_OVERLAP, SHARD, Shards
from sensorlens.schema import TIME_ORDER

Summary = Sequence[float]


class SeriesFunction(ABC):
    """A series function that can resume from a compact, mergeable summary of the preceding values.

    This lets one long series be split across tasks. Values are sorted and indexed by timestamp.
    """

    @abstractmethod
    def apply(self, values: pd.Series, prior_summary: Summary | None) -> pd.Series:
        """Return one result per value. ``prior_summary`` covers all preceding values, if there are any."""

    @abstractmethod
    def summarize(self, values: pd.Series) -> Summary:
        """Return the summary of this segment that is needed to process subsequent values."""

    @abstractmethod
    def merge(self, earlier: Summary, later: Summary) -> Summary:
        """Merge the summaries of two adjacent segments."""


@dataclass(frozen=True)
class ExponentialSmoothing(SeriesFunction):
    """Exponentially weighted moving average with smoothing factor ``alpha``, initialized to the first value.

    A segment's summary holds its first value, its final level when smoothed in isolation, and the decay
    factor applied to the initial level over the segment.
    """

    alpha: float = 0.1

    def apply(self, values: pd.Series, prior_summary: Summary | None) -> pd.Series:
        initial_level = values.iloc[0] if prior_summary is None else prior_summary[1]
        return (
            pd.Series(np.append(initial_level, values))
            .ewm(alpha=self.alpha, adjust=False)
            .mean()
            .iloc[1:]
        )

    def summarize(self, values: pd.Series) -> Summary:
        return (
            values.iloc[0],
            self.apply(values, None).iloc[-1],
            (1 - self.alpha) ** len(values),
        )

    def merge(self, earlier: Summary, later: Summary) -> Summary:
        (first, level, decay), (next_first, next_level, next_decay) = earlier, later
        return first, next_level + (level - next_first) * next_decay, decay * next_decay


@dataclass(frozen=True)
class WithRunningMean(SeriesFunction):
    """An element-wise function of the values and their running mean. Defaults to the deviation from that mean."""

    function: Callable[[pd.Series, pd.Series], pd.Series] = pd.Series.sub

    def apply(self, values: pd.Series, prior_summary: Summary | None) -> pd.Series:
        count, total = prior_summary or (0, 0.0)
        return self.function(
            values, (total + values.cumsum()) / (count + np.arange(1, len(values) + 1))
        )

    def summarize(self, values: pd.Series) -> Summary:
        return len(values), values.sum()

    def merge(self, earlier: Summary, later: Summary) -> Summary:
        return earlier[0] + later[0], earlier[1] + later[1]


@dataclass(frozen=True)
class Windowed:
    """A series function where each result depends only on values within the preceding ``look_back`` interval.

    For example ``Windowed(lambda values: values.rolling("1h").std(), timedelta(hours=1))``.
    """

    function: Callable[[pd.Series], pd.Series]
    look_back: timedelta


def apply_to_series(
    df: DataFrame,
    function: SeriesFunction | Windowed,
    output_col: str,
    keys: Sequence[str] = ("device_id",),
) -> DataFrame:
    """Add ``output_col`` by applying ``function`` to each group's ``value`` in (timestamp, row_id) order.

    Series can be any length because the function declares the history it needs: a summary or a lookback
    interval. A plain callable declares neither, so it raises ``TypeError`` regardless of the data.
    """
    if not isinstance(function, SeriesFunction | Windowed):
        raise TypeError(
            f"wrap {function!r} in Windowed with its look-back, or make it a SeriesFunction"
        )
    schema = StructType([*df.schema, StructField(output_col, DoubleType())])
    shards = Shards.of(df, keys, TIME_ORDER)
    if isinstance(function, Windowed):
        shards = shards.with_overlap(
            {
                "timestamp": F.col("timestamp") + function.look_back,
                "row_id": F.lit(2**63 - 1),
            }
        )
        apply_to_shard = _make_sorted_apply(
            lambda values, _: function.function(values), schema.names
        )
        return shards.frame.groupBy(*shards.shard_keys).applyInArrow(
            apply_to_shard, schema
        )
    if shards.is_split:
        shards = shards.attach(_summarize_preceding_shards(shards, function))
    return shards.frame.groupBy(*shards.shard_keys).applyInArrow(
        _make_sorted_apply(function.apply, schema.names), schema
    )


def _sort_by_time(shard: pa.Table) -> tuple[pa.Table, pd.Series]:
    shard = shard.sort_by([(name, "ascending") for name in TIME_ORDER])
    return shard, pd.Series(
        shard["value"].to_numpy(), index=shard["timestamp"].to_numpy(), copy=True
    )


def _make_sorted_apply(
    function: Callable[[pd.Series, Summary | None], pd.Series], columns: list[str]
) -> Callable:
    def apply_to_shard(shard: pa.Table) -> pa.Table:
        prior_summary = (
            shard["_earlier"][0].as_py() if "_earlier" in shard.column_names else None
        )
        shard, values = _sort_by_time(shard)
        results = pa.array(
            np.asarray(function(values, prior_summary), dtype=float), from_pandas=True
        )
        shard = shard.append_column(columns[-1], results)
        return (
            shard.filter(~pc.field(IS_OVERLAP))
            if IS_OVERLAP in shard.column_names
            else shard
        ).select(columns)

    return apply_to_shard


def _summarize_preceding_shards(shards: Shards, function: SeriesFunction) -> DataFrame:
    shard_keys = list(shards.shard_keys)
    schema = StructType(
        [
            *shards.frame.select(*shard_keys).schema,
            StructField("_earlier", ArrayType(DoubleType())),
        ]
    )
    summary_type = pa.list_(pa.float64())

    def summarize_shard(shard: pa.Table) -> pa.Table:
        summary = function.summarize(_sort_by_time(shard)[1])
        return (
            shard.select(shard_keys)
            .slice(0, 1)
            .append_column("_earlier", pa.array([summary], summary_type))
        )

    def accumulate_summaries(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(SHARD)
        prior_summaries = [
            None,
            *accumulate(summaries["_earlier"].to_pylist()[:-1], function.merge),
        ]
        return summaries.select(shard_keys).append_column(
            "_earlier", pa.array(prior_summaries, summary_type)
        )

    summaries_df = (
        shards.split_rows()
        .select(*shard_keys, *TIME_ORDER, "value")
        .groupBy(*shard_keys)
        .applyInArrow(summarize_shard, schema)
    )
    return summaries_df.groupBy(*shards.keys).applyInArrow(accumulate_summaries, schema)
