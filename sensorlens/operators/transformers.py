"""Feature sets as MLlib transformers, which can be referenced in a spec or used as ML pipeline stages."""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.moments import Moments
from sensorlens.functions.times import HOUR, SECOND
from sensorlens.operators.features import model_features, store_features, usable
from sensorlens.operators.rolling import TrailingWindow, compact_history
from sensorlens.schema import FEATURES
from sensorlens.session import materialize


class KeyedTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A transformer that treats each distinct key combination as a time series. The first key is the device ID."""

    keys = Param(
        Params._dummy(),
        "keys",
        "the columns that name one series",
        TypeConverters.toListString,
    )
    time = Param(
        Params._dummy(),
        "time",
        "the column of the time of measuring",
        TypeConverters.toString,
    )
    row_id = Param(
        Params._dummy(),
        "row_id",
        "the column that names a row",
        TypeConverters.toString,
    )

    def __init__(self, keys: Sequence[str] = ("device_id",)):
        super().__init__()
        self.bind(keys, "timestamp", "row_id")

    def bind(self, keys: Sequence[str], time: str, row_id: str) -> None:
        """Set the names of the input's key, event time and row ID columns."""
        self._set(keys=list(keys), time=time, row_id=row_id)

    @property
    def key_columns(self) -> tuple[str, ...]:
        """The key column names used internally by the transformer."""
        return ("device_id", *self.getOrDefault(self.keys)[1:])

    @property
    def _names(self) -> dict[str, str]:
        """The mapping from internal to input names for the row ID, key and event time columns."""
        input_names = (
            self.getOrDefault(self.row_id),
            *self.getOrDefault(self.keys),
            self.getOrDefault(self.time),
        )
        return dict(zip(("row_id", *self.key_columns, "timestamp"), input_names))

    def _as_readings(self, rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
        renamed_cols = (
            F.col(input_name).alias(internal_name)
            for internal_name, input_name in self._names.items()
        )
        return usable(rows.select(*renamed_cols, "value", *extra_cols))

    def _as_output(self, readings: DataFrame, *features: Column | str) -> DataFrame:
        return readings.select(
            *(
                F.col(internal_name).alias(input_name)
                for internal_name, input_name in self._names.items()
            ),
            *features,
        )


class IncrementalTransformer(KeyedTransformer):
    """A transformer that can compute output from a given start time without recomputing the full series."""

    @abstractmethod
    def transform_from(self, rows: DataFrame, start: Column) -> DataFrame:
        """Return the output for rows at or after ``start``, which must be constant within a series."""


class VibrationFeatures(IncrementalTransformer):
    """Compute the four vibration features for each usable reading, using the ``store`` or ``model`` profile."""

    profile = Param(
        Params._dummy(), "profile", "store or model", TypeConverters.toString
    )

    def __init__(self, keys: Sequence[str] = ("device_id",), profile: str = "store"):
        super().__init__(keys)
        self.set(self.profile, profile)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._features(self._as_readings(dataset, F.lit(True).alias("wanted")))

    def transform_from(self, rows: DataFrame, start: Column) -> DataFrame:
        event_time = F.col("timestamp")
        readings = self._as_readings(rows, start.alias("start"))
        history_df = compact_history(
            readings, event_time < F.col("start") - (HOUR + SECOND), self.key_columns
        )
        return self._features(
            materialize(
                history_df.withColumn("wanted", event_time >= F.col("start")).drop(
                    "start"
                )
            )
        )

    def _features(self, readings: DataFrame) -> DataFrame:
        add_features = {"store": store_features, "model": model_features}[
            self.getOrDefault(self.profile)
        ]
        return self._as_output(
            add_features(readings, self.key_columns).where("wanted"), *FEATURES
        )


class _RollingTransformer(KeyedTransformer):
    """Base class for trailing windows of ``hours`` over usable readings, with inclusive, whole-second bounds."""

    hours = Param(
        Params._dummy(), "hours", "the length of the window", TypeConverters.toInt
    )

    def __init__(self, keys: Sequence[str] = ("device_id",), hours: int = 1):
        super().__init__(keys)
        self.set(self.hours, hours)

    def _with_window(
        self, readings: DataFrame, value_col: str, *also: str
    ) -> DataFrame:
        duration = timedelta(hours=self.getOrDefault(self.hours))
        window = TrailingWindow(
            self.key_columns, duration, whole_seconds=True, value=value_col, also=also
        )
        return window.with_peers(readings)


class RollingStatistics(_RollingTransformer):
    """Compute the rolling count, mean and sample standard deviation of ``value``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        hours = self.getOrDefault(self.hours)
        moments = Moments.unpack("window")
        return self._as_output(
            self._with_window(self._as_readings(dataset), "value"),
            moments.count.alias(f"rolling_count_{hours}h"),
            moments.mean.alias(f"rolling_mean_{hours}h"),
            moments.std.alias(f"rolling_std_{hours}h"),
        )


class RollingMeans(_RollingTransformer):
    """Compute rolling means of numeric columns, ignoring nulls. ``means`` maps feature names to input columns."""

    outputs = Param(
        Params._dummy(),
        "outputs",
        "the names of the features",
        TypeConverters.toListString,
    )
    inputs = Param(
        Params._dummy(),
        "inputs",
        "the column behind each feature",
        TypeConverters.toListString,
    )

    def __init__(
        self,
        keys: Sequence[str] = ("device_id",),
        hours: int = 1,
        means: Mapping[str, str] | None = None,
    ):
        super().__init__(keys, hours)
        self._set(outputs=list(means or ()), inputs=list((means or {}).values()))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_cols = self.getOrDefault(self.outputs)
        input_cols = self.getOrDefault(self.inputs)
        readings = self._as_readings(dataset, *sorted(set(input_cols) - {"value"}))
        if not input_cols:
            return self._as_output(readings)
        aliases = [f"input_{i}" for i in range(len(input_cols))]
        readings = readings.select(
            *self._names,
            *(F.col(column).alias(alias) for column, alias in zip(input_cols, aliases)),
        )
        window_moments = map(
            Moments.unpack, ["window", *(f"window_{alias}" for alias in aliases[1:])]
        )
        mean_cols = (
            F.when(moments.count > 0, moments.mean).alias(feature)
            for feature, moments in zip(output_cols, window_moments)
        )
        return self._as_output(
            self._with_window(materialize(readings), *aliases), *mean_cols
        )
