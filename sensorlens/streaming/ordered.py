"""Jobs that process each device's readings in event-time order, even when they arrive out of order.

Readings are buffered in Spark's state store until the watermark finalizes their order; see
:mod:`sensorlens.streaming.reorder`. Each emitted micro-batch is self-contained, so it runs through the same
operators as the batch jobs, which split a hot device across tasks.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.moments import Moments
from sensorlens.functions.predicates import RISK_THRESHOLD
from sensorlens.functions.times import HOUR
from sensorlens.models.trees import TreeModel
from sensorlens.operators import running
from sensorlens.operators.alerts import find_episode_starts
from sensorlens.operators.control_chart import SIGMA_THRESHOLD
from sensorlens.operators.features import model_features
from sensorlens.operators.rolling import WEIGHT_COLUMN
from sensorlens.operators.shards import Shards
from sensorlens.schema import FEATURES, READING_ID, READINGS_SCHEMA, TIME_ORDER
from sensorlens.session import materialize
from sensorlens.streaming.job import StreamJob, stream_rejection_reason
from sensorlens.streaming.reorder import CONTEXT, NEW, PAST, finalize_readings

_FINALIZED_ROLES = (NEW, CONTEXT, PAST)


class OrderedReadingsJob(StreamJob):
    """Writes the output for each window of length ``step`` once it is final. Rejected readings go to ``set_aside``.

    A shorter step reduces latency, but re-emits each reading as context more often.
    """

    holds_rows_back = True
    # How far back from each reading the job needs raw readings rather than aggregates.
    look_back = timedelta(0)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        lateness: timedelta = HOUR,
        step: timedelta = HOUR,
    ):
        super().__init__(spark, location)
        self.lateness, self.step = lateness, step
        self.output = self.table("output")
        self.set_aside = self.table("set_aside")

    @abstractmethod
    def release(self, finalized_df: DataFrame) -> DataFrame:
        """Compute the output for the rows of ``finalized_df`` whose ``role`` is ``NEW``."""

    def prepare(self, readings: DataFrame) -> DataFrame:
        rejected_df = readings.withColumn(
            "role", stream_rejection_reason(self.lateness)
        ).dropna(subset=["row_id", "role"])
        finalized_df = finalize_readings(
            readings, self.lateness, self.step, self.look_back, self.batch_rows
        )
        return finalized_df.unionByName(rejected_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        df = materialize(batch_df)
        is_finalized = F.col("role").isin(*_FINALIZED_ROLES)
        roles = df.agg(F.collect_set("role")).first()[0]
        if set(roles) - set(_FINALIZED_ROLES) or not self.set_aside.exists:
            self.set_aside.append(
                df.where(~is_finalized).select(
                    *READINGS_SCHEMA, F.col("role").alias("reason")
                ),
                batch_id,
            )
        if (NEW in roles or not self.output.exists) and not self.output.has(batch_id):
            self.output.append(self.release(df.where(is_finalized)), batch_id)


class FeatureStream(OrderedReadingsJob):
    """Computes the model features for every accepted reading."""

    look_back = HOUR

    def release(self, finalized_df: DataFrame) -> DataFrame:
        return (
            _with_features(finalized_df)
            .where(F.col("role") == NEW)
            .select(*READING_ID, *FEATURES)
        )


class AlertStream(OrderedReadingsJob):
    """Emits one alert for each reading that starts an anomaly episode on its device."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        model: TreeModel,
        lateness: timedelta = HOUR,
        step: timedelta = HOUR,
        threshold: float = RISK_THRESHOLD,
        max_gap: timedelta = HOUR,
    ):
        super().__init__(spark, location, lateness, step)
        self._model = model
        self._threshold = threshold
        self._max_gap = max_gap
        # A new reading's predecessor is rescored, which requires its own hour of history.
        self.look_back = max_gap + HOUR

    def release(self, finalized_df: DataFrame) -> DataFrame:
        scored_df = _with_features(finalized_df).select(
            *READING_ID, "role", "seen_rows", self._model.risk().alias("risk")
        )
        high_risk_df = materialize(scored_df.where(F.col("risk") >= self._threshold))
        return (
            find_episode_starts(high_risk_df, self._max_gap)
            .where(F.col("role") == NEW)
            .select(*READING_ID, "risk")
        )


class ControlChartStream(OrderedReadingsJob):
    """Emits readings more than ``sigmas`` standard deviations from their device's historical mean."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        lateness: timedelta = HOUR,
        step: timedelta = HOUR,
        sigmas: float = SIGMA_THRESHOLD,
        min_history: int = 30,
    ):
        super().__init__(spark, location, lateness, step)
        self._sigmas = sigmas
        self._min_history = min_history

    def release(self, finalized_df: DataFrame) -> DataFrame:
        value, role = F.col("value"), F.col("role")
        packed_moments = Moments(F.col(WEIGHT_COLUMN), value, F.col("variance")).pack()
        history_df = finalized_df.where(role == PAST).select(
            "device_id", packed_moments.alias("past"), "low", "high"
        )
        running_stats = running.before(
            Shards.of(
                finalized_df.where(role == NEW).select(*READING_ID, "value"),
                ["device_id"],
                TIME_ORDER,
            ),
            recent=running.running_moments(value),
            recent_low=running.running_min(value),
            recent_high=running.running_max(value),
        )
        joined_df = running_stats.join(history_df, "left").rows
        baseline = Moments.unpack("past")
        has_variation = F.least("low", "recent_low") < F.greatest("high", "recent_high")
        z_score = F.when(
            (baseline.count >= self._min_history) & has_variation,
            F.try_divide(value - baseline.mean, baseline.std),
        )
        scored_df = joined_df.withColumn(
            "past", baseline.merge(Moments.unpack("recent")).pack()
        ).withColumn("z_score", z_score)
        # Filter with explode: Spark would inline the expressions above into a predicate too large for the JVM to compile.
        outlier_z_score = F.explode(
            F.when(F.abs("z_score") > self._sigmas, F.array("z_score"))
        )
        return scored_df.select(*READING_ID, "value", outlier_z_score.alias("z_score"))


def _with_features(finalized_df: DataFrame) -> DataFrame:
    return model_features(
        finalized_df.select(*READING_ID, "value", WEIGHT_COLUMN, "role")
    )
