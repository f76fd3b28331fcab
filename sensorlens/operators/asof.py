"""As-of join: match each left row to the latest right row with the same key at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.operators import running
from sensorlens.operators.shards import Shards


def as_of_join(
    left_df: DataFrame,
    left_id_col: str,
    right_df: DataFrame,
    right_id_col: str = "row_id",
    join_keys: Sequence[str] = ("device_id",),
    time_col: str = "timestamp",
) -> DataFrame:
    """Add a ``match`` struct with the latest right row as of each left row, breaking ties by highest ID.

    ``match`` is null if no such row exists, or if the left row has a null join key or timestamp. Both sides
    are unioned into one timeline, so a left row is never paired with more than one right row.
    """

    def to_timeline(
        df: DataFrame, id_col: str, is_left: bool, payload_col: str
    ) -> DataFrame:
        non_key_cols = [name for name in df.columns if name not in join_keys]
        sort_cols = (
            F.col(time_col).alias("_time"),
            F.lit(is_left).alias("_is_moment"),
            F.col(id_col).alias("_id"),
        )
        return df.select(
            *join_keys, *sort_cols, F.struct(*non_key_cols).alias(payload_col)
        )

    timeline = to_timeline(
        right_df.dropna(subset=[*join_keys, time_col]), right_id_col, False, "_fact"
    ).unionByName(
        to_timeline(left_df, left_id_col, True, "_moment"), allowMissingColumns=True
    )
    shards = Shards.of(timeline, join_keys, ["_time", "_is_moment", "_id"])
    matched = running.with_running_aggregates(
        shards, match=running.latest(F.col("_fact"))
    ).rows
    return (
        matched.where("_is_moment")
        .select(*join_keys, "_moment.*", "match")
        .select(*left_df.columns, "match")
    )
