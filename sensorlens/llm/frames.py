"""Small DataFrame helpers that use built-in functions only."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.session import materialize

# Broadcast row limit: tens of megabytes for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], names: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as literals."""
    records = (
        F.struct(
            *(F.lit(value).alias(name) for value, name in zip(row, names, strict=True))
        )
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*records)))


def broadcast_if_small(
    df: DataFrame, row_count: int | None = None, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to ``df`` if it has at most ``max_rows`` rows; otherwise return it unchanged.

    The rows must be of bounded width. Triggers a count unless ``row_count`` is given.
    """
    return (
        F.broadcast(df)
        if (df.count() if row_count is None else row_count) <= max_rows
        else df
    )


def skew_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int
) -> DataFrame:
    """Inner join on ``key``, salting the hot keys of ``left`` by row hash into buckets of about ``rows_per_salt``.

    Matching ``right`` rows are replicated to each bucket. ``left`` is read twice, so it should be materialized.
    """
    hot_keys = (
        left.groupBy(key)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("lanes"))
        .where("lanes > 1")
    )
    hot_keys = broadcast_if_small(materialize(hot_keys))
    n_salts = F.coalesce("lanes", F.lit(1))
    salted_left = left.join(hot_keys, key, "left").withColumn(
        "lane", F.pmod(F.xxhash64(*left.columns), n_salts)
    )
    salted_right = right.join(hot_keys, key, "left").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_left.drop("lanes")
        .join(salted_right.drop("lanes"), [key, "lane"])
        .drop("lane")
    )
