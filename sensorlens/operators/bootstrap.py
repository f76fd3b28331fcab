"""Cluster bootstrap confidence interval for recall. Resamples by device, as a device's readings are correlated."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.ratios import safe_ratio
from sensorlens.operators.metrics import INSPECTED_FRACTION
from sensorlens.operators.ranking import top_fraction
from sensorlens.schema import TIE_BREAK
from sensorlens.session import materialize

_NUM_POOLS = 64


def bootstrap_recall_interval(
    scored: DataFrame,
    num_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Return one row with ``device_count``, ``recall`` and its percentile interval (``recall_low``, ``recall_high``).

    Rows are ranked once. Devices with the same counts are then interchangeable, so sampling devices
    with replacement reduces to a multinomial draw over a small number of device groups. The draw is
    exact and has two stages: allocate draws to each pool of groups, then sample within pools in parallel.
    The cost does not scale with the number of devices times the number of resamples.
    """
    device_groups = materialize(_group_devices_by_counts(scored))
    total_exprs = (
        F.sum(F.col("devices") * F.col(name)).alias(name)
        for name in ("anomalies", "caught")
    )
    pools = sorted(
        device_groups.groupBy("pool")
        .agg(F.sum("devices").alias("devices"), *total_exprs)
        .collect()
    )
    num_devices, num_anomalies, num_caught = (
        sum(pool[name] for pool in pools) for name in ("devices", "anomalies", "caught")
    )
    pool_probs = [pool.devices / num_devices for pool in pools] or [1.0]
    allocations = np.random.default_rng(seed).multinomial(
        num_devices, pool_probs, num_resamples
    )
    draws_by_pool = {pool.pool: allocations[:, i] for i, pool in enumerate(pools)}

    def resample_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool_id = key[0].as_py()
        pool = pool.sort_by([("anomalies", "ascending"), ("caught", "ascending")])
        sizes = pool["devices"].to_numpy()
        samples = np.random.default_rng([seed, 1, pool_id]).multinomial(
            draws_by_pool[pool_id], sizes / sizes.sum()
        )
        counts = {
            name: samples @ pool[name].to_numpy() for name in ("anomalies", "caught")
        }
        return pa.table({"resample": np.arange(num_resamples), **counts})

    def quantile(level: float) -> Column:
        return F.expr(
            f"coalesce(percentile_disc({round(level, 12)}D) WITHIN GROUP (ORDER BY resampled), 0D)"
        )

    return (
        device_groups.groupBy("pool")
        .applyInArrow(resample_pool, "resample bigint, anomalies bigint, caught bigint")
        .groupBy("resample")
        .agg(safe_ratio(F.sum("caught"), F.sum("anomalies")).alias("resampled"))
        .agg(
            F.lit(num_devices).cast("bigint").alias("device_count"),
            safe_ratio(F.lit(num_caught), F.lit(num_anomalies)).alias("recall"),
            quantile((1 - confidence) / 2).alias("recall_low"),
            quantile((1 + confidence) / 2).alias("recall_high"),
        )
    )


def _group_devices_by_counts(scored: DataFrame) -> DataFrame:
    """Count ``devices`` per (``anomalies``, ``caught``) pair and hash each pair into a ``pool``."""
    inspected = top_fraction(scored, "risk", TIE_BREAK, INSPECTED_FRACTION)
    return (
        scored.selectExpr("device_id", "is_anomaly AS anomalies", "0 AS caught")
        .union(inspected.selectExpr("device_id", "0", "is_anomaly"))
        .groupBy("device_id")
        .agg(F.sum("anomalies").alias("anomalies"), F.sum("caught").alias("caught"))
        .groupBy("anomalies", "caught")
        .agg(F.count("*").alias("devices"))
        .withColumn("pool", F.pmod(F.hash("anomalies", "caught"), F.lit(_NUM_POOLS)))
    )
