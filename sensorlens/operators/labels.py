"""Label joins, train/test splits by device, and life stage assignment for readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.predicates import has_variance
from sensorlens.operators.features import model_features, usable
from sensorlens.operators.membership import KeyBloomFilter
from sensorlens.operators.ranking import with_row_position
from sensorlens.operators.reports import with_all_groups
from sensorlens.operators.shards import Shards, salted_join
from sensorlens.schema import FEATURES, READING_ID, READING_KEY, TIME_ORDER
from sensorlens.session import materialize

# Bearing positions on a rig used for training and for the holdout set. The split is by device
# rather than by time because anomalies cluster at the end of a bearing's life.
TRAIN_POSITIONS = (1, 2, 3)
TEST_POSITIONS = (4,)

LIFE_STAGES = ("early", "mid", "late")


class UnusableSplit(ValueError):
    """Raised when the train and test devices overlap, or the training set is empty."""


def assign_device_splits(
    devices: DataFrame,
    train_places: Sequence[int] = TRAIN_POSITIONS,
    test_places: Sequence[int] = TEST_POSITIONS,
) -> DataFrame:
    """Return ``device_id``, ``bearing_no`` and ``split`` for devices in a ``train`` or ``test`` bearing position."""
    if overlap := set(train_places) & set(test_places):
        raise UnusableSplit(
            f"the places {sorted(overlap)} cannot be both trained on and held out"
        )
    position = F.col("bearing_no")
    split = F.when(position.isin(*train_places), "train").otherwise("test")
    return devices.where(position.isin(*train_places, *test_places)).select(
        "device_id", position, split.alias("split")
    )


def build_explicit_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return ``device_id`` and ``split`` from two single-column DataFrames of device IDs, which must be disjoint."""
    combined = (
        train.toDF("device_id")
        .withColumn("split", F.lit("train"))
        .union(test.withColumn("split", F.lit("test")))
    )
    splits = materialize(combined.dropna().distinct())
    if overlap := splits.groupBy("device_id").count().where("count > 1").first():
        raise UnusableSplit(
            f"{overlap.device_id!r} cannot be both trained on and held out"
        )
    return splits


def join_labels(
    df: DataFrame, labels: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join labels on device and timestamp, giving one row per match. Unlabelled readings count as normal.

    ``scope`` lists additional join keys. Adaptive query execution handles key skew in the readings, but
    cannot split the right side of a left outer join, so skewed label keys are sharded here. Every shard
    contains at least one label, so sharding never adds a spurious unlabelled row.
    """
    join_keys = [*scope, *READING_KEY]
    shards = Shards.of(
        labels.select(*join_keys, "label_id", "is_anomaly").dropna(subset=join_keys),
        join_keys,
        ["label_id"],
    )
    sharded_labels = shards.frame.select(*shards.shard_keys, "label_id", "is_anomaly")
    joined = shards.spread(df).join(sharded_labels, list(shards.shard_keys), "left")
    return joined.select(
        *df.columns,
        "label_id",
        to_binary_label(F.col("is_anomaly")).alias("is_anomaly"),
    )


def to_binary_label(label: Column) -> Column:
    """Return 1 if the label equals 1, and 0 for any other value, including null."""
    return label.eqNullSafe(1).cast("int")


def mark_anomalies(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``labelled``, true if any label marks the reading as an anomaly. Preserves the row count."""
    anomaly_keys = (
        labels.where(F.col("is_anomaly") == 1).select(*READING_KEY).distinct()
    )
    marked = salted_join(
        df,
        anomaly_keys.withColumn("labelled", F.lit(True)),
        READING_KEY,
        "row_id",
        "left",
    )
    return marked.fillna(False, "labelled")


def build_training_set(
    readings: DataFrame, labels: DataFrame, splits: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Build labelled model features for the devices in ``splits``, including that DataFrame's columns.

    Readings and labels for other devices are filtered out before any replication or shuffle.
    ``scope`` columns, such as a dataset name, partition the histories and labels into independent groups.
    """
    keys = [*scope, "device_id"]
    split_cols = splits.drop("device_id").columns
    device_filter = KeyBloomFilter(splits, ["device_id"])
    readings = device_filter(readings)
    labels = device_filter(labels)
    if scope:
        distinct_keys = usable(readings).select(*keys).distinct()
        splits = distinct_keys.join(splits, "device_id")
    features = model_features(
        readings.select(*scope, *READING_ID, "value"), keys, groups=splits
    )
    return join_labels(
        features.select(*scope, *READING_ID, *FEATURES, *split_cols), labels, scope
    )


def summarize_split_balance(
    readings: DataFrame, labels: DataFrame, splits: DataFrame
) -> DataFrame:
    """Summarize size and class balance for ``train``, ``test`` and the remaining (``dropped``) devices.

    Multiplies per-key row counts instead of running the label join.
    """
    combined = (
        usable(readings)
        .select(*READING_KEY, F.lit(True).alias("is_reading"))
        .unionByName(
            labels.select(*READING_KEY, F.lit(False).alias("is_reading"), "is_anomaly"),
            allowMissingColumns=True,
        )
    )
    per_key = combined.groupBy(*READING_KEY).agg(
        F.count_if("is_reading").alias("readings"),
        F.count_if(~F.col("is_reading")).alias("labels"),
        F.count_if(F.col("is_anomaly") == 1).alias("positives"),
    )
    count_exprs = {
        "reading_rows": "readings",
        "unlabelled_rows": "if(labels = 0, readings, 0)",
        "row_count": "readings * greatest(labels, 1)",
        "anomalies": "readings * positives",
    }
    sum_exprs = (F.sum(F.expr(expr)).alias(name) for name, expr in count_exprs.items())
    per_device = per_key.where("readings > 0").groupBy("device_id").agg(*sum_exprs)
    per_split = (
        per_device.join(splits, "device_id", "left")
        .groupBy(F.coalesce("split", F.lit("dropped")).alias("split"))
        .agg(
            F.count("*").alias("device_count"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
    )
    all_splits = with_all_groups(per_split, split=("train", "test", "dropped")).fillna(
        0
    )
    return all_splits.withColumn("anomaly_rate", F.try_divide("anomalies", "row_count"))


def feature_label_correlation(labelled: DataFrame) -> DataFrame:
    """Compute the class means, standard deviation and label correlation for each split and feature."""
    value, label = F.col("value"), F.col("is_anomaly")
    correlation = F.try_divide(
        F.covar_samp(value, label), F.stddev_samp(value) * F.stddev_samp(label)
    )
    feature_stats = (
        labelled.unpivot(["split", "is_anomaly"], list(FEATURES), "feature", "value")
        .groupBy("split", "feature")
        .agg(
            F.avg(F.when(label == 0, value)).alias("mean_normal"),
            F.avg(F.when(label == 1, value)).alias("mean_anomaly"),
            F.stddev_samp(value).alias("std_all"),
            F.when(has_variance(value) & has_variance(label), correlation).alias(
                "correlation"
            ),
        )
    )
    return with_all_groups(feature_stats, split=("train", "test"), feature=FEATURES)


def with_life_stage(df: DataFrame, order_by: Sequence[str] = TIME_ORDER) -> DataFrame:
    """Add each row's zero-based ``life_position`` within its device, and its ``stage``.

    Stages divide the position range into three equal, right-closed intervals. This differs from
    ``ntile(3)``: eight rows are split 3, 2, 3.
    """
    early, mid, late = LIFE_STAGES
    scaled_position = 3 * F.col("position")
    last_position = F.col("group_rows") - 1
    stage = (
        F.when(scaled_position <= last_position, early)
        .when(scaled_position <= 2 * last_position, mid)
        .otherwise(late)
    )
    ranked = with_row_position(df, ["device_id"], order_by)
    return ranked.select(
        *df.columns, F.col("position").alias("life_position"), stage.alias("stage")
    )


def anomalies_by_life_decile(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Count readings and anomalies per decile of device life, aggregated across devices."""
    marked = materialize(mark_anomalies(usable(readings).select(*READING_ID), labels))
    decile_structs = ", ".join(
        f"struct({decile} AS life_tenth, count_if(tenth = {decile}) AS reading_rows,"
        f" count_if(labelled AND tenth = {decile}) AS anomalies,"
        f" try_divide(count_if(labelled AND tenth = {decile}), count_if(tenth = {decile})) AS anomaly_rate,"
        f" try_divide(count_if(labelled AND tenth <= {decile}), count_if(labelled)) AS cumulative_share)"
        for decile in range(1, 11)
    )
    ranked = with_row_position(marked, ["device_id"], TIME_ORDER).withColumn(
        "tenth", F.expr("10 * position div group_rows + 1")
    )
    return ranked.selectExpr(f"array({decile_structs}) AS tenths").select(
        F.inline("tenths")
    )
