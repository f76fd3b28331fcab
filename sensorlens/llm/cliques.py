"""Count links within large near-duplicate groups without pairwise comparisons.

Sets that are all close enough to the same anchor are guaranteed to match; see ``Threshold.surely_link``.
Families of such sets that share an anchor form a clique, which enters the join as a single ``unit``
regardless of how many tasks found it. Every other family is its own unit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.frames import broadcast_if_small
from sensorlens.llm.set_relations import Threshold
from sensorlens.session import materialize


def in_clique() -> Column:
    """Check whether a family belongs to a clique. Only such families have a ``slack`` (the minimum over members)."""
    return F.col("slack").isNotNull()


def family_unit_id() -> Column:
    return F.when(in_clique(), F.xxhash64("anchor")).otherwise(F.col("family"))


def settle_cliques(
    families: DataFrame, unit_pairs: DataFrame, threshold: Threshold
) -> tuple[DataFrame, DataFrame]:
    """Return the ``LINKED_NODES_SCHEMA`` rows implied by anchors alone, and the family pairs left to compare.

    Each pair has a ``left_id`` and a ``right_id``.
    """
    clique_families = families.where(in_clique())
    row_count = F.aggregate(
        "copies", F.lit(0).cast("long"), lambda acc, copies: acc + copies
    )
    cliques = materialize(
        clique_families.groupBy("unit").agg(
            F.min("family").alias("root"),
            F.min("slack").alias("slack"),
            F.sum(row_count).alias("rows"),
            F.first("anchor").alias("anchor"),
        )
    )
    for side in ("left", "right"):
        aliased_cliques = cliques.select(
            F.col("unit").alias(f"{side}_id"), F.struct(*cliques.columns).alias(side)
        )
        unit_pairs = unit_pairs.join(aliased_cliques, f"{side}_id", "left")
    union_size = F.size(F.array_union("left.anchor", "right.anchor")).cast("long")
    is_guaranteed = threshold.surely_link(
        F.col("left.slack"), F.col("right.slack"), union_size
    )
    pair_cols = {"sure": F.coalesce(is_guaranteed, F.lit(False))} | {
        x: F.col(x).dropFields("anchor") for x in ("left", "right")
    }
    pairs = materialize(unit_pairs.withColumns(pair_cols))
    return _build_clique_links(
        clique_families, cliques, pairs.where("sure")
    ), _expand_to_family_pairs(clique_families, pairs.where("NOT sure"))


def _build_clique_links(
    clique_families: DataFrame, cliques: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Link each member to all other rows in its clique and to all rows in the cliques paired with it."""
    paired_counts = pairs.selectExpr(
        "stack(2, left_id, right.rows, right_id, left.rows) AS (unit, rows)"
    )
    row_counts = cliques.select("unit", "rows", "root").unionByName(
        paired_counts, allowMissingColumns=True
    )
    totals = materialize(
        row_counts.groupBy("unit").agg(
            F.sum("rows").alias("rows"), F.min("root").alias("root")
        )
    )
    members = clique_families.join(broadcast_if_small(totals), "unit").select(
        "root", "rows", F.inline(F.arrays_zip("nodes", "copies"))
    )
    root_edges = pairs.selectExpr(
        "left.root AS node", "right.root AS root", "0L AS n_links"
    )
    return members.selectExpr(
        "nodes AS node", "root", "rows - copies AS n_links"
    ).unionByName(root_edges)


def _expand_to_family_pairs(
    clique_families: DataFrame, unit_pairs: DataFrame
) -> DataFrame:
    """Expand cliques into their families one side at a time, so no single task writes a full Cartesian product."""
    family_lookup = clique_families.select("unit", "family")
    family_lookup = broadcast_if_small(family_lookup)
    pairs = unit_pairs.select("left_id", "right_id")
    num_partitions = clique_families.sparkSession.sparkContext.defaultParallelism
    for join_key in ("left_id", "right_id"):
        pairs = pairs.join(
            family_lookup.withColumnRenamed("unit", join_key), join_key, "left"
        )
        pairs = pairs.withColumn(join_key, F.coalesce("family", join_key)).drop(
            "family"
        )
        pairs = pairs.repartition(num_partitions, "left_id", "right_id")
    return pairs
