"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.session import create_small_df

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "node root block copies size digest text_hash start key words slots lane rank piece slab lead cell vector prefix "
    "rule verdict signals docs good n_tokens n_links component_id score spans edits offset sequence_id"
).split()


def random_words(seed: int, num_words: int, alphabet: str = "abcdefghij") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    ]


def make_docs_df(spark, texts) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples or plain texts, which are numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def plan_uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        marker in plan for marker in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to (smallest node in its component, degree) using depth-first search."""
    neighbors = {node: set() for node in nodes}
    components = {}
    for left, right in edges:
        neighbors[left].add(right)
        neighbors[right].add(left)
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root, len(neighbors[node])
                stack += neighbors[node]
    return components


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "pages"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{Path(data_dir, name)}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()
