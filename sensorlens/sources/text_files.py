"""Read text files of any size with line numbers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlens.session import materialize

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty lines of a file or folder as ``file``, ``line_no`` (zero-based) and ``line``.

    Large files are split across tasks. Each line is tagged with its block's start offset and a sequence ID,
    then materialized immediately so that task retries cannot change the numbering. Cumulative line counts
    give each block's first line number, which avoids sorting the lines. Spark's text reader already strips
    a leading byte order mark.
    """
    text = F.col("value")
    raw_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line"),
    )
    lines_df = materialize(
        raw_df.where(F.col("line") != "").withColumn(
            "sequence", F.monotonically_increasing_id()
        )
    )
    blocks_df = lines_df.groupBy("file", "block").agg(
        F.count("*").alias("lines"), F.min("sequence").alias("first")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("lines")
    offsets_df = materialize(
        blocks_df.select(
            "file", "block", (lines_before - F.col("first")).alias("shift")
        )
    )
    return lines_df.join(offsets_df, ["file", "block"]).select(
        "file", F.expr("sequence + shift").alias("line_no"), "line"
    )
