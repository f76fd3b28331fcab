"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages except
the last return the ``documents`` schema and drop any extra columns, regardless of name. Every stage accepts an
empty DataFrame, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.llm.decontamination import drop_contaminated
from sensorlens.llm.jaccard_join import drop_near_duplicates
from sensorlens.llm.jobs import is_held_out, build_packing_manifest, read_table
from sensorlens.llm.language_id import fit_language_model, identify_language
from sensorlens.llm.pii import mask_pii
from sensorlens.session import materialize

OUTPUT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by language identification, including those with no text or no letters.

    The filter depends only on the text, so rows with a null ID or language may pass and duplicates are treated alike.
    """
    docs = docs.select(*OUTPUT_COLUMNS)
    model = fit_language_model(docs.where(~is_held_out()))
    return identify_language(docs, model).where("NOT rejected").select(*OUTPUT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest ID from each group.

    Documents with no words are never treated as duplicates. Rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs.select(*OUTPUT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(
        docs.select(*OUTPUT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each PII span with its type and recompute ``n_chars`` from the masked text. No rows are dropped."""
    return mask_pii(docs.select(*OUTPUT_COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return one row per piece. Null text is treated as empty."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
