"""Jobs that run the corpus operators on a directory of ``<name>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.llm import packing, token_counts
from sensorlens.llm.decontamination import contamination
from sensorlens.llm.embedding_dedup import find_embedding_duplicates
from sensorlens.llm.frames import create_literal_df
from sensorlens.llm.html_text import extract_text
from sensorlens.llm.jaccard_join import jaccard_join
from sensorlens.llm.language_id import fit_language_model, identify_language
from sensorlens.llm.pii import find_pii
from sensorlens.llm.pii_labelers import PII_KINDS
from sensorlens.llm.quality import fit_text_classifier, score_quality, with_signals
from sensorlens.llm.url_filter import filter_urls, parse_host_and_path
from sensorlens.llm.vocabularies import resolve_vocabulary_path

# Default URL rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Standard cleanup for crawled text: runs of symbols, repeated exclamation marks, long numbers and hex codes.
CLEANUP_REPLACEMENTS = {
    r"[#$%&*]{3,}+": "",
    r"!{2,}+": "!",
    r"[0-9][0-9A-Fa-f]{11,}+": "<CODE>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language identification training to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def cleanup_token_counts(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after cleanup, re-encoding only the affected text."""
    ranks_path = resolve_vocabulary_path(token_counts.RANKS_FILE, tokenizer_dir)
    counts_df = token_counts.count_tokens(
        read_table(spark, sf_dir, "documents"), ranks_path
    )
    edits = token_counts.build_pattern_edits(F.col("text"), CLEANUP_REPLACEMENTS)
    return token_counts.apply_edits(
        counts_df.withColumn("edits", edits), ranks_path
    ).select(
        "doc_id",
        F.col("n_tokens_before").alias("n_tokens"),
        "n_edits",
        F.col("n_tokens").alias("n_tokens_edited"),
        "reencoded_chars",
    )


def url_verdicts(
    spark: SparkSession, sf_dir: str, *, rules_path: str | None = None
) -> DataFrame:
    """Allow or block each page by its longest matching URL rule, using the Parquet rules at ``rules_path`` if set."""
    default_rules_df = create_literal_df(spark, URL_RULES, ("verdict", "host", "path"))
    return filter_urls(
        read_table(spark, sf_dir, "pages"),
        spark.read.parquet(rules_path) if rules_path else default_rules_df,
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each document contains a benchmark item, either verbatim or with substituted values."""
    return contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the spans flagged as ``certain``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    def count_spans(kind_name: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind_name))
            .cast("long")
            .alias(f"n_{kind_name}")
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_pii(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_spans(kind.name) for kind in PII_KINDS if kind.certain),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.95 and mark one per cluster to keep."""
    return find_embedding_duplicates(read_table(spark, sf_dir, "embeddings"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(read_table(spark, sf_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out().alias("held_out")
    )
    return identify_language(
        docs,
        fit_language_model(docs.where("NOT held_out")),
        keep=["doc_id", "held_out"],
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality from its text, its source and its section within that source."""
    signals_df = _load_document_signals(spark, sf_dir)
    return score_quality(
        signals_df, fit_text_classifier(signals_df, read_table(spark, sf_dir, "labels"))
    )


def page_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each page's quality from its visible text, host and top-level folder, training on labelled documents."""
    classifier = fit_text_classifier(
        _load_document_signals(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    host, path = parse_host_and_path(F.col("url"))
    pages_df = page_texts(spark, sf_dir).withColumns(
        {"doc_id": F.col("page_id"), "host": host, "path": _top_folder(path)}
    )
    return score_quality(with_signals(pages_df), classifier).withColumnRenamed(
        "doc_id", "page_id"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return jaccard_join(read_table(spark, sf_dir, "documents"))


def packed_pieces(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"), tokenizer_dir)


def packed_sequences(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the padded sequences of token ids that ``packed_pieces`` describes."""
    tokenizer_path = resolve_vocabulary_path(packing.TOKENIZER_FILE, tokenizer_dir)
    return packing.assemble_sequences(
        packing.pack(
            packing.tokenize_and_chunk(
                read_table(spark, sf_dir, "documents"), tokenizer_path
            )
        )
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's packed position, replacing its token ids with a checksum to avoid shuffling them."""
    chunks_df = packing.tokenize_and_chunk(
        docs, resolve_vocabulary_path(packing.TOKENIZER_FILE, tokenizer_dir)
    )
    return packing.pack(
        chunks_df.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def _load_document_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the documents with their quality signals, deriving ``host`` and ``path`` from ``source``.

    URL sources are parsed into a host and top-level folder. Other sources are used as the host, with
    ``/<lang>/`` as the path.
    """
    host, path = parse_host_and_path(F.col("source"))
    site_columns = {
        "host": F.when(host != "", host).otherwise(F.col("source")),
        "path": F.when(host != "", _top_folder(path)).otherwise(
            F.concat(F.lit("/"), "lang", F.lit("/"))
        ),
    }
    return with_signals(
        read_table(spark, sf_dir, "documents").withColumns(site_columns)
    )


def _top_folder(path: Column) -> Column:
    return F.regexp_extract(path, "^/[^/]*/", 0)
