"""Allowing and blocking URLs by host and path rules, with built-in functions only.

Each URL is expanded into the expressions that a fitting rule could spell: a suffix of its host followed by
a prefix of its path. These meet the rules in an equi-join on the first bytes of their SHA-256, the whole
digest confirms a match, and the longest confirmed rule decides. A URL costs the same however many rules
there are.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sensorlens.session import materialize

VERDICTS = ("allow", "block")
PREFIX_BYTES = 4
# The longest rule that is accepted. It bounds the list of path lengths that is collected.
MAX_RULE_CHARS = 4096
# Rules that take more bytes than this are not broadcast.
MAX_BROADCAST_BYTES = 32 << 20

# An expression such as `com/` comes from a large part of all URLs. A shuffled join divides it this many ways.
_NUM_SALTS = 64
_COPY_BATCH_SIZE = 10_000
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A to Z lower-cased, and the path. Both are empty if the URL is null or has no ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Judge each page's ``url``, and return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule fits its host and all subdomains if the URL's
    path starts with its own. The longest wins; among equally long ones a block, then the longer host.
    Where none fits, ``rule`` is null and the verdict is ``default``, as it is for a null or empty URL.

    A rule without a host, with another verdict, or whose path is neither empty nor starts with a slash
    raises ``ValueError``; a null path is empty. URLs may be of any length, and a null ``page_id`` is an id
    like any other. Repeated rows are judged once, and each gets its row. Other columns are ignored, and
    either table may be empty.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    rules = materialize(
        rules.select(
            "verdict", _ascii_lower(F.col("host")).alias("host"), "path"
        ).fillna({"path": ""})
    )
    shape = _validate_and_profile_rules(rules)
    host, path = parse_host_and_path(F.col("url"))
    expanded = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .groupBy("page_id", "host", "path")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "expression",
            F.explode_outer(
                _build_lookup_expressions(
                    shape.labels, shape.folder_ends, shape.other_ends
                )
            ),
        )
        .withColumn("digest", F.unhex(F.sha2("expression", 256)))
        .withColumn("prefix", _hash_prefix("digest", prefix_bytes))
    )
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule), F.col("verdict"), F.length("host"), rule.alias("rule")
    )
    index = rules.select(
        F.unhex(F.sha2(rule, 256)).alias("rule_digest"), precedence.alias("precedence")
    )
    index = index.groupBy("rule_digest").agg(F.max("precedence").alias("precedence"))
    index = index.withColumn("prefix", _hash_prefix("rule_digest", prefix_bytes))
    if shape.size <= broadcast_bytes:
        met = expanded.join(F.broadcast(index), "prefix", "left")
    else:
        salted = expanded.withColumn(
            "salt", F.pmod(F.hash("page_id", "host", "path"), F.lit(_NUM_SALTS))
        )
        repeated = index.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        met = salted.join(repeated, ["prefix", "salt"], "left")
    best = F.max(F.when(F.col("digest") == F.col("rule_digest"), F.col("precedence")))
    judged = met.groupBy("page_id", "host", "path", "copies").agg(
        best["rule"].alias("rule"),
        F.coalesce(best["verdict"], F.lit(default)).alias("verdict"),
    )
    return _explode_copies(judged)


def _explode_copies(rows: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say, in two steps so that no array grows with their number."""
    to_go = F.explode(F.sequence("copies", F.lit(1), F.lit(-_COPY_BATCH_SIZE)))
    each = F.explode(F.sequence(F.lit(1), F.least("to_go", F.lit(_COPY_BATCH_SIZE))))
    return (
        rows.withColumn("to_go", to_go)
        .withColumn("copy", each)
        .drop("copies", "to_go", "copy")
    )


def _validate_and_profile_rules(rules: DataFrame) -> Row:
    """Check the rules, and find their size, their deepest host and the lengths of their paths."""
    rule = F.concat("host", "path")
    is_folder = F.col("path").endswith("/")
    well_formed = F.col("host").rlike(r"\A[^/]+\z") & F.col("path").rlike(r"\A(/|\z)")
    usable = (
        F.col("verdict").isin(*VERDICTS)
        & well_formed
        & (F.length(rule) <= MAX_RULE_CHARS)
    )
    shape = rules.agg(
        F.min(
            F.when(
                ~F.coalesce(usable, F.lit(False)), F.struct("verdict", "host", "path")
            )
        ).alias("unusable"),
        F.coalesce(F.sum(F.octet_length(rule) + 128), F.lit(0)).alias("size"),
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1)).alias("labels"),
        F.collect_set(F.when(is_folder, F.length("path"))).alias("folder_ends"),
        F.collect_set(F.when(~is_folder, F.length("path"))).alias("other_ends"),
    ).first()
    if shape.unusable:
        raise ValueError(f"not a usable rule: {shape.unusable.asDict()}")
    return shape


def _build_lookup_expressions(
    labels: int, folder_ends: list[int], other_ends: list[int]
) -> Column:
    """Every host suffix with every path prefix, leaving out the depths and lengths that no rule has."""
    host, path = F.col("host"), F.col("path")
    depths = F.sequence(F.lit(1), F.least(F.lit(labels), F.size(F.split(host, r"\."))))
    suffixes = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
    )
    ends = F.concat(
        F.filter(
            F.lit(sorted(folder_ends)).cast("array<int>"),
            lambda end: F.substring(path, end, 1) == "/",
        ),
        F.filter(
            F.lit(sorted(other_ends)).cast("array<int>"),
            lambda end: end <= F.length(path),
        ),
    )
    return F.flatten(
        F.transform(
            suffixes,
            lambda suffix: F.transform(
                ends, lambda end: F.concat(suffix, F.left(path, end))
            ),
        )
    )


def _hash_prefix(digest: str, length: int) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, length)), 16, -10).cast("long")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
