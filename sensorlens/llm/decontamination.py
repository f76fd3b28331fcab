"""Detect benchmark items in documents, even with changed numbers, names and units. Uses only built-in functions.

Texts are normalized to templates: lowercase tokens, with a typed placeholder for every number, name and unit.
Sliding windows (n-grams) of the document templates are hash-joined with those of the item templates. Windows
with the same document-to-item offset form an alignment, which counts only if its substitutions are consistent:
a value repeated in the item is also repeated in the document, and distinct names stay distinct.

Document windows that occur in no item are filtered out before the shuffle: by a broadcast semi join if the
item keys are few enough, and otherwise by a fixed-size Bloom filter, which allows a few false positives.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.frames import MAX_BROADCAST_ROWS, broadcast_if_small, skew_join
from sensorlens.operators.membership import KeyBloomFilter
from sensorlens.session import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# A word, a number, or a currency or percent sign adjacent to a number. Each ideograph is its own token.
_TOKEN = (
    r"[\p{L}\p{M}&&[^\u3040-\u9fff]]++|[\u3040-\u9fff]|[0-9]++(?:[.,][0-9]++)*+|\p{N}++"
    r"|[$€£¥](?=[0-9])|%(?<=[0-9]%)"
)
_CAPITALIZED = r"\A\p{Lu}\p{M}*\p{Ll}"

# Spelled-out English numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen""".split()
# Units of length, weight, volume, time, speed, money, data and proportion.
UNITS = """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters inch
    inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds
    ton tons ml liter liters litre litres cup cups gallon gallons second seconds minute minutes hour hours day days
    week weeks month months year years mph kph $ € £ ¥ cent cents dollar dollars euro euros yen kb mb gb tb % percent
    degree degrees""".split()
# Common English sentence openers, which are not treated as names when capitalized.
OPENERS = """after all an and are as at before but by calculate can compute did do does each every explain find for
    from given he her his how if in is it its let of on she so suppose that the their then there these they this
    to was we what when where which while who why with write you""".split()


@dataclass(frozen=True)
class MatchRules:
    """Match thresholds: a document contains an item if ``min_tokens`` or ``min_share`` of the item's tokens match.

    Windows have ``window`` tokens; a shorter item is a single window. A window with fewer than ``min_words``
    non-placeholder tokens is too generic to use as a template, so its values must match too.
    Items with fewer than ``min_words`` tokens never match.

    The remaining settings affect only performance: ``broadcast_windows`` is the maximum number of item windows
    whose keys are broadcast, ``stock_items`` is the number of items that must share a window for it to count as
    a common phrase, and ``lane_rows`` is the target number of rows per salt bucket in skew joins.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 13
    min_share: float = 0.6
    broadcast_windows: int = MAX_BROADCAST_ROWS
    stock_items: int = 16
    lane_rows: int = 200_000

    def suffice(self, matched_tokens: Column, item_tokens: Column) -> Column:
        return (matched_tokens >= self.min_tokens) | (
            matched_tokens / item_tokens >= self.min_share
        )


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), 0)


def _normalize_token(token: Column, lowered: Column) -> Column:
    is_name = (token != lowered) & ~lowered.isin(OPENERS) & token.rlike(_CAPITALIZED)
    return (
        F.when(((token < ":") & (token >= "0")) | lowered.isin(NUMBER_WORDS), NUMBER)
        .when(lowered.isin(UNITS), UNIT)
        .when(is_name, NAME)
        .otherwise(lowered)
    )


def template(words: Column) -> Column:
    """Map each token to its placeholder or lowercase form, ignoring context so that embedded items still match."""
    return F.zip_with(
        words, F.transform(words, lambda word: F.lower(word)), _normalize_token
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item.

    The columns are ``doc_id``, ``text_hash`` (which distinguishes texts that share an id), ``item_id``,
    ``matched_tokens``, ``coverage`` (the fraction of the item's tokens matched) and ``reparameterized`` (whether
    any placeholder's value differs). Items with identical tokens are deduplicated, keeping the smallest id.
    """
    windows = materialize(_build_item_windows(benchmark, rules))
    aligned_tokens = F.arrays_zip("slots", "item_words", "words")
    token_pairs = (
        _window_pairs(materialize(_hits(docs, windows, rules)), windows, rules)
        .select("*", "doc.*")
        .withColumn("words", F.slice("words", 1, F.size("slots")))
        .where(template(F.col("words")) == F.col("slots"))
        .withColumn("words", F.transform("words", lambda word: F.lower(word)))
        .where(F.col("is_template") | (F.col("words") == F.col("item_words")))
        .select("*", F.posexplode(aligned_tokens).alias("step", "pair"))
        .withColumns(
            {
                "shift": F.col("start") - F.col("item_start"),
                "place": F.col("item_start") + F.col("step"),
            }
        )
    )
    match_keys = ["doc_id", "text_hash", "item_id", "item_hash", "item_tokens"]
    substitution = F.expr(
        "struct(place, pair.slots AS slot, pair.item_words AS was, pair.words AS `is`)"
    )
    alignments = token_pairs.groupBy(*match_keys, "shift").agg(
        F.collect_set(substitution).alias("filled")
    )
    matched_positions = (
        alignments.where(_is_consistent_substitution(F.col("filled")))
        .select(*match_keys, F.inline("filled"))
        .groupBy(*match_keys, "place")
        .agg(F.bool_and(F.col("was") != F.col("is")).alias("changed"))
    )
    return (
        matched_positions.groupBy(*match_keys)
        .agg(
            F.count("*").alias("matched_tokens"),
            F.bool_or("changed").alias("reparameterized"),
        )
        .withColumn("coverage", F.col("matched_tokens") / F.col("item_tokens"))
        .where(rules.suffice(F.col("matched_tokens"), F.col("item_tokens")))
        .select(
            "doc_id",
            "text_hash",
            "item_id",
            "matched_tokens",
            "coverage",
            "reparameterized",
        )
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage match for each row of ``docs``.

    Coverage ties are broken by the smallest ``item_id``. Null and empty texts on either side never match, and
    long texts are not truncated. Null ids are treated like any other id, and duplicate rows are preserved.
    Other columns are ignored. An empty benchmark marks every document clean; empty ``docs`` gives an empty result.
    """
    ranked_match = F.struct(
        -F.col("coverage"), "item_id", "matched_tokens", "coverage", "reparameterized"
    )
    matches = find_benchmark_matches(docs, benchmark, rules).groupBy(
        "doc_id", "text_hash"
    )
    matches = materialize(
        matches.agg(F.count("*").alias("n_items"), F.min(ranked_match).alias("best"))
    )
    doc_keys = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    join_condition = doc_keys["doc_id"].eqNullSafe(matches["doc_id"]) & (
        doc_keys["text_hash"] == matches["text_hash"]
    )
    return doc_keys.join(matches, join_condition, "left").select(
        doc_keys["doc_id"],
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.matched_tokens", F.lit(0)).alias("matched_tokens"),
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("best.reparameterized", F.lit(False)).alias("reparameterized"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`contamination` does not flag, with all their columns."""
    matches = materialize(
        find_benchmark_matches(docs, benchmark, rules)
        .select("doc_id", "text_hash")
        .distinct()
    )
    join_condition = docs["doc_id"].eqNullSafe(matches["doc_id"]) & (
        F.xxhash64(docs["text"]) == matches["text_hash"]
    )
    return docs.join(broadcast_if_small(matches), join_condition, "left_anti")


def _build_item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Build each item's sliding windows from both its original and lowercased tokens, to match single-case copies."""
    items = benchmark.groupBy(tokens(F.col("text")).alias("written")).agg(
        F.min("item_id").alias("item_id")
    )
    n_tokens = F.size("written")
    width = F.least(F.size("written"), F.lit(rules.window))
    start = F.col("item_start") + 1
    key = F.aggregate(
        "slots",
        F.lit(0).cast("long"),
        lambda acc, token: F.xxhash64(acc, F.xxhash64(token)),
    )
    return (
        items.where(n_tokens >= max(1, rules.min_words))
        .withColumn("lowered", F.transform("written", lambda word: F.lower(word)))
        .withColumn(
            "form",
            F.explode(F.array(template(F.col("written")), template(F.col("lowered")))),
        )
        .withColumn("item_start", F.explode(F.sequence(F.lit(0), n_tokens - width)))
        .select(
            "item_id",
            F.xxhash64("written").alias("item_hash"),
            n_tokens.alias("item_tokens"),
            "item_start",
            F.slice("form", start, width).alias("slots"),
            F.slice("lowered", start, width).alias("item_words"),
        )
        .distinct()
        .withColumn(
            "is_template",
            F.size(F.filter("slots", lambda token: ~_is_placeholder(token)))
            >= rules.min_words,
        )
        .withColumn("key", key)
    )


def _hits(docs: DataFrame, windows: DataFrame, rules: MatchRules) -> DataFrame:
    """Return document windows that may match an item. The ``doc`` struct (id, text hash) is a null-safe join key."""
    n_windows, widths = windows.agg(
        F.count("*"), F.collect_set(F.size("item_words"))
    ).first()
    doc_windows = _build_document_windows(docs, sorted(widths) or [rules.window])
    if n_windows <= rules.broadcast_windows:
        hits = doc_windows.join(
            F.broadcast(windows.select("key").distinct()), "key", "left_semi"
        )
    else:
        hits = KeyBloomFilter(windows, ["key"])(doc_windows)
    return hits.select(
        F.struct("doc_id", "text_hash").alias("doc"), "start", "key", "words"
    )


def _window_pairs(hits: DataFrame, windows: DataFrame, rules: MatchRules) -> DataFrame:
    """Join hits with item windows, pruning only document-item pairs that cannot match.

    A common phrase would cross join all documents and items that contain it. If an item's common phrases cannot
    reach the match threshold alone, they are joined only with documents that hit one of its other windows.
    """
    item_counts = windows.groupBy("key").agg(
        F.count_distinct("item_hash").alias("items")
    )
    common_windows = windows.join(
        item_counts.where(F.col("items") >= rules.stock_items), "key", "left_semi"
    )
    position = F.explode(
        F.sequence("item_start", F.col("item_start") + F.size("slots") - 1)
    )
    items_below_threshold = (
        common_windows.select("item_hash", "item_tokens", position.alias("place"))
        .groupBy("item_hash", "item_tokens")
        .agg(F.count_distinct("place").alias("stock_tokens"))
        .where(~rules.suffice(F.col("stock_tokens"), F.col("item_tokens")))
    )
    deferred = materialize(
        common_windows.join(items_below_threshold, "item_hash", "left_semi")
    )
    if deferred.isEmpty():
        return skew_join(hits, windows, "key", rules.lane_rows)
    direct_pairs = skew_join(
        hits,
        windows.join(deferred, ["item_hash", "key"], "left_anti"),
        "key",
        rules.lane_rows,
    )
    candidates = materialize(direct_pairs.select("doc", "item_hash").distinct())
    candidate_windows = skew_join(candidates, deferred, "item_hash", rules.lane_rows)
    return direct_pairs.unionByName(hits.join(candidate_windows, ["doc", "key"]))


def _build_document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per document, token position and width, with the window's ``key`` and ``words``."""
    keys = [F.lit(0).cast("long")]
    for offset in range(widths[-1]):
        keys.append(F.xxhash64(keys[-1], F.get("hashes", F.col("start") + offset)))
    key = (
        keys[widths[0]]
        if len(widths) == 1
        else F.explode(F.array_distinct(F.array(*(keys[n] for n in widths))))
    )
    words = F.array(
        *(F.get("written", F.col("start") + offset) for offset in range(widths[-1]))
    )
    return (
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            tokens(F.col("text")).alias("written"),
        )
        .withColumn(
            "hashes",
            F.transform(template(F.col("written")), lambda token: F.xxhash64(token)),
        )
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(0), F.greatest(F.size("hashes") - widths[0], F.lit(0)))
            ),
        )
        .select("doc_id", "text_hash", "start", key.alias("key"), words.alias("words"))
    )


def _is_placeholder(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _is_consistent_substitution(substitutions: Column) -> Column:
    """Check that each item value maps to a single document value, and that distinct names stay distinct."""

    def count_distinct(entries: Column, *fields: str) -> Column:
        return F.size(
            F.array_distinct(
                F.transform(
                    entries, lambda x: F.concat_ws(" ", *(x[f] for f in fields))
                )
            )
        )

    placeholders = F.filter(substitutions, lambda token: _is_placeholder(token["slot"]))
    names = F.filter(substitutions, lambda token: token["slot"] == NAME)
    return (
        count_distinct(placeholders, "was", "is") == count_distinct(placeholders, "was")
    ) & (count_distinct(names, "was", "is") == count_distinct(names, "is"))
