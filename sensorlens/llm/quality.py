"""Document quality scoring from text and source, using hierarchical empirical Bayes.

A classifier predicts the probability that each text is high quality, and these scores are summed per path,
per host and globally. A host's quality rate (its fraction of high-quality documents) has a beta prior centered
on the global rate, and a path's has one centered on its host's rate, with variances estimated across all
groups. Sites with few documents are therefore shrunk toward the parent level. A document's posterior is the
leave-one-out rate of its path, updated with the evidence from its text.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.batches import map_texts
from sensorlens.llm.logistic import fit_logistic
from sensorlens.operators.shards import salted_join
from sensorlens.session import materialize

# Maximum number of labeled documents used to fit the classifier.
SAMPLE_DOCS = 30_000

SIGNALS = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "distinct_words",
    "commonest_word",
    "distinct_word_pairs",
    "distinct_lines",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
)

# Masks of the bytes counted by each of the last four signals.
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in characters for byte in range(256)]
        for characters in (
            string.ascii_uppercase,
            string.digits,
            ".,",
            set(string.punctuation) - set(".,"),
        )
    ],
    np.float64,
)
# Quantiles used as knots for each signal, with a separate slope between each adjacent pair.
_QUANTILES = (0.0, 0.02, 0.05, 0.15, 0.5, 0.85, 0.95, 0.98, 1.0)
# Minimum and maximum prior strength at each level, as a pseudo-count of documents.
_PRIOR_STRENGTH_RANGE = (1.0, 1e6)
_PROBABILITY_EPSILON = 1e-9


def compute_text_signals(text: str | None) -> list[float] | None:
    """Compute ``SIGNALS`` over the full text, or return None if it has no words."""
    words = (text or "").split()
    if not words:
        return None
    word_counts = Counter(words)
    lines = [line for line in text.split("\n") if line]
    encoded = np.frombuffer(text.encode(), np.uint8)
    return [
        math.log(len(words)),
        math.log(len(text) / len(words)),
        math.log(len(words) / len(lines)),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        (len(set(pairwise(words))) + 1) / len(words),
        sum(map(len, set(lines))) / sum(map(len, lines)),
        *(_BYTE_CLASSES @ np.bincount(encoded, minlength=256) / len(encoded)).tolist(),
    ]


def with_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``host``, ``path`` and ``signals`` per row, materialized so texts are read only once."""

    def compute_batch(texts: pa.Array) -> list[list]:
        return [[compute_text_signals(text) for text in texts.to_pylist()]]

    inputs = docs.select("doc_id", "text", "host", "path").fillna(
        {"host": "", "path": ""}
    )
    return materialize(
        map_texts(
            inputs,
            "text",
            ["doc_id", "host", "path"],
            compute_batch,
            "signals array<double>",
        )
    )


@dataclass(frozen=True)
class TextClassifier:
    """A logistic model that is piecewise linear in each signal.

    Each ramp (signal, low, high, weight) contributes 0 below ``low`` and its full weight above ``high``.
    ``base_rate`` is the fraction of high-quality documents in the training sample.
    """

    base_rate: float
    bias: float
    ramps: tuple[tuple[int, float, float, float], ...]

    def logit(self, signals_col: str) -> Column:
        terms = (
            f"{weight!r}D * least(1D, greatest(0D, ({signals_col}[{signal}] - ({low!r}D)) / {high - low!r}D))"
            for signal, low, high, weight in self.ramps
        )
        return F.expr(" + ".join([f"{self.bias!r}D", *terms]))


def fit_text_classifier(
    signals: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS
) -> TextClassifier:
    """Fit the classifier on at most ``sample_docs`` labeled documents, sampled by lowest ``doc_id`` hash.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Other values and nulls are ignored, and multiple labels
    for a document are averaged. With no labels, the classifier predicts 0.5 for every text.
    """
    doc_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    labeled = signals.where("signals IS NOT NULL").join(doc_labels, "doc_id")
    # Downsample first so that tasks do not each send a full top-N to the single task that enforces the limit.
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(2**53)
    downsampled = labeled.where(sample_key * labeled.count() < sample_docs).orderBy(
        sample_key, "signals"
    )
    sample = downsampled.select("signals", "quality").limit(sample_docs).toArrow()
    if not len(sample):
        return TextClassifier(0.5, 0.0, ())
    signal_matrix = (
        sample["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(SIGNALS))
    )
    targets = sample["quality"].to_numpy()
    base_rate = float((targets.sum() + 1) / (len(targets) + 2))
    ramps = [
        (signal, low, high)
        for signal, values in enumerate(signal_matrix.T)
        for low, high in pairwise(
            np.unique(np.quantile(values, _QUANTILES).round(9)).tolist()
        )
    ]
    ramp_features = (
        ((signal_matrix[:, signal] - low) / (high - low)).clip(0, 1)
        for signal, low, high in ramps
    )
    prior = np.array([math.log(base_rate / (1 - base_rate)), *[0.0] * len(ramps)])
    ones = np.ones(len(targets))
    bias, *weights = fit_logistic(
        np.column_stack([ones, *ramp_features]), targets, ones, prior, penalty=0.1
    ).tolist()
    return TextClassifier(
        base_rate, bias, tuple((*ramp, weight) for ramp, weight in zip(ramps, weights))
    )


def score_quality(
    signals: DataFrame, classifier: TextClassifier, min_quality: float = 0.5
) -> DataFrame:
    """Score every row produced by :func:`with_signals`.

    Returns ``doc_id``, ``host``, ``path``, ``text_score`` (classifier only), ``host_score`` and
    ``path_score`` (shrinkage estimates of their quality rates), ``quality_score`` (the posterior) and ``kept``
    (whether the posterior is at least ``min_quality``).

    A null host or path is treated as an empty string. A text that is null or has no words scores 0, has ``kept``
    set to false and is excluded from site statistics. Rows are not deduplicated: each is scored and counted
    regardless of its ID. Empty input produces an empty result.
    """
    text_score = F.when(
        F.col("signals").isNotNull(),
        _clip_probability(_sigmoid(classifier.logit("signals"))),
    )
    scored = materialize(
        signals.select("doc_id", "host", "path", text_score.alias("text_score"))
    )
    site_posteriors, path_strength = _compute_site_posteriors(
        scored.where("text_score IS NOT NULL")
    )
    leave_one_out_rate = (
        F.col("path_good") - F.col("text_score") + path_strength * F.col("path_prior")
    ) / (F.col("path_docs") - 1 + path_strength)
    log_likelihood_ratio = _logit(F.col("text_score")) - _logit(
        F.lit(classifier.base_rate)
    )
    quality = F.coalesce(
        _sigmoid(_logit(_clip_probability(leave_one_out_rate)) + log_likelihood_ratio),
        F.lit(0.0),
    )
    return salted_join(
        scored, site_posteriors, ["host", "path"], "doc_id", "left"
    ).select(
        "doc_id",
        "host",
        "path",
        F.coalesce("text_score", F.lit(0.0)).alias("text_score"),
        "host_score",
        "path_score",
        quality.alias("quality_score"),
        (F.col("text_score").isNotNull() & (quality >= min_quality)).alias("kept"),
    )


def _compute_site_posteriors(scored: DataFrame) -> tuple[DataFrame, float]:
    """Return the path and host posteriors, one row per path, and the strength of the path prior."""
    n_docs = F.col("docs")
    score_sum = F.col("good")
    sum_squares = F.col("squares")
    path_stats = materialize(
        scored.groupBy("host", "path").agg(
            F.count("*").cast("double").alias("docs"),
            F.sum("text_score").alias("good"),
            F.sum(F.col("text_score") ** 2).alias("squares"),
        )
    )
    host_terms = {
        "docs": n_docs,
        "good": score_sum,
        "squares": sum_squares,
        "by_path": score_sum**2 / n_docs,
        "sizes": n_docs**2,
    }
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.count("*").alias("paths"),
            *(F.sum(x).alias(name) for name, x in host_terms.items()),
        )
    )
    global_rate, host_strength, path_strength = _estimate_priors(host_stats)

    path_totals = path_stats.select(
        "host", "path", n_docs.alias("path_docs"), score_sum.alias("path_good")
    )
    path_prior = (score_sum - F.col("path_good") + host_strength * global_rate) / (
        n_docs - F.col("path_docs") + host_strength
    )
    posteriors = {
        "host_score": (score_sum + host_strength * global_rate)
        / (n_docs + host_strength),
        "path_prior": path_prior,
        "path_score": (F.col("path_good") + path_strength * path_prior)
        / (F.col("path_docs") + path_strength),
    }
    joined = salted_join(
        path_totals, host_stats.select("host", "docs", "good"), ["host"], "path"
    )
    return joined.withColumns(posteriors).drop("docs", "good"), path_strength


def _estimate_priors(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the global quality rate and the host and path prior strengths, as document pseudo-counts.

    A nested ANOVA decomposes the score variance into host, path and document components. Each prior's
    strength is the ratio of within-group to between-group variance.
    """
    terms = {
        "hosts": "1",
        "paths": "paths",
        "docs": "docs",
        "good": "good",
        "squares": "squares",
        "by_path": "by_path",
        "by_host": "good * good / docs",
        "host_sizes": "docs * docs",
        "path_sizes": "sizes",
        "path_shares": "sizes / docs",
    }
    total = host_stats.agg(
        *(F.expr(f"sum({term})").alias(name) for name, term in terms.items())
    ).first()
    if not total.docs:
        return 0.5, _PRIOR_STRENGTH_RANGE[1], _PRIOR_STRENGTH_RANGE[1]

    def variance(sum_squares: float, weight: float) -> float:
        return max(0.0, sum_squares / weight) if weight > _PROBABILITY_EPSILON else 0.0

    def prior_strength(within: float, between: float) -> float:
        return float(
            np.clip(
                within / between if between > _PROBABILITY_EPSILON else math.inf,
                *_PRIOR_STRENGTH_RANGE,
            )
        )

    global_rate = total.good / total.docs
    residual_dof = total.docs - total.paths
    doc_var = (
        variance(total.squares - total.by_path, residual_dof)
        if residual_dof
        else global_rate * (1 - global_rate)
    )
    path_var = variance(
        total.by_path - total.by_host - (total.paths - total.hosts) * doc_var,
        total.docs - total.path_shares,
    )
    explained = (total.hosts - 1) * doc_var + (
        total.path_shares - total.path_sizes / total.docs
    ) * path_var
    host_var = variance(
        total.by_host - total.good * global_rate - explained,
        total.docs - total.host_sizes / total.docs,
    )
    return (
        global_rate,
        prior_strength(doc_var + path_var, host_var),
        prior_strength(doc_var, path_var),
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _clip_probability(probability: Column) -> Column:
    return F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
