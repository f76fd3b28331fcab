"""PII detection and masking with weak supervision, using only built-in Spark functions.

Regexes extract candidate spans, and pattern, gazetteer and context labelers vote on them. A single aggregation
counts the candidates across the corpus by kind, votes and traits, producing a table of bounded size.
Expectation-maximization on that table estimates each labeler's accuracy, and the resulting soft labels train
a logistic span classifier. Its weights are passed back to Spark as literals, so detection needs no shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.logistic import fit_logistic, sigmoid
from sensorlens.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    TRAITS,
    PiiKind,
    traits,
    votes,
)
from sensorlens.llm.spans import bind_once, find_match_spans, replace_spans

MIN_PROBABILITY = 0.6

# Prior on labeler accuracy: its mean, and its strength as a pseudo-count of votes.
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 20
# Labelers are assumed to be better than chance, which identifies which of the two latent classes is PII.
_ACCURACY_RANGE = (0.55, 0.995)
# The soft label used when every labeler abstains, and the prior for the classifier's bias.
_UNSUPPORTED_PROBABILITY = 0.1
_PRIOR_BIAS = -0.8
_MAX_ROUNDS = 500


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies and logistic classifier weights for one PII kind."""

    accuracies: tuple[float, ...]
    bias: float
    vote_weights: tuple[float, ...]
    trait_weights: tuple[tuple[float, ...], ...]

    def probability(self, candidate: Column) -> Column:
        logit = F.lit(self.bias)
        for i, weight in enumerate(self.vote_weights):
            logit += candidate["votes"][i] * weight
        for i, weights in enumerate(self.trait_weights):
            logit += F.lit(list(weights))[candidate["traits"][i]]
        return 1 / (1 + F.exp(-logit))


SpanModel = Mapping[str, SpanClassifier]


def estimate_accuracies(
    vote_matrix: np.ndarray, counts: np.ndarray, certain: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and the PII probability for each row of votes.

    Assumes that labeler errors are independent. Rows marked ``certain`` are known to be PII.
    """
    accuracies = np.full(vote_matrix.shape[1], _PRIOR_ACCURACY)
    voted = vote_matrix != 0
    for _ in range(_MAX_ROUNDS):
        pii_probs = np.where(
            certain, 1.0, sigmoid(vote_matrix @ np.log(accuracies / (1 - accuracies)))
        )
        correct_votes = counts @ (
            voted
            * np.where(vote_matrix > 0, pii_probs[:, None], 1 - pii_probs[:, None])
        )
        estimate = (correct_votes + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ voted + _PRIOR_VOTES
        )
        accuracies, prev_accuracies = estimate.clip(*_ACCURACY_RANGE), accuracies
        if np.abs(accuracies - prev_accuracies).max() < 1e-7:
            break
    return accuracies, np.where(voted.any(axis=1), pii_probs, _UNSUPPORTED_PROBABILITY)


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit one classifier per PII kind on the candidates in all texts. A kind with no candidates uses the prior."""
    candidates = docs.select(
        F.inline(_extract_candidates(F.col("text"), lambda kind, spans: spans))
    )
    count_rows = sorted(
        candidates.groupBy("kind", "votes", "traits", "certain").count().collect()
    )
    return {
        kind.name: _fit_span_classifier(
            [row for row in count_rows if row.kind == kind.name]
        )
        for kind in PII_KINDS
    }


def detect_pii_spans(
    text: Column, model: SpanModel, min_probability: float = MIN_PROBABILITY
) -> Column:
    """Return the PII spans in a text, ordered by ``PII_KINDS`` and then by position.

    Each span has ``kind``, ``start``, ``end`` (code points, end exclusive), the classifier's ``probability``,
    and ``certain``, which marks a well-formed email address, IP address, card number or international phone
    number. Those are always kept; other candidates must reach ``min_probability``. Spans of different kinds
    may overlap.
    """

    def score_and_filter(kind: PiiKind, candidates: Column) -> Column:
        def score_span(candidate: Column) -> Column:
            fields = (
                candidate[name].alias(name)
                for name in ("kind", "start", "end", "certain")
            )
            return F.struct(
                *fields, model[kind.name].probability(candidate).alias("probability")
            )

        return F.filter(
            F.transform(candidates, score_span),
            lambda span: span["certain"] | (span["probability"] >= min_probability),
        )

    return _extract_candidates(text, score_and_filter)


def find_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add a ``spans`` column by applying :func:`detect_pii_spans` to ``text``.

    If ``model`` is omitted, one is fitted on ``docs``. Rows are scored independently and all are kept,
    including duplicates and rows with nulls. Null or empty texts have no spans, and long texts are not
    truncated. An existing ``spans`` column is overwritten.
    """
    return docs.withColumn(
        "spans", detect_pii_spans(F.col("text"), model or fit_span_model(docs))
    )


def mask_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each span that :func:`find_pii` detects with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are masked as one. Texts without spans, including nulls, are left unchanged.
    """

    def redact(spans: Column) -> Column:
        return replace_spans(
            F.col("text"),
            spans,
            lambda span: F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")),
        )

    return docs.withColumn(
        "text",
        bind_once(
            detect_pii_spans(F.col("text"), model or fit_span_model(docs)), redact
        ),
    )


def _extract_candidates(
    text: Column, postprocess: Callable[[PiiKind, Column], Column]
) -> Column:
    """Extract candidate spans with their votes and traits, applying ``postprocess`` to each kind's array."""
    triggers = list(dict.fromkeys(kind.trigger for kind in PII_KINDS if kind.trigger))

    def extract_for_kind(kind: PiiKind, flags: Column) -> Column:
        def build_candidate(span: Column, span_votes: Column) -> Column:
            return F.struct(
                F.lit(kind.name).alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
                (
                    F.lit(kind.certain) & (span_votes[LABELERS.index("format")] == 1)
                ).alias("certain"),
                span_votes.alias("votes"),
                F.array(*traits(span)).alias("traits"),
            )

        def apply_labelers(span: Column) -> Column:
            return bind_once(
                F.array(*votes(kind, span)),
                lambda span_votes: build_candidate(span, span_votes),
            )

        search_text = (
            F.when(flags[triggers.index(kind.trigger)], text) if kind.trigger else text
        )
        return postprocess(
            kind,
            F.transform(find_match_spans(search_text, kind.pattern), apply_labelers),
        )

    trigger_flags = F.array(*(text.rlike(f"[{characters}]") for characters in triggers))
    return bind_once(
        trigger_flags,
        lambda flags: F.concat(*(extract_for_kind(kind, flags) for kind in PII_KINDS)),
    )


def _fit_span_classifier(rows: list) -> SpanClassifier:
    vote_matrix = np.array([row.votes for row in rows], int).reshape(-1, len(LABELERS))
    trait_matrix = np.array([row.traits for row in rows], int).reshape(-1, len(TRAITS))
    counts = np.array([row["count"] for row in rows], float)
    accuracies, soft_labels = estimate_accuracies(
        vote_matrix, counts, np.array([row.certain for row in rows], bool)
    )

    cardinalities = list(TRAITS.values())
    features = np.column_stack(
        [
            np.ones(len(vote_matrix)),
            vote_matrix,
            *(np.eye(n)[codes] for n, codes in zip(cardinalities, trait_matrix.T)),
        ]
    )
    prior = np.concatenate(
        [
            [_PRIOR_BIAS],
            np.log(accuracies / (1 - accuracies)),
            np.zeros(sum(cardinalities)),
        ]
    )
    weights = fit_logistic(features, soft_labels, counts, prior)
    weight_groups = np.split(
        weights, np.cumsum([1, len(LABELERS), *cardinalities[:-1]])
    )
    (bias,), vote_weights, *trait_weights = (
        tuple(group.tolist()) for group in weight_groups
    )
    return SpanClassifier(
        tuple(accuracies.tolist()), bias, vote_weights, tuple(trait_weights)
    )
