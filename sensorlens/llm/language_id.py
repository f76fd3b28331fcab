"""Language identification using averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Each text is represented by the mean embedding of its hashed character n-grams. The embeddings and softmax
weights are trained by stochastic gradient descent on a bounded sample. Part of the sample is held out to
calibrate the probabilities and set the rejection thresholds. Inference uses the full text.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.batches import (
    Words,
    map_texts,
    find_run_boundaries,
    sum_runs,
    broadcast_model,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_MAX_NGRAM_LENGTH = 4
# Hold out every Nth sampled document for calibration.
_CALIBRATION_STRIDE = 5
# With fewer examples than this, calibration would overfit.
_MIN_CALIBRATION_SAMPLES = 20
_TEXT_BATCH_SIZE = 500
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, training and calibration settings.

    Training uses up to ``sample_docs`` documents, split evenly across languages. Each contributes a passage
    of up to ``passage_chars`` characters, starting at an offset derived from its hash.

    A text is rejected if its calibrated score is below ``min_score`` or its n-gram coverage (the fraction seen
    in training) is below ``min_familiar``. Both thresholds are lowered as needed so that the rejection rate
    on correctly classified calibration passages is at most ``false_rejections``.
    """

    sample_docs: int = 8000
    passage_chars: int = 600
    buckets: int = 1 << 17
    dims: int = 16
    epochs: int = 4
    rate: float = 0.3
    min_score: float = 0.5
    min_familiar: float = 0.4
    false_rejections: float = 0.005
    seed: int = 7


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``embeddings`` has one row per dimension, plus a final indicator row that is 1 for buckets seen in training.
    Logits are scaled by ``sharpness * n / (n + doubt)`` for a text with n n-grams, which lowers confidence
    on short texts.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    doubt: float = 0.0
    min_score: float = 0.0
    min_familiar: float = 0.0

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, n-gram coverage and n-gram count. The count is 0 for texts without letters."""
        words = Words.of(texts)
        bucket_ids, offsets, letter_counts = hash_subwords(
            words.vocabulary, self.embeddings.shape[1]
        )
        word_indices = words.codes.astype(np.intp)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return sum_runs(
                word_values.astype(np.float64).take(word_indices), words.bounds
            )

        sums = np.column_stack(
            [
                sum_per_text(sum_runs(row.take(bucket_ids), offsets))
                for row in self.embeddings
            ]
        )
        ngram_counts = sum_per_text(np.diff(offsets))
        means = sums / ngram_counts.clip(1)[:, None]
        return (
            means[:, :-1] @ self.weights,
            means[:, -1],
            ngram_counts * (sum_per_text(letter_counts) > 0),
        )

    def probabilities(self, logits: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * ngram_counts / (ngram_counts + self.doubt).clip(1))[
                :, None
            ]
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        logits, coverage, ngram_counts = self.evidence(texts)
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                ngram_counts == 0,
            )
        probs = self.probabilities(logits, ngram_counts)
        predictions = np.where(
            ngram_counts > 0,
            np.array(self.languages, object)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = probs.max(axis=1) * (ngram_counts > 0)
        return (
            predictions,
            scores,
            (ngram_counts == 0)
            | (scores < self.min_score)
            | (coverage < self.min_familiar),
        )


def hash_subwords(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket ids of all n-grams, each text's offset into them, and each text's letter count.

    Words are lowercased runs of Unicode letters and marks, with a boundary marker at each end.
    """
    lowercased = pc.utf8_lower(texts)
    text_offsets = np.concatenate(
        [[0], np.cumsum(pc.utf8_length(lowercased).to_numpy() + 1)]
    )
    joined_text = " ".join(
        ["", *lowercased.to_numpy(zero_copy_only=False), " " * _MAX_NGRAM_LENGTH]
    )
    codepoints = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
    char_classes = np.bincount(codepoints)
    distinct_codepoints = np.flatnonzero(char_classes)
    char_classes[distinct_codepoints] = [
        {"L": 2, "M": 1}.get(unicodedata.category(chr(codepoint))[0], 0)
        for codepoint in distinct_codepoints.tolist()
    ]
    char_classes = char_classes.astype(np.int8)[codepoints]
    n_chars = text_offsets[-1]
    in_word = char_classes > 0
    codepoints = codepoints * in_word

    hashes = np.empty((n_chars, _MAX_NGRAM_LENGTH), np.uint32)
    valid = np.empty((n_chars, _MAX_NGRAM_LENGTH), bool)
    running_hash = np.full(n_chars, 1, np.uint32)
    interior_in_word = np.ones(n_chars, bool)
    for offset in range(_MAX_NGRAM_LENGTH):
        running_hash = (
            running_hash ^ (running_hash >> 15) ^ codepoints[offset : offset + n_chars]
        ) * np.uint32(0x9E3779B1)
        if offset >= 2:
            interior_in_word &= in_word[offset - 1 : offset - 1 + n_chars]
        hashes[:, offset] = running_hash
        valid[:, offset] = (
            interior_in_word
            if offset >= 2
            else in_word[:n_chars] | in_word[offset : offset + n_chars]
        )
    ngram_offsets = np.concatenate(
        [
            [0],
            np.cumsum(
                sum_runs(
                    valid.ravel().astype(np.int32), text_offsets * _MAX_NGRAM_LENGTH
                )
            ),
        ]
    )
    letter_counts = sum_runs(
        (char_classes[:n_chars] == 2).astype(np.int32), text_offsets
    )
    return (
        ((hashes[valid] >> 8) % np.uint32(n_buckets)).astype(np.intp),
        ngram_offsets,
        letter_counts,
    )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on the rows that have both ``text`` and ``lang``. Training is deterministic."""
    passages, labels = _sample_passages(docs, config)
    languages = tuple(sorted(set(labels)))
    targets = np.searchsorted(np.array(languages, object), np.array(labels, object))
    # The sample is sorted by language, and each language's first passage is always in the training set.
    is_held_out = (
        np.arange(len(labels)) - np.searchsorted(targets, targets)
    ) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    rng = np.random.default_rng(config.seed)
    examples = pa.array(
        [*passages, *(_sample_short_span(passage, rng) for passage in passages)],
        pa.string(),
    )
    targets = np.tile(targets, 2)
    is_held_out = np.tile(is_held_out, 2)
    is_full_passage = np.arange(len(examples)) < len(passages)
    embeddings, weights = _train_sgd(
        examples.filter(~is_held_out),
        targets[~is_held_out],
        len(languages),
        config,
        rng,
    )
    model = LanguageModel(languages, embeddings, weights)
    return _calibrate_model(
        model,
        examples.filter(is_held_out),
        targets[is_held_out],
        is_full_passage[is_held_out],
        config,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus ``lang_pred``, its probability ``score``, and ``rejected``.

    Predictions use only the text, without truncation. Texts that are null or have no letters are labelled
    ``und`` with score 0 and rejected. Ties go to the language that sorts first. An untrained model labels
    every text ``und`` and does not reject texts with letters. All rows are preserved, including duplicates
    and rows with nulls. Existing columns with the same names as the three output columns are replaced.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    passthrough_columns = docs.columns if keep is None else keep
    return map_texts(
        docs,
        "text",
        passthrough_columns,
        lambda texts: model_broadcast.value.predict(texts),
        _PREDICTION_SCHEMA,
    )


def _sample_passages(
    docs: DataFrame, config: TrainingConfig
) -> tuple[list[str], list[str]]:
    """Sample passages and their language labels, deduplicating texts so that repeats cannot dominate the sample."""
    labelled_df = docs.select("text", "lang", F.xxhash64("text").alias("hash"))
    labelled_df = labelled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = (
        labelled_df.groupBy("lang")
        .agg(F.approx_count_distinct("hash"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} different values")
    if not lang_counts:
        return [], []
    docs_per_lang = config.sample_docs / len(lang_counts)
    inverse_sample_rates = F.create_map(
        *(
            F.lit(item)
            for lang, count in lang_counts
            for item in (lang, count / docs_per_lang)
        )
    )
    sample_key = (
        F.shiftrightunsigned("hash", 11)
        / float(2**53)
        * inverse_sample_rates[F.col("lang")]
    )
    start = (
        F.pmod(
            "hash", F.greatest(F.length("text") - config.passage_chars + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    passage = F.substring("text", start, config.passage_chars)
    sampled_df = (
        labelled_df.where(sample_key < 1)
        .select("lang", sample_key.alias("draw"), passage.alias("passage"))
        .distinct()
    )
    sample = sampled_df.orderBy("draw", "lang").limit(config.sample_docs).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
    return sample["passage"].to_pylist(), sample["lang"].to_pylist()


def _sample_short_span(passage: str, rng: np.random.Generator) -> str:
    """Sample a span of up to 16 words to augment the training data with short texts."""
    words = passage.split()
    length = 1 << rng.integers(5)
    start = rng.integers(max(1, len(words) - length + 1))
    return " ".join(words[start : start + length])


def _train_sgd(
    texts: pa.Array,
    targets: np.ndarray,
    n_languages: int,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy using per-example SGD with a linearly decaying learning rate."""
    examples = []
    for batch_start in range(0, len(texts), _TEXT_BATCH_SIZE):
        bucket_ids, offsets, _ = hash_subwords(
            texts.slice(batch_start, _TEXT_BATCH_SIZE), config.buckets
        )
        for target, (start, end) in zip(targets[batch_start:], pairwise(offsets)):
            if start < end:
                sorted_ids = np.sort(bucket_ids[start:end]).astype(np.int32)
                run_bounds = find_run_boundaries(sorted_ids)
                examples.append(
                    (
                        sorted_ids[run_bounds[:-1]],
                        (np.diff(run_bounds) / len(sorted_ids)).astype(np.float32),
                        target,
                    )
                )

    # Initialize embeddings to zero so that unseen n-grams do not favor any language.
    embeddings = np.zeros((config.buckets, config.dims), np.float32)
    seen = np.zeros(config.buckets, np.float32)
    weights = rng.normal(0, config.dims**-0.5, (config.dims, n_languages)).astype(
        np.float32
    )
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(config.epochs)]
    )
    for step, example_index in enumerate(order.tolist()):
        bucket_ids, frequencies, target = examples[example_index]
        learning_rate = config.rate * (1 - step / len(order))
        vectors = embeddings[bucket_ids]
        hidden = frequencies @ vectors
        error = _softmax(hidden @ weights)
        error[target] -= 1
        # Divide by the sum of squared frequencies so the mean embedding's update is independent of example length.
        embeddings[bucket_ids] = vectors - np.outer(
            frequencies * (learning_rate / (frequencies @ frequencies)), weights @ error
        )
        weights -= np.outer(
            hidden * (learning_rate / (config.dims + hidden @ hidden)), error
        )
        seen[bucket_ids] = 1
    return np.vstack([embeddings.T, seen]).copy(order="C"), weights


def _calibrate_model(
    model: LanguageModel,
    texts: pa.Array,
    targets: np.ndarray,
    is_full_passage: np.ndarray,
    config: TrainingConfig,
) -> LanguageModel:
    """Grid-search the logit scaling that maximizes held-out likelihood, then set the rejection thresholds."""
    if len(texts) < _MIN_CALIBRATION_SAMPLES:
        return model
    logits, coverage, ngram_counts = model.evidence(texts)

    def compute_log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, ngram_counts)[
                np.arange(len(targets)), targets
            ]
            + 1e-6
        ).sum()

    param_grid = product(
        np.geomspace(0.25, 16, 25).tolist(),
        [0.0, 5.0, 10.0, 20.0, 40.0, 80.0, 160.0, 320.0],
    )
    model = min(
        (
            replace(model, sharpness=scale, doubt=smoothing)
            for scale, smoothing in param_grid
        ),
        key=compute_log_loss,
    )
    probs = model.probabilities(logits, ngram_counts)
    is_correct = (
        is_full_passage & (ngram_counts > 0) & (probs.argmax(axis=1) == targets)
    )
    if not is_correct.any():
        return model
    score_cutoff, coverage_cutoff = (
        np.quantile(x[is_correct], config.false_rejections / 2)
        for x in (probs.max(axis=1), coverage)
    )
    return replace(
        model,
        min_score=min(config.min_score, score_cutoff),
        min_familiar=min(config.min_familiar, coverage_cutoff),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
