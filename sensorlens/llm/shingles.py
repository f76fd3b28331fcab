"""Convert texts to sets of hashed word shingles."""

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sensorlens.llm.batches import Words, find_run_boundaries

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size``
    words yields a single shingle, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    shingle_hashes = _hash_shingles(word_hashes, shingle_size)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_size:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            shingle_sets.append(sorted_hashes[find_run_boundaries(sorted_hashes)[:-1]])
        else:
            shingle_sets.append(
                _hash_shingles(word_hashes[start:end], max(1, end - start))
            )
    return shingle_sets


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    num_shingles = max(0, len(word_hashes) - shingle_size + 1)
    shifted = (
        word_hashes[offset : offset + num_shingles] for offset in range(shingle_size)
    )
    return reduce(
        lambda acc, word_hash: acc * _HASH_MULTIPLIER + word_hash, shifted
    ).view(np.int64)


def find_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in ``sorted_values`` and the index of each match in that array."""
    indices = np.searchsorted(sorted_values, queries)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == queries[found]
    return found, indices[found]
