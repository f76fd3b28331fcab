"""Trailing window aggregations over arrays of complete groups, each contiguous and sorted by time.

As in :mod:`sensorlens.functions.moments`, summaries are merged and never subtracted.
"""

import numpy as np

# Parallel arrays of the count, mean and population variance of each range of values.
Summaries = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_monotonic_timeline(
    times: np.ndarray, is_group_start: np.ndarray, max_gap: int
) -> np.ndarray:
    """Build one monotonic timeline for all groups, with gaps capped at ``max_gap`` and groups ``max_gap`` apart."""
    return np.where(
        is_group_start, max_gap, np.minimum(np.diff(times, prepend=times[:1]), max_gap)
    ).cumsum()


def running_totals(values: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Compute each group's cumulative sum separately, so an outlier cannot cause precision loss in other groups."""
    return np.concatenate(
        [
            group.cumsum()
            for group in np.split(values, np.flatnonzero(is_group_start)[1:])
        ]
    )


def range_moments(
    values: np.ndarray, valid_mask: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Summaries:
    """Compute the moments of the values selected by ``valid_mask`` in each half-open range ``[start, end)``.

    Each range is decomposed into blocks of 1, 2, 4, ... values, one per set bit of its length.
    """
    blocks = valid_mask.astype(float), values, np.zeros(len(values))
    result = tuple(np.zeros(len(starts)) for _ in blocks)
    offsets, lengths = starts.copy(), ends - starts
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        block_size = 1 << bit
        if half_size := block_size // 2:
            blocks = _merged(
                _take_summaries(blocks, slice(-half_size)),
                _take_summaries(blocks, slice(half_size, None)),
            )
        range_indices = np.flatnonzero(lengths & block_size)
        for statistic, merged in zip(
            result,
            _merged(
                _take_summaries(result, range_indices),
                _take_summaries(blocks, offsets[range_indices]),
            ),
        ):
            statistic[range_indices] = merged
        offsets[range_indices] += block_size
    return result


def _take_summaries(summaries: Summaries, indices: np.ndarray | slice) -> Summaries:
    return tuple(statistic[indices] for statistic in summaries)


def _merged(left: Summaries, right: Summaries) -> Summaries:
    (left_count, left_mean, left_variance), (
        right_count,
        right_mean,
        right_variance,
    ) = (left, right)
    count = left_count + right_count
    divisor = np.maximum(count, 1)
    left_weight = left_count / divisor
    right_weight = right_count / divisor
    delta = right_mean - left_mean
    return (
        count,
        left_mean + delta * right_weight,
        left_variance * left_weight
        + right_variance * right_weight
        + (delta * left_weight) * (delta * right_weight),
    )
