"""Longest common subsequence (LCS) alignment in linear space."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def longest_common_subsequence(
    source: Sequence[int], target: Sequence[int]
) -> list[int]:
    """Return the ascending positions in `source` of a longest common subsequence with `target`."""
    common = set(source).intersection(target)
    positions = [position for position, value in enumerate(source) if value in common]
    left = [source[position] for position in positions]
    right = [value for value in target if value in common]
    return [positions[index] for index in _align(left, right, 0)]


def _align(left: list[int], right: list[int], offset: int) -> Iterator[int]:
    """Yield LCS positions in `left`, shifted by `offset`, using Hirschberg's algorithm.

    The common prefix and suffix are trimmed first, which usually leaves nothing to align.
    """
    prefix_len = _common_prefix_length(left, right)
    left = left[prefix_len:]
    right = right[prefix_len:]
    suffix_len = _common_prefix_length(left[::-1], right[::-1])
    left = left[: len(left) - suffix_len]
    right = right[: len(right) - suffix_len]

    yield from range(offset, offset + prefix_len)
    offset += prefix_len
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and right:
        mid = len(left) // 2
        forward = _lcs_lengths_by_prefix(left[:mid], right)
        backward = _lcs_lengths_by_prefix(left[mid:][::-1], right[::-1])[::-1]
        split_index = int(np.argmax(forward + backward))
        yield from _align(left[:mid], right[:split_index], offset)
        yield from _align(left[mid:], right[split_index:], offset + mid)
    yield from range(offset + len(left), offset + len(left) + suffix_len)


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (index for index, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _lcs_lengths_by_prefix(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of `left` and each prefix of `right`."""
    right_values = np.array(right, np.int64)
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        candidate_lengths = np.where(
            right_values == value, lengths[:-1] + 1, lengths[1:]
        )
        np.maximum.accumulate(candidate_lengths, out=lengths[1:])
    return lengths
