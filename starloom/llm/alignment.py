"""Longest common subsequence (LCS) of two hash sequences, computed in linear memory."""

import numpy as np


def find_lcs_indices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the ascending indices into `left` of a longest common subsequence with `right`."""
    candidate_indices = np.flatnonzero(np.isin(left, right))
    if not len(candidate_indices):
        return candidate_indices
    return candidate_indices[
        _align_hirschberg(left[candidate_indices], right[np.isin(right, left)], 0)
    ]


def _align_hirschberg(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    """Match the common prefix and suffix, then align the rest with Hirschberg's algorithm."""
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    suffix_indices = range(offset + len(left) - suffix_len, offset + len(left))
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    indices = list(range(offset, offset + prefix_len))
    offset = offset + prefix_len
    if len(left) == 1 and left[0] in right:
        indices.append(offset)
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        scores = (
            _compute_lcs_lengths(left[:mid], right)
            + _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        split_index = int(scores.argmax())
        indices += _align_hirschberg(left[:mid], right[:split_index], offset)
        indices += _align_hirschberg(left[mid:], right[split_index:], offset + mid)
    return [*indices, *suffix_indices]


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of `left` with each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value))
        )
    return lengths


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_len] != right[:min_len])
    return int(mismatches[0]) if len(mismatches) else min_len
