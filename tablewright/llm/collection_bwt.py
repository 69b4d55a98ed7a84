"""Suffix sorting for string collections using the Bauer-Cox-Rosone (BCR) algorithm.

Construction starts from the empty suffix of every string and proceeds column by column. Each
iteration prepends one symbol to the current suffix of every string that reaches that column. The
partial Burrows-Wheeler transform (BWT) gives the positions and longest common prefix (LCP) values
of the extended suffixes, which are then inserted in one sequential merge.
"""

from typing import NamedTuple

import numpy as np


class SuffixArray(NamedTuple):
    """A generalized suffix array. Ties follow input order, and no suffix spans two strings.

    ``starts`` holds offsets into the concatenated strings. ``bwt`` is the byte preceding each
    suffix plus one, or 0 for a whole string. ``lcp`` is the length in bytes of the longest common
    prefix with the previous suffix.
    """

    starts: np.ndarray
    bwt: np.ndarray
    lcp: np.ndarray


def build_suffix_array(data: np.ndarray, lengths: np.ndarray) -> SuffixArray:
    """Sort the suffixes of the strings concatenated in ``data``, with empty suffixes first."""
    n_strings = len(lengths)
    string_starts = np.cumsum(lengths) - lengths
    symbols = data.astype(np.min_scalar_type(int(data.max(initial=0)) + 1)) + 1
    bwt = np.zeros(n_strings, symbols.dtype)
    lcp = np.zeros(n_strings, np.min_scalar_type(lengths.max(initial=0)))
    # Positions of the last inserted suffixes; cursors maps each to its preceding symbol's offset.
    positions = np.arange(0)
    cursors = np.zeros(n_strings + len(data), np.int64)

    for column in range(lengths.max(initial=0), 0, -1):
        new_strings = np.flatnonzero(lengths == column)
        cursors[new_strings] = string_starts[new_strings] + column - 1
        positions = np.concatenate([new_strings, positions])
        bwt[positions] = symbols[cursors[positions]]

        order = _compute_extension_order(bwt, np.count_nonzero(lengths < column))
        ranks = np.flatnonzero(_indices_to_mask(len(bwt), positions).take(order))
        lcp_ranks, lcp_values = _compute_extension_lcp(
            bwt, lcp, order, np.concatenate([ranks, ranks + 1])
        )

        positions = n_strings + ranks
        cursors[positions] = cursors[order[ranks]] - 1
        is_existing = ~_indices_to_mask(len(bwt) + len(positions), positions)
        bwt = _expand_with_gaps(bwt, is_existing)
        lcp = _expand_with_gaps(lcp, is_existing)
        lcp[n_strings + lcp_ranks] = lcp_values
    return SuffixArray(_recover_suffix_offsets(bwt, string_starts + lengths), bwt, lcp)


def _compute_extension_order(bwt: np.ndarray, n_sentinels: int) -> np.ndarray:
    """Return the indices of suffixes with a preceding symbol, sorted as if it were prepended."""
    return np.argsort(bwt, kind="stable")[n_sentinels:]


def _recover_suffix_offsets(bwt: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Recover suffix offsets by traversing each string backwards via the final BWT's LF mapping."""
    lf_mapping = np.zeros(len(bwt), np.int64)
    lf_mapping[_compute_extension_order(bwt, len(ends))] = np.arange(
        len(ends), len(bwt)
    )
    starts = np.zeros(len(bwt), np.int64)
    positions = np.arange(len(ends))
    offsets = ends
    while len(positions):
        starts[positions] = offsets
        has_previous = bwt[positions] > 0
        positions = lf_mapping[positions[has_previous]]
        offsets = offsets[has_previous] - 1
    return starts


def _compute_extension_lcp(
    bwt: np.ndarray, lcp: np.ndarray, order: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``ranks`` whose extended suffixes have a nonzero LCP, and their LCP values.

    The LCP is nonzero if a suffix and its predecessor were extended by the same symbol. It is then
    one plus the minimum LCP over the range between the two original suffixes.
    """
    ranks = ranks[(ranks > 0) & (ranks < len(order))]
    lower, upper = order[ranks - 1], order[ranks]
    matches = np.flatnonzero(bwt[lower] == bwt[upper])
    # Order the ranges right to left so that reduceat does not scan the gaps between them.
    matches = matches[np.argsort(lower[matches])[::-1]]
    range_bounds = np.column_stack([lower[matches], upper[matches]]).ravel() + 1
    padded = np.append(lcp, lcp[:1])
    return ranks[matches], np.minimum.reduceat(padded, range_bounds)[::2] + 1


def _indices_to_mask(length: int, indices: np.ndarray) -> np.ndarray:
    mask = np.zeros(length, bool)
    mask[indices] = True
    return mask


def _expand_with_gaps(values: np.ndarray, is_existing: np.ndarray) -> np.ndarray:
    """Return a copy of ``values`` with a zero inserted at each new suffix position."""
    expanded = np.zeros(len(is_existing), values.dtype)
    expanded[is_existing] = values
    return expanded
