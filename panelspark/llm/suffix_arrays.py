"""Suffix and longest common prefix (LCP) arrays for integer sequences that end in a unique sentinel."""

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each round sorts only the suffixes that are still tied."""
    suffixes = np.argsort(symbols)
    active_indices = np.arange(len(symbols))
    keys = symbols[suffixes]
    ranks = np.empty_like(suffixes)
    prefix_length = 1
    while len(active_indices):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes[active_indices]] = np.maximum.accumulate(
            active_indices * is_group_start
        )
        active_indices = active_indices[
            ~(is_group_start & np.append(is_group_start[1:], True))
        ]
        tied_suffixes = suffixes[active_indices]
        keys = (
            ranks[tied_suffixes] * len(symbols) + ranks[tied_suffixes + prefix_length]
        )
        sort_order = np.argsort(keys)
        suffixes[active_indices], keys, prefix_length = (
            tied_suffixes[sort_order],
            keys[sort_order],
            2 * prefix_length,
        )
    return suffixes


def _match_lengths(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, comparing in blocks that grow as pairs are resolved."""
    lengths = np.empty_like(left_starts)
    active_pairs = np.arange(len(left_starts))
    matched_length, block_size = 0, 1
    while len(active_pairs):
        offsets = np.arange(matched_length, matched_length + block_size)
        mismatches = np.not_equal(
            *[
                symbols.take(starts[:, None] + offsets, mode="clip")
                for starts in (left_starts, right_starts)
            ]
        )
        lengths[active_pairs] = matched_length + mismatches.argmax(axis=1)
        block_matches = ~mismatches.any(axis=1)
        active_pairs, left_starts, right_starts = (
            active_pairs[block_matches],
            left_starts[block_matches],
            right_starts[block_matches],
        )
        matched_length += block_size
        block_size = min(matched_length, len(symbols) // max(len(active_pairs), 1))
    return lengths


def lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each entry of the suffix array ``suffixes`` with its predecessor, or 0 for the first.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the suffixes
    starting at that symbol, so only irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi 2009).
    """
    preceding_symbols = symbols[suffixes - 1]
    irreducible_indices = (
        np.flatnonzero(preceding_symbols[1:] != preceding_symbols[:-1]) + 1
    )
    match_ends = np.arange(len(symbols))
    match_ends[suffixes[irreducible_indices]] += _match_lengths(
        symbols, suffixes[irreducible_indices], suffixes[irreducible_indices - 1]
    )
    return np.maximum.accumulate(match_ends)[suffixes] - suffixes
