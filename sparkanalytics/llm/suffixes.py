"""Suffix arrays and common prefixes in numpy, for texts of a few megabytes."""

from __future__ import annotations

import numpy as np


PLACE_BITS = 21
SYMBOL_BITS = 9


def _packed(symbols: np.ndarray, count: int) -> np.ndarray:
    """At each position and the end, ``count`` symbols as one number; 0 stands beyond the end."""
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(count, dtype=np.int64)])
    key = np.zeros(len(symbols) + 1, dtype=np.int64)
    for k in range(count):
        key = (key << SYMBOL_BITS) | padded[k:k + len(key)]
    return key


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of their suffixes' first ``depth`` symbols, then of position.

    Larsson-Sadakane refinement: suffixes are grouped by their first symbols; then only
    groups of several are sorted again, by the group that the suffix twice as far on is in.
    ``symbols`` are below 511, and fewer than two million; beyond the end counts as a symbol
    below all. Sort keys carry the position in their last bits, so plain sorting suffices.
    """
    n, known = len(symbols), 4
    if not n:
        return np.zeros(0, dtype=np.int64)
    if n >= 1 << PLACE_BITS:
        raise ValueError(f"{n} symbols are too many for one suffix array")
    place = np.int64((1 << PLACE_BITS) - 1)
    key = np.sort((_packed(symbols, known)[:n] << PLACE_BITS) | np.arange(n))
    order = key & place
    group = np.zeros(n + known + depth, dtype=np.int64)  # groups count from 1; 0 lies beyond the end
    places = np.arange(n)
    while True:
        prefix = key >> PLACE_BITS
        first = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
        sizes = np.diff(first, append=len(key))
        group[order[places]] = np.repeat(places[first] + 1, sizes)
        places = places[np.repeat(sizes > 1, sizes)]
        if known >= depth or not len(places):
            return order
        members = order[places]
        key = np.sort((group[members] << 2 * PLACE_BITS) | (group[members + known] << PLACE_BITS) | members)
        order[places] = key & place
        known *= 2


def common_prefixes(symbols: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each entry of a suffix array but the first, the prefix shared with the one before.

    After Kasai: where a suffix and its predecessor continue the pair one position back, their
    common prefix is one shorter. Only the others are compared, up to ``limit`` symbols.
    """
    n = len(order)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    goes_on = np.zeros(n, dtype=bool)
    goes_on[1:] = (before[1:] > 0) & (before[:-1] == before[1:] - 1) & (before[:-1] >= 0)
    inner = np.flatnonzero(goes_on)
    goes_on[inner] = symbols[inner - 1] == symbols[before[inner] - 1]
    fresh = np.flatnonzero(~goes_on)
    shared = np.zeros(n, dtype=np.int64)
    left = fresh[before[fresh] >= 0]
    at_once = 7
    words = _packed(symbols, at_once)
    while len(left):
        far = shared[left]
        differ = words[np.minimum(left + far, n)] ^ words[np.minimum(before[left] + far, n)]
        equal = sum((differ < 1 << SYMBOL_BITS * k).astype(np.int64) for k in range(at_once))
        shared[left] = np.minimum(far + equal, limit)
        left = left[(equal == at_once) & (far + equal < limit)]
    ended = np.concatenate([symbols.astype(np.int64), [-1]])
    start = np.maximum.accumulate(np.where(goes_on, 0, np.arange(n)))
    cut = shared[start] >= limit  # compared no further: the rest of the chain is at least this long
    lengths = np.where(cut & goes_on, limit, shared[start] - np.where(goes_on, np.arange(n) - start, 0))
    again = np.flatnonzero(cut & goes_on)
    for_exact = again[lengths[again] >= limit]
    lengths[for_exact] = _chain_lengths(ended, before, start, for_exact, limit, n)
    return lengths[order[1:]]


def _chain_lengths(ended, before, start, positions, limit, n) -> np.ndarray:
    """Capped common prefixes further along chains whose head reached the cap."""
    heads, chain = np.unique(start[positions], return_inverse=True)
    ends = np.zeros(len(heads), dtype=np.int64)
    np.maximum.at(ends, chain, positions)
    reach = np.full(len(heads), limit, dtype=np.int64)
    left = np.arange(len(heads))
    while len(left):
        x, y = np.minimum(heads[left] + reach[left], n), np.minimum(before[heads[left]] + reach[left], n)
        same = (ended[x] == ended[y]) & (x < n) & (y < n) & (reach[left] < ends[left] - heads[left] + limit)
        left = left[same]
        reach[left] += 1
    return np.minimum(reach[chain] - (positions - heads[chain]), limit)
