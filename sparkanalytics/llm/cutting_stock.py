"""Cutting-stock patterns for a histogram of lengths, by column generation."""

from __future__ import annotations

import numpy as np


def best_pattern(values: np.ndarray, widths: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable multiset of widths that fits the capacity (unbounded knapsack).

    Items are taken in one at a time; for an item of width w, cells a multiple of w apart
    form a chain along which a running maximum decides how often it is used.
    """
    best = np.zeros(capacity + 1)
    useful = np.flatnonzero(values > 1e-12)
    for i in useful:
        w, v = int(widths[i]), values[i]
        rows = -(-(capacity + 1) // w)
        chain = np.full(rows * w, -np.inf)
        chain[: capacity + 1] = best
        gain = (np.arange(rows) * v)[:, None]
        chain = np.maximum.accumulate(chain.reshape(rows, w) - gain, axis=0) + gain
        best = chain.reshape(-1)[: capacity + 1]
    pattern = np.zeros(len(widths), dtype=np.int64)
    room = capacity
    while best[room] > 1e-12:
        fits = useful[widths[useful] <= room]
        rest = np.abs(best[room - widths[fits]] + values[fits] - best[room])
        i = fits[np.argmin(rest)]
        pattern[i] += 1
        room -= int(widths[i])
    return pattern


def _largest_first(widths: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """One bin filled with as many of the widest remaining items as fit, then narrower ones."""
    pattern, room = np.zeros(len(widths), dtype=np.int64), capacity
    for i in np.argsort(-widths, kind="stable"):
        if left[i] > 0 and widths[i] <= room:
            pattern[i] = min(int(np.ceil(left[i])), room // int(widths[i]))
            room -= int(pattern[i] * widths[i])
    return pattern


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Gauss-Jordan elimination. Threaded linear algebra can stall beside Spark's own threads."""
    n = len(matrix)
    work = np.hstack([matrix, np.eye(n)])
    for k in range(n):
        pivot = k + int(np.argmax(np.abs(work[k:, k])))
        work[[k, pivot]] = work[[pivot, k]]
        work[k] /= work[k, k]
        factors = work[:, k].copy()
        factors[k] = 0
        used = np.flatnonzero(factors)
        work[used] -= factors[used, None] * work[k]
    return work[:, n:]


def relaxed_patterns(widths: np.ndarray, counts: np.ndarray, capacity: int,
                     gap: float = 0.004, max_passes: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and fractional uses that hold exactly the counts in few bins.

    Revised simplex on the linear program. The first basis repeats largest-first patterns
    until each has used up one width; each pass then prices all patterns with one knapsack.
    It ends when the bins used are proven to be within ``gap`` of the optimum, or after
    ``max_passes`` improvements.
    """
    left, patterns, uses, waiting = counts.astype(float), [], [], np.ones(len(widths), dtype=bool)
    while left.any():
        pattern = _largest_first(widths, left, capacity)
        ratio = np.where(pattern > 0, left / np.maximum(pattern, 1), np.inf)
        out = int(np.argmin(ratio))
        left = np.where(pattern > 0, np.maximum(left - ratio[out] * pattern, 0), left)
        left[out], waiting[out] = 0, False
        patterns.append(pattern)
        uses.append(ratio[out])
    for i in np.flatnonzero(waiting):  # used up together with another width
        patterns.append(np.eye(len(widths), dtype=np.int64)[i] * (capacity // widths[i]))
        uses.append(0.0)
    patterns, uses = np.array(patterns, dtype=float), np.array(uses)
    inverse = _inverse(patterns.T)
    least = float(widths @ counts) / capacity
    for _ in range(max_passes):
        if uses.sum() <= least * (1 + gap):
            break
        prices = inverse.sum(axis=0)
        column = best_pattern(prices, widths, capacity)
        if float(prices @ column) <= 1 + gap:
            break
        step = (inverse * column).sum(axis=1)
        ratio = np.where(step > 1e-9, uses / np.where(step > 1e-9, step, 1), np.inf)
        out = int(np.argmin(ratio))
        uses = np.maximum(uses - ratio[out] * step, 0)
        uses[out] = ratio[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        patterns[out] = column
    return patterns.astype(np.int64), uses


def cut_patterns(widths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns with whole numbers of uses that hold exactly the counts.

    Fractional uses are rounded down; what is left (less than one bin for each width) goes
    largest first into further bins.
    """
    widths, left = np.asarray(widths, dtype=np.int64), np.asarray(counts, dtype=np.int64).copy()
    result = []
    if not len(widths):
        return result
    patterns, uses = relaxed_patterns(widths, left.astype(float), capacity)
    for pattern, times in zip(patterns, np.floor(uses + 1e-6).astype(np.int64)):
        if times > 0:
            held = pattern > 0
            times = min(int(times), int((left[held] // pattern[held]).min()))
        if times > 0:
            result.append((pattern, times))
            left -= pattern * times
    while left.any():
        pattern = _largest_first(widths, left, capacity)
        held = pattern > 0
        times = int((left[held] // pattern[held]).min())
        result.append((pattern, times))
        left -= pattern * times
    return result
