"""Runs of values that lie one after another in a flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def spans(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut a row of items into spans (first, last exclusive) of at most ``most`` in size, or one larger item."""
    ends, first = np.cumsum(sizes, dtype=np.int64), 0
    while first < len(ends):
        done = int(ends[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + most, "right")))
        yield first, last
        first = last


def gather_runs(values: np.ndarray, ends: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the picked runs of ``values``; run i ends before ``ends[i]``.

    Returns the values and the end of each picked run among them.  What it
    needs beside the result stays small.
    """
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    lengths = (ends - starts)[picks]
    new_ends = np.cumsum(lengths)
    found = np.empty(int(new_ends[-1]) if len(picks) else 0, values.dtype)
    for first, last in spans(lengths, 1 << 18):
        own, start, end = lengths[first:last], int(new_ends[first] - lengths[first]), int(new_ends[last - 1])
        at = np.repeat(starts[picks[first:last]] - (new_ends[first:last] - own), own)
        at += np.arange(start, end)
        found[start:end] = values[at]
    return found, new_ends
