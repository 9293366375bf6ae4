"""Content-chosen anchors: positions that equal passages choose alike."""

from __future__ import annotations

import numpy as np

from stockflow.llm.textbytes import EXACT, TextSlice, gram_hashes


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, by doubling."""
    least, reach = values, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[:len(values) - width + 1], least[width - reach:len(values) - reach + 1]) if width > reach else least


def find_anchors(piece: TextSlice, passage: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a slice: byte positions, gram hashes, and the running hashes.

    Of all ``gram``-byte strings inside a ``passage``-byte string the one with
    the least hash is an anchor. Equal passages therefore have an anchor at
    the same place in them, and any passage holds at least one.
    """
    running = piece.prefix_hashes(EXACT)
    count = len(piece.data) - gram + 1
    width = passage - gram + 1
    if count < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), running
    starts = np.arange(count)
    hashes = gram_hashes(running, starts, starts + gram)
    least = _least_in_windows(hashes, width)
    # Windows must lie in one document.
    first = np.zeros(len(least), bool)
    for a, b in zip(piece.offsets[:-1].tolist(), piece.offsets[1:].tolist()):
        first[a:max(a, b - passage + 1)] = True
    # A gram is an anchor if it equals the least of a window that holds it.
    marked = np.where(first, least, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded = np.concatenate([np.full(width - 1, 0xFFFFFFFFFFFFFFFF, np.uint64), marked, np.full(width - 1, 0xFFFFFFFFFFFFFFFF, np.uint64)])
    highest = ~_least_in_windows(~np.where(padded == 0xFFFFFFFFFFFFFFFF, 0, padded), width)
    anchors = np.flatnonzero(hashes == highest[:count])
    return anchors, hashes[anchors], running
