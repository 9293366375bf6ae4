"""Static range asymmetric numeral system (rANS) for token ids.

All blocks share one table of symbol frequencies. A block interleaves many
coder states ("lanes"): token i belongs to lane i mod lanes, and one numpy
step codes a token of every lane. A block holds its own final states, so any
block decodes without the others.
"""

from __future__ import annotations

import numpy as np

SCALE_BITS = 20
MOST_LANES = 2048
_LOW = np.uint64(1 << 31)
_SCALE = np.uint64(SCALE_BITS)
_WORD = np.uint64(32)


class FrequencyTable:
    """Frequencies of all symbols, scaled to sum to 2**SCALE_BITS."""

    def __init__(self, scaled: np.ndarray):
        self.scaled = scaled.astype(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(self.scaled)[:-1]]).astype(np.uint64)
        self._symbol_at: np.ndarray | None = None

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Scale counts; every symbol that occurs gets at least 1."""
        room = 1 << SCALE_BITS
        present = counts > 0
        if not present.any():
            return cls(np.zeros(len(counts), np.int64))
        scaled = np.where(present, np.maximum(1, counts * ((room - present.sum()) / counts.sum())), 0).astype(np.int64)
        order = np.argsort(-scaled, kind="stable")
        excess = int(scaled.sum()) - room
        for symbol in order:  # the most frequent symbols take up the rounding
            step = min(excess, int(scaled[symbol]) - 1) if excess > 0 else excess
            scaled[symbol] -= step
            excess -= step
            if not excess:
                break
        return cls(scaled)

    @property
    def symbol_at(self) -> np.ndarray:
        if self._symbol_at is None:
            self._symbol_at = np.repeat(np.arange(len(self.scaled), dtype=np.uint32), self.scaled.astype(np.int64))
        return self._symbol_at


def encode(tokens: np.ndarray, table: FrequencyTable) -> bytes:
    """Code token ids; each must have a frequency above 0."""
    lanes = int(min(max(len(tokens) // 256, 1), MOST_LANES))
    steps = -(-len(tokens) // lanes)
    padded = np.full(steps * lanes, tokens[0] if len(tokens) else 0, np.int64)
    padded[:len(tokens)] = tokens
    grid = padded.reshape(steps, lanes)
    state = np.full(lanes, _LOW, np.uint64)
    words = []
    for symbols in grid[::-1]:
        share, before = table.scaled[symbols], table.before[symbols]
        full = state >= (share << np.uint64(31 - SCALE_BITS + 32))
        words.append((state[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        state = np.where(full, state >> _WORD, state)
        whole = state // share
        state = (whole << _SCALE) + (state - whole * share) + before
    return b"".join([np.array([len(tokens), lanes], "<u8").tobytes(), state.astype("<u8").tobytes(), *(part.tobytes() for part in reversed(words))])


def decode(payload: bytes, table: FrequencyTable) -> np.ndarray:
    """The token ids that ``encode`` was given."""
    count, lanes = (int(x) for x in np.frombuffer(payload, "<u8", 2))
    state = np.frombuffer(payload, "<u8", lanes, 16).astype(np.uint64)
    words = np.frombuffer(payload, "<u4", -1, 16 + 8 * lanes)
    steps, used = -(-count // lanes), 0
    grid = np.empty((steps, lanes), np.uint32)
    slots = np.uint64((1 << SCALE_BITS) - 1)
    for step in range(steps):
        slot = state & slots
        grid[step] = symbols = table.symbol_at[slot]
        state = table.scaled[symbols] * (state >> _SCALE) + slot - table.before[symbols]
        low = np.flatnonzero(state < _LOW)
        state[low] = (state[low] << _WORD) | words[used:used + len(low)]
        used += len(low)
    return grid.reshape(-1)[:count]
