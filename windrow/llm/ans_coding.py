"""Static range asymmetric numeral coding of symbol sequences with numpy.

A frequency table gives each symbol a slice of [0, 2^bits) as wide as it is
frequent.  Coding a symbol moves a state so that frequent symbols add few bits.
Many states (lanes) take turns over the symbols, so one numpy step codes a
whole row of them.  The state is kept in [2^31, 2^63) by writing and reading
32-bit words.
"""

from __future__ import annotations

import numpy as np

LOW = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
LANES = 2048


class FrequencyTable:
    """Scaled symbol frequencies; every symbol given has a frequency of at least 1."""

    def __init__(self, symbols: np.ndarray, freqs: np.ndarray, bits: int):
        self.symbols, self.freqs, self.bits = symbols.astype(np.uint32), freqs.astype(np.uint32), bits
        self.freq = freqs.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(self.freq)[:-1]]).astype(np.uint64)

    @classmethod
    def of(cls, ids: np.ndarray) -> "FrequencyTable":
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        counts = counts[symbols].astype(np.float64)
        bits = max(16, int(len(symbols)).bit_length() + 4)
        spare = (1 << bits) - len(symbols)
        freqs = 1 + np.floor(counts * (spare / counts.sum())).astype(np.int64)
        freqs[np.argmax(freqs)] += (1 << bits) - freqs.sum()
        return cls(symbols, freqs, bits)

    def positions(self, ids: np.ndarray) -> np.ndarray:
        """Each id's row in the table."""
        where = np.zeros(int(self.symbols[-1]) + 1, np.uint32)
        where[self.symbols] = np.arange(len(self.symbols), dtype=np.uint32)
        return where[ids]


def encode(rows: np.ndarray, table: FrequencyTable) -> bytes:
    """Code table rows (from ``positions``) into bytes that ``decode`` reads from the front."""
    state, bits = np.full(LANES, LOW, np.uint64), np.uint64(table.bits)
    reach = np.uint64(63 - table.bits)
    words = []
    for at in range((len(rows) - 1) // LANES * LANES, -1, -LANES) if len(rows) else ():
        row = rows[at:at + LANES]
        freq, x = table.freq[row], state[:len(row)]
        full = x >= freq << reach
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> WORD_BITS, x)
        turns = x // freq
        state[:len(row)] = (turns << bits) + (x - turns * freq) + table.start[row]
    return state.astype("<u8").tobytes() + np.concatenate([np.empty(0, np.uint32), *words[::-1]]).astype("<u4").tobytes()


def decode(data: bytes, count: int, table: FrequencyTable, slots: np.ndarray) -> np.ndarray:
    """The ``count`` symbols coded in ``data``; ``slots`` is ``slot_rows(table)``."""
    state = np.frombuffer(data, "<u8", LANES).astype(np.uint64)
    words = np.frombuffer(data, "<u4", offset=8 * LANES).astype(np.uint64)
    out, bits, mask, read = np.empty(count, np.uint32), np.uint64(table.bits), np.uint64((1 << table.bits) - 1), 0
    for at in range(0, count, LANES):
        x = state[:min(LANES, count - at)]
        slot = x & mask
        row = slots[slot]
        x = table.freq[row] * (x >> bits) + slot - table.start[row]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << WORD_BITS) | words[read:read + len(low)]
        read += len(low)
        state[:len(x)] = x
        out[at:at + LANES] = row
    return table.symbols[out]


def slot_rows(table: FrequencyTable) -> np.ndarray:
    """The table row that owns each slot."""
    return np.repeat(np.arange(len(table.freqs), dtype=np.uint32), table.freqs)
