"""Static range asymmetric numeral system (rANS) coder (Duda 2013) with interleaved states (Giesen 2014).

Symbol `i` of a block is assigned to state `i mod lanes`, so each step updates all states with a few vectorized
operations. States are 64-bit and are renormalized through a shared stream of 32-bit words.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

PRECISION = 20
_TOTAL_FREQUENCY = 1 << PRECISION
_STATE_LOWER_BOUND = 1 << 31
# Each state is stored in 8 bytes, an overhead of 1/8 bit per symbol.
_SYMBOLS_PER_LANE = 512


class FrequencyTable:
    """Symbol frequencies, normalized to sum to `2 ** PRECISION`."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        if self.frequencies.sum() != _TOTAL_FREQUENCY:
            raise ValueError(f"the frequencies do not add up to {_TOTAL_FREQUENCY}")

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Build a table that reserves one slot per observed symbol and allocates the rest in proportion to `counts`."""
        is_present = counts > 0
        remaining_slots = _TOTAL_FREQUENCY - int(is_present.sum())
        if remaining_slots < 0:
            raise ValueError(f"more than {_TOTAL_FREQUENCY} distinct symbols")
        frequencies = is_present + counts * remaining_slots // counts.sum()
        frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def _owners(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=np.uint32),
            self.frequencies.astype(np.int64),
        )

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode `symbols` and return the decoder's initial states and the encoded words in decoding order."""
        states = np.full(
            len(symbols) // _SYMBOLS_PER_LANE + 1, _STATE_LOWER_BOUND, np.uint64
        )
        words = [np.zeros(0, np.uint32)]
        for start in reversed(range(0, len(symbols), len(states))):
            lane_symbols = symbols[start : start + len(states)].astype(np.intp)
            active_states = states[: len(lane_symbols)]
            frequencies = self.frequencies[lane_symbols]
            overflow_lanes = np.flatnonzero(
                active_states >= frequencies << (63 - PRECISION)
            )
            words.append(active_states[overflow_lanes].astype(np.uint32))
            active_states[overflow_lanes] >>= 32
            quotient, remainder = np.divmod(active_states, frequencies)
            active_states[:] = (
                (quotient << PRECISION) + remainder + self.first_slots[lane_symbols]
            )
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode `count` symbols from the `states` and `words` returned by `encode`."""
        states = states.astype(np.uint64)
        symbols = np.empty(count, "<u4")
        words_read = 0
        for start in range(0, count, len(states)):
            active_states = states[: count - start]
            slots = active_states & (_TOTAL_FREQUENCY - 1)
            symbols[start : start + len(active_states)] = lane_symbols = self._owners[
                slots.view(np.int64)
            ].astype(np.intp)
            active_states[:] = (
                self.frequencies[lane_symbols] * (active_states >> PRECISION)
                + slots
                - self.first_slots[lane_symbols]
            )
            underflow_lanes = np.flatnonzero(active_states < _STATE_LOWER_BOUND)
            active_states[underflow_lanes] = (
                active_states[underflow_lanes] << 32
                | words[words_read : words_read + len(underflow_lanes)]
            )
            words_read += len(underflow_lanes)
        if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("the stream does not end where its encoding began")
        return symbols
