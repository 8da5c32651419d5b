"""Parse sliding word windows into a few high-level symbols using recompression.

The method is from Jeż, "Recompression: a simple and powerful technique for word equations"
(JACM 2016). Each level first replaces every run of one symbol with a new symbol. It then splits the
alphabet into left and right symbols, and replaces every left-right pair. A new symbol's id is a
hash of its parts, and its side is derived from that id. All tasks therefore compute the same ids
at every level, without joining against a dictionary.

Only a window's boundary symbols can merge with the surrounding context. These are popped at each
level, so the remainder is parsed identically wherever the window occurs. The popped symbols encode
the whole window, so two windows are equal if and only if they pop the same symbols.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from forecourt.llm.arrays import GOLDEN_GAMMA, SLICE_SIZE, mix64, run_start_mask

# The high byte of a symbol id stores its word count, so the largest id is a longest symbol.
_WORDS_SHIFT = 56
_MAX_WORDS = 255


def parse_windows(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest symbol and a signature of all symbols for the window at each word.

    Both depend only on the window's words. They are zero where no complete window starts.
    """
    max_symbols, signatures = np.zeros((2, len(word_hashes)), np.uint64)
    for start in range(0, len(word_hashes) - window_size + 1, SLICE_SIZE):
        words = word_hashes[start : start + SLICE_SIZE + window_size - 1]
        windows = _Windows(
            len(words) - window_size + 1,
            window_size,
            max_symbols[start:],
            signatures[start:],
        )
        symbols = _pack_symbols(words, np.uint64(1))
        for level in count():
            symbols = _compress_runs(symbols, windows)
            if not windows.retire_finished():
                break
            symbols = _compress_pairs(symbols, windows, level)
            if not windows.retire_finished():
                break
    return max_symbols, signatures


class _Windows:
    """State of the active windows, whose remaining symbols span ``first`` to ``last`` inclusive."""

    def __init__(
        self,
        n_windows: int,
        window_size: int,
        max_symbols: np.ndarray,
        signatures: np.ndarray,
    ):
        self.first = np.arange(n_windows)
        self.last = self.first + window_size - 1
        self._ids = self.first
        self._top, self._signature = np.zeros((2, n_windows), np.uint64)
        self._final_tops = max_symbols
        self._final_signatures = signatures

    def pop(self, symbols: np.ndarray) -> None:
        """Record one popped symbol per window, where zero means no symbol."""
        np.maximum(self._top, symbols, out=self._top)
        self._signature *= GOLDEN_GAMMA
        self._signature += symbols

    def retire_finished(self) -> int:
        """Store the results of fully parsed windows and return the number still active."""
        is_active = self.first <= self.last
        if not is_active.all():
            finished = np.flatnonzero(~is_active)
            active = np.flatnonzero(is_active)
            self._final_tops[self._ids[finished]] = self._top[finished]
            self._final_signatures[self._ids[finished]] = self._signature[finished]
            self.first, self.last, self._ids = (
                self.first[active],
                self.last[active],
                self._ids[active],
            )
            self._top, self._signature = self._top[active], self._signature[active]
        return len(self._ids)


def _compress_runs(symbols: np.ndarray, windows: _Windows) -> np.ndarray:
    is_start = run_start_mask(symbols)
    run_ids = np.cumsum(is_start) - 1
    run_offsets = np.append(np.flatnonzero(is_start), len(symbols))

    # Boundary runs may extend beyond the window, so pop only the portion inside it.
    first, last = windows.first, windows.last
    first_run = run_ids[first]
    last_run = run_ids[last]
    windows.pop(
        _encode_run_symbols(
            symbols[first], np.minimum(run_offsets[1:][first_run], last + 1) - first
        )
    )
    windows.pop(
        _encode_run_symbols(symbols[last], last + 1 - run_offsets[last_run])
        * (last_run > first_run)
    )
    windows.first, windows.last = first_run + 1, last_run - 1
    return _encode_run_symbols(symbols[run_offsets[:-1]], np.diff(run_offsets))


def _compress_pairs(symbols: np.ndarray, windows: _Windows, level: int) -> np.ndarray:
    is_left = mix64(symbols + np.uint64(level)) >> 63 == 0
    is_pair_end = np.append(False, is_left[:-1] & ~is_left[1:])
    parents = np.cumsum(~is_pair_end) - 1

    # A leading right symbol or a trailing left symbol may pair with one outside the window.
    pops_first = ~is_left[windows.first]
    pops_last = is_left[windows.last]
    windows.pop(symbols[windows.first] * pops_first)
    windows.pop(symbols[windows.last] * pops_last)
    windows.first = parents[windows.first] + pops_first
    windows.last = parents[windows.last] - pops_last

    right_indices = np.flatnonzero(is_pair_end)
    left = symbols[right_indices - 1]
    right = symbols[right_indices]
    merged = symbols[np.flatnonzero(~is_pair_end)]
    merged[parents[right_indices]] = _pack_symbols(
        mix64(left * GOLDEN_GAMMA + right),
        _unpack_word_counts(left) + _unpack_word_counts(right),
    )
    return merged


def _encode_run_symbols(symbols: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Overwrite ``symbols`` in place with each run's symbol id. Runs of length 1 are unchanged."""
    repeated_indices = np.flatnonzero(run_lengths > 1)
    symbol_ids = symbols[repeated_indices]
    run_lengths = run_lengths[repeated_indices].astype(np.uint64)
    symbols[repeated_indices] = _pack_symbols(
        mix64(mix64(symbol_ids) + run_lengths),
        _unpack_word_counts(symbol_ids) * run_lengths,
    )
    return symbols


def _pack_symbols(hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return (np.minimum(n_words, _MAX_WORDS) << _WORDS_SHIFT) | (
        hashes >> 64 - _WORDS_SHIFT
    )


def _unpack_word_counts(symbols: np.ndarray) -> np.ndarray:
    return symbols >> _WORDS_SHIFT
