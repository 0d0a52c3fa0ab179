"""Deterministic transducers run over long symbol arrays by a prefix scan.

A symbol maps every state to a next state. Such maps compose, and a small
automaton has few different ones, so each gets a number and composition is a
table. The state before every symbol then follows from a parallel prefix
scan over those numbers: no symbol waits for the one before it, and chunks
scanned apart can be joined by composing their last maps.
"""

from __future__ import annotations

import numpy as np


class Transducer:
    """``step[state][symbol]`` is the next state, ``emits[state][symbol]`` the output.

    State 0 is where every run starts.
    """

    def __init__(self, step: list[list[int]], emits: list[list[int]]):
        self.emits = np.array(emits, np.uint8)
        columns = [tuple(row[symbol] for row in step) for symbol in range(len(step[0]))]
        numbers: dict[tuple[int, ...], int] = {tuple(range(len(step))): 0}
        maps = [tuple(range(len(step)))]
        for known in maps:  # grows until composing adds nothing new
            for column in columns:
                then = tuple(column[state] for state in known)
                if then not in numbers:
                    numbers[then] = len(maps)
                    maps.append(then)
        self.maps = np.array(maps, np.uint8)
        self.of_symbol = np.array([numbers[c] for c in columns], np.uint16)
        size = len(maps)
        self.table = np.array([[numbers[tuple(b[s] for s in a)] for b in maps] for a in maps], np.uint16).reshape(-1)
        self.size = np.uint32(size)

    def compose(self, first: np.ndarray, then: np.ndarray) -> np.ndarray:
        return self.table[first.astype(np.uint32) * self.size + then]

    def scan(self, maps: np.ndarray) -> np.ndarray:
        """Inclusive prefix compositions, in a logarithmic number of vector steps."""
        n = len(maps)
        if n < 2:
            return maps.copy()
        half = self.scan(self.compose(maps[0 : n - 1 : 2], maps[1::2]))
        out = np.empty_like(maps)
        out[0] = maps[0]
        out[1::2] = half
        out[2::2] = self.compose(half[: (n - 1) // 2], maps[2::2])
        return out

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """The output at every symbol."""
        if not len(symbols):
            return np.zeros(0, np.uint8)
        before = np.zeros(len(symbols), np.uint8)
        before[1:] = self.maps[self.scan(self.of_symbol[symbols])[:-1], 0]
        return self.emits[before, symbols]
