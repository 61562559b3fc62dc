"""Finite-state scans over long arrays: every step is one numpy operation.

What a character does to an automaton is a function from states to states.
Functions compose associatively, so a long sequence is cut into blocks: the
blocks' functions are composed first, which gives each block its entry state,
and then all blocks run side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256


class Automaton:
    """A deterministic automaton, given as ``step[symbol][state] -> state``.

    The functions that its symbols can compose to are numbered once, with a
    table of their compositions, so composing two functions is one lookup.
    """

    def __init__(self, step: np.ndarray):
        functions = [tuple(range(step.shape[1]))] + [tuple(int(s) for s in row) for row in step]
        functions = list(dict.fromkeys(functions))
        number = {f: i for i, f in enumerate(functions)}
        at = 0
        while at < len(functions):
            for g in [tuple(int(s) for s in row) for row in step]:
                composed = tuple(g[s] for s in functions[at])
                if composed not in number:
                    number[composed] = len(functions)
                    functions.append(composed)
            at += 1
        self.step = step.astype(np.uint8)
        self.functions = np.array(functions, dtype=np.uint8)
        self.of_symbol = np.array([number[tuple(int(s) for s in row)] for row in step], dtype=np.uint16)
        self.then = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], dtype=np.uint16)

    def states_before(self, symbols: np.ndarray, start: int = 0) -> np.ndarray:
        """The state in which each symbol is read."""
        blocks = -(-len(symbols) // BLOCK)
        grid = np.zeros((BLOCK, blocks), dtype=np.uint8)
        padded = np.zeros(blocks * BLOCK, dtype=np.uint8)
        padded[: len(symbols)] = symbols
        grid[:] = padded.reshape(blocks, BLOCK).T
        whole = np.zeros(blocks, dtype=np.uint16)  # function 0 changes nothing
        for row in grid:
            whole = self.then[whole, self.of_symbol[row]]
        entry = np.full(blocks, start, dtype=np.uint8)
        if blocks > 1:
            reach, width = whole[:-1].copy(), 1
            while width < len(reach):
                reach[width:] = self.then[reach[:-width], reach[width:]]
                width *= 2
            entry[1:] = self.functions[reach, start]
        out = np.empty((BLOCK, blocks), dtype=np.uint8)
        state = entry
        for i, row in enumerate(grid):
            out[i] = state
            state = self.step[row, state]
        return out.T.reshape(-1)[: len(symbols)]
