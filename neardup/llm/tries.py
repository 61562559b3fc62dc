"""Double-array tries over byte strings, built and walked with numpy.

A node's edges lie in one array at its ``base`` plus the edge's byte, and
``check`` tells whose edge a slot holds, so a step of any number of positions
at once is a few array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

DEAD, ROOT = 0, 1


@dataclass
class Trie:
    """``accept`` has the number of the string that ends at a node, or -1."""

    base: np.ndarray
    check: np.ndarray
    child: np.ndarray
    accept: np.ndarray

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The node that each byte leads to; ``DEAD`` if there is none."""
        slots = self.base[nodes] + symbols
        return np.where(self.check[slots] == nodes, self.child[slots], DEAD)

    def walk(self, word: bytes) -> int:
        node = np.array([ROOT])
        for symbol in word:
            node = self.step(node, symbol)
        return int(node[0])


def build(strings: pa.Array, numbers: np.ndarray) -> Trie:
    """A trie of distinct byte strings; the i-th one is accepted as ``numbers[i]``."""
    strings = strings.cast(pa.large_binary())
    offsets = np.frombuffer(strings.buffers()[1], dtype=np.int64)[strings.offset: strings.offset + len(strings) + 1]
    data = np.frombuffer(strings.buffers()[2] or b"", dtype=np.uint8)
    sizes = np.diff(offsets)
    node, nodes = np.full(len(strings), ROOT, dtype=np.int64), 2
    edges = [np.zeros((2, 0), dtype=np.int64)]
    on, depth = np.flatnonzero(sizes > 0), 0
    while len(on):
        kinds, which = np.unique(node[on] * 256 + data[offsets[on] + depth], return_inverse=True)
        edges.append(np.stack([kinds >> 8, kinds & 255]))
        node[on] = nodes + which
        nodes += len(kinds)
        depth += 1
        on = on[sizes[on] > depth]
    accept = np.full(nodes, -1, dtype=np.int32)
    accept[node] = numbers
    parents, symbols = np.concatenate(edges, axis=1).astype(np.int32)
    base, check, slots = _placed(parents, symbols, nodes)
    child = np.zeros(len(check), dtype=np.int32)
    child[slots] = np.arange(2, nodes)
    return Trie(base, check, child, accept)


def _placed(parents: np.ndarray, symbols: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base`` of each node, ``check``, and the slot of each edge.

    Nodes draw places at random until all their edges fall on free slots, those
    with many edges first. The array grows when that takes many draws.
    """
    random = np.random.default_rng(5)
    room = 2 * len(parents) + 256
    base, check, slots = np.zeros(nodes, dtype=np.int32), np.full(room + 256, -1, dtype=np.int32), np.zeros(len(parents), dtype=np.int32)
    width = np.frexp(np.bincount(parents, minlength=nodes)[parents])[1]
    for size in np.unique(width)[::-1]:
        left, draws = np.flatnonzero(width == size), 0
        while len(left):
            own, which = np.unique(parents[left], return_inverse=True)
            at = random.integers(0, room, len(own), dtype=np.int32)
            tried = at[which] + symbols[left]
            good = np.zeros(len(left), dtype=bool)
            good[np.unique(tried, return_index=True)[1]] = True
            good &= check[tried] == -1
            fits = np.bincount(which[~good], minlength=len(own)) == 0
            base[own[fits]] = at[fits]
            done = fits[which]
            check[tried[done]], slots[left[done]] = parents[left[done]], tried[done]
            left, draws = left[~done], draws + 1
            if draws % 8 == 0:
                check = np.append(check, np.full(room // 4, -1, dtype=np.int32))
                room += room // 4
    return base, check, slots
