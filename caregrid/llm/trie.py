"""A double-array trie over bytes (Aoe, 1989) with vectorised prefix search from many start positions."""

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where the child of ``node`` for a byte is ``base[node] + byte``, provided ``check[child] == node``.

    ``value`` holds the value of the key that ends at each node, or -1 if there is none. The root is node 0.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie breadth-first, using first-fit slot allocation for each node's children."""
        bases, parents, values = {}, {}, {}
        occupied, search_start = bytearray(1024), 256
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[node], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte = min(children)
            search_start = slot = occupied.find(0, search_start)
            while any(occupied[slot + byte - min_byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            # Skip free slots far behind the current one to keep later searches short.
            bases[node], search_start = slot - min_byte, max(search_start, slot - 512)
            occupied += bytes(max(0, slot + 1024 - len(occupied)))
            for byte, group in children.items():
                child = bases[node] + byte
                occupied[child], parents[child] = 1, node
                queue.append((child, depth + 1, group))

        arrays = [np.full(len(occupied), default, np.int64) for default in (0, -1, -1)]
        for array, values_by_node in zip(arrays, (bases, parents, values), strict=True):
            array[list(values_by_node)] = list(values_by_node.values())
        return cls(*arrays)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find all keys that are prefixes of each ``data[start:limit]``.

        Returns arrays of each match's index into ``starts``, end position and value, sorted by that index.
        """
        results = [(starts[:0],) * 3]
        start_indices = np.arange(len(starts))
        positions = starts
        nodes = np.zeros(len(starts), np.int64)
        while len(start_indices):
            children = self.base[nodes] + data.take(positions, mode="clip")
            active = np.flatnonzero(
                (self.check[children] == nodes) & (positions < limits[start_indices])
            )
            start_indices = start_indices[active]
            positions = positions[active] + 1
            nodes = children[active]
            values = self.value[nodes]
            terminal = np.flatnonzero(values >= 0)
            results.append(
                (start_indices[terminal], positions[terminal], values[terminal])
            )
        columns = [np.concatenate(column) for column in zip(*results, strict=True)]
        order = np.argsort(columns[0], kind="stable")
        return tuple(column[order] for column in columns)
