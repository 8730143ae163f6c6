"""A double-array trie over bytes (Aoe, "An Efficient Digital Search Algorithm", 1989)."""

from collections import deque
from collections.abc import Mapping
from itertools import groupby

import numpy as np


class DoubleArrayTrie:
    """Maps non-empty byte strings to non-negative integers.

    The child of ``node`` for ``byte`` is ``base[node] + byte``, provided that ``check[child] == node``.
    """

    def __init__(self, entries: Mapping[bytes, int]) -> None:
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1") + bytearray(512)
        queue = deque([(0, 0, sorted(entries))])
        search_from = 0
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            if not keys:
                continue
            branches = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            first_byte, *other_bytes = branches
            slot = occupied.index(0, max(search_from, first_byte))
            while any(occupied[slot - first_byte + byte] for byte in other_bytes):
                slot = occupied.index(0, slot + 1)
            # Skip free slots far behind the current one, trading a few unused slots for a shorter search.
            base[node], search_from = slot - first_byte, max(search_from, slot - 512)
            occupied.extend(bytes(max(slot + 1024 - len(occupied), 0)))
            for byte, group in branches.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                queue.append((child, depth + 1, group))

        def to_dense_array(slots: dict[int, int], fill_value: int) -> np.ndarray:
            array = np.full(len(occupied), fill_value, np.int32)
            array[list(slots)] = list(slots.values())
            return array

        self._base = to_dense_array(base, 0)
        self._check = to_dense_array(check, -1)
        self._value = to_dense_array(value, -1)

    def find_all(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start, end and value of each key that begins at one of ``starts`` and ends within its limit.

        The traversal is vectorised across all start offsets, advancing one byte at a time.
        """
        matches = [(starts[:0], starts[:0], self._value[:0])]
        nodes, depth = np.zeros(len(starts), np.int32), 0
        while starts.size:
            children = self._base[nodes] + data[starts + depth]
            depth += 1
            has_child = self._check[children] == nodes
            terminal = np.flatnonzero(has_child & (self._value[children] >= 0))
            matches.append(
                (
                    starts[terminal],
                    starts[terminal] + depth,
                    self._value[children[terminal]],
                )
            )
            active = np.flatnonzero(has_child & (starts + depth < limits))
            starts = starts[active]
            limits = limits[active]
            nodes = children[active]
        return [np.concatenate(parts) for parts in zip(*matches, strict=True)]
