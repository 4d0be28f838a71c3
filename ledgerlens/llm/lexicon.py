"""A minimal acyclic transducer from words to token ids.

Words are compiled in sorted order into an automaton whose equal suffixes share states. Each
edge carries how many words sort before the ones behind it, so the sum along a word's path is
the word's index, and the index leads to its ids. The compiled form is one flat block of
unsigned 32-bit integers that a process maps into memory instead of loading.
"""

from __future__ import annotations

import mmap
from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate

import numpy as np

MAGIC = 0x4C455831


def compile_lexicon(entries: Iterable[tuple[str, bytes]]) -> bytes:
    """The transducer for (word, ids as little-endian unsigned 32-bit integers) pairs.

    Words are unique and not empty; no entries give a transducer that knows no word.
    """
    entries = sorted(entries)
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def settle(node: list) -> int:
        """The number of the one state that is equal to ``node``."""
        key = (node[0], tuple(node[1]))
        if key not in register:
            register[key] = len(states)
            states.append(key)
        return register[key]

    # path[k] is the open state after k characters of the last word: [final, edges].
    path: list[list] = [[False, []]]
    last = ""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            node = path.pop()
            path[-1][1].append((ord(last[len(path) - 1]), settle(node)))

    for word, _ in entries:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(0)
    root = settle(path[0])

    below = [0] * len(states)  # words that each state accepts; targets are settled first
    first, labels, targets, skips = [0], [], [], []
    for number, (final, edges) in enumerate(states):
        seen = int(final)
        for label, target in edges:
            labels.append(label)
            targets.append(target)
            skips.append(seen)
            seen += below[target]
        below[number] = seen
        first.append(len(labels))
    ids = b"".join(x for _, x in entries)
    starts = list(accumulate((len(x) // 4 for _, x in entries), initial=0))
    head = [MAGIC, root, len(states), len(labels), len(entries), len(ids) // 4]
    finals = [int(final) for final, _ in states]
    return np.array([*head, *first, *finals, *labels, *targets, *skips, *starts], "<u4").tobytes() + ids


class Lexicon:
    """Looks words up in a compiled transducer."""

    def __init__(self, data: bytes | mmap.mmap):
        view = memoryview(data).cast("I")
        magic, self.root, n_states, n_edges, self.n_words, n_ids = view[:6]
        if magic != MAGIC:
            raise ValueError("not a compiled lexicon")
        parts, at = [], 6
        for size in (n_states + 1, n_states, n_edges, n_edges, n_edges, self.n_words + 1, n_ids):
            parts.append(view[at : at + size])
            at += size
        self.first, self.final, self.labels, self.targets, self.skips, self.starts, self.ids = parts

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Map a compiled file into memory."""
        with open(path, "rb") as file:
            return cls(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

    def get(self, word: str) -> bytes | None:
        """The ids of a word as bytes, or None for a word that was not compiled in."""
        state, index = self.root, 0
        for char in word:
            end = self.first[state + 1]
            edge = bisect_left(self.labels, ord(char), self.first[state], end)
            if edge == end or self.labels[edge] != ord(char):
                return None
            index += self.skips[edge]
            state = self.targets[edge]
        if not self.final[state]:
            return None
        return self.ids[self.starts[index] : self.starts[index + 1]].tobytes()
