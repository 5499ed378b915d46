"""A minimal acyclic transducer that maps each term of a sorted list to its place in the list.

States are shared by all terms that end alike. Every arc carries the number of terms that come before
those behind it, so the numbers along a term's path add up to its place. Whole texts are looked up at
once: all their terms take one step at a time, and those without an arc drop out.
"""

from __future__ import annotations

from collections.abc import Iterable
from os.path import commonprefix

import numpy as np


class Transducer:
    """Arcs as sorted keys ``state * 256 + byte`` with the state they lead to and their number."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray, numbers: np.ndarray, final: np.ndarray):
        self.keys, self.targets, self.numbers, self.final = keys, targets, numbers, final

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """Build from terms in ascending order, each once.

        A state is finished as soon as no further term can pass through it, and is then replaced by an
        equal one if there is any.
        """
        finished: dict[tuple, int] = {}
        path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]
        previous = b""

        def finish(depth: int) -> None:
            while len(path) > depth:
                final, arcs = path.pop()
                state = finished.setdefault((final[0], tuple(arcs)), len(finished))
                if path:
                    path[-1][1].append((previous[len(path) - 1], state))

        for term in terms:
            shared = len(commonprefix([previous, term]))
            finish(shared + 1)
            path.extend(([False], []) for _ in range(len(term) - shared))
            path[-1][0][0] = True
            previous = term
        finish(0)

        keys, targets, numbers, held = [], [], [], []
        for state, (final, arcs) in enumerate(finished):  # states come after those they lead to
            before = int(final)
            for byte, target in arcs:
                keys.append(state * 256 + byte)
                targets.append(target)
                numbers.append(before)
                before += held[target]
            held.append(before)
        return cls(np.array([*keys, np.iinfo(np.int64).max]), np.array([*targets, 0], np.int32),
                   np.array([*numbers, 0], np.int32), np.array([final for final, _ in finished]))

    def dump(self) -> bytes:
        sizes = np.array([len(self.keys), len(self.final)])
        return b"".join(part.tobytes() for part in (sizes, self.keys, self.targets, self.numbers,
                                                    self.final))

    @classmethod
    def load(cls, dumped: bytes) -> Transducer:
        arcs, states = np.frombuffer(dumped, np.int64, 2).tolist()
        return cls(np.frombuffer(dumped, np.int64, arcs, 16),
                   np.frombuffer(dumped, np.int32, arcs, 16 + 8 * arcs),
                   np.frombuffer(dumped, np.int32, arcs, 16 + 12 * arcs),
                   np.frombuffer(dumped, bool, states, 16 + 16 * arcs))

    def places(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each non-empty stretch of ``text`` from start to end; -1 if it is no term."""
        found = np.full(len(starts), -1)
        word, at, stop = np.arange(len(starts)), starts, ends
        state = np.full(len(starts), len(self.final) - 1)
        place = np.zeros(len(starts), np.int64)
        while len(word):
            keys = state * 256 + text[at]
            arcs = np.searchsorted(self.keys, keys)
            alive = np.flatnonzero(self.keys[arcs] == keys)
            word, stop, at, arcs = word[alive], stop[alive], at[alive] + 1, arcs[alive]
            place = place[alive] + self.numbers[arcs]
            state = self.targets[arcs].astype(np.int64)
            ended = at == stop
            if ended.any():
                known = ended & self.final[state]
                found[word[known]] = place[known]
                more = ~ended
                word, stop, at, place, state = (part[more] for part in (word, stop, at, place, state))
        return found
