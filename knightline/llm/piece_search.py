"""The Viterbi search over many short stretches of text at once, one character of each per step."""

from __future__ import annotations

import numpy as np

_CODE_POINTS = 0x110000
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class _NumberMap:
    """Whole numbers mapped to whole numbers in flat arrays; what is missing gives -1."""

    def __init__(self, entries: dict[int, int]) -> None:
        self.bits = max(4, (8 * max(len(entries), 1) - 1).bit_length())
        size = 1 << self.bits
        keys, values, self.probes = [-1] * size, [-1] * size, 1
        slots = self._slots(np.array(list(entries), np.int64)).tolist()
        for slot, (key, value) in zip(slots, entries.items()):
            tries = 1
            while keys[slot] >= 0:
                slot, tries = (slot + 1) % size, tries + 1
            keys[slot], values[slot], self.probes = key, value, max(self.probes, tries)
        self.keys, self.values = np.array(keys, np.int64), np.array(values, np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * _SPREAD >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        found = np.where(self.keys[slots] == keys, self.values[slots], -1)
        open_rows = np.flatnonzero((found < 0) & (self.keys[slots] >= 0))
        for _ in range(1, self.probes):
            if not len(open_rows):
                break
            slots[open_rows] = (slots[open_rows] + 1) % len(self.keys)
            there = self.keys[slots[open_rows]]
            hit = there == keys[open_rows]
            found[open_rows[hit]] = self.values[slots[open_rows[hit]]]
            open_rows = open_rows[~hit & (there >= 0)]
        return found


class BatchSearch:
    """Piece endings as numbered states: reading a text backwards moves from state to state."""

    def __init__(
        self,
        ids: dict[str, int],
        scores: dict[str, float],
        neighbours: frozenset[tuple[str, str]],
        unknown: float,
        byte_ids: tuple[int, ...],
    ) -> None:
        letters = sorted({letter for piece in scores for letter in piece})
        self.letter = np.zeros(_CODE_POINTS, np.int32)
        self.letter[[ord(letter) for letter in letters]] = np.arange(1, len(letters) + 1)
        self.width, self.unknown = len(letters) + 1, unknown
        self.ascii = np.array([*byte_ids[:128], -1], np.int32)
        number = {letter: k for k, letter in enumerate(letters, 1)}
        state = {"": 0} | {ending: k for k, ending in enumerate(sorted(scores, key=len), 1)}
        self.moves = _NumberMap({state[e[1:]] * self.width + number[e[0]]: k for e, k in state.items() if e})
        self.scores = np.array([-np.inf, *(scores[e] for e in state if e)])
        self.ids = np.array([-1, *(ids.get(e, -1) for e in state if e)], np.int32)
        self.side_by_side = _NumberMap({number[a] * self.width + number[b]: 1 for a, b in neighbours})

    def __call__(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all stretches in a row, how many belong to each).

        An ASCII character without a piece has the id of its byte, any other -1.
        """
        lengths = np.array([len(s) for s in stretches], np.int64)
        points = np.frombuffer("".join(stretches).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters, alone = self.letter[points].astype(np.int64), self.ascii[np.minimum(points, 128)]
        # Every path has a boundary between letters that no piece holds side by side: search each part alone.
        cut = np.ones(len(letters), bool)
        cut[1:] = self.side_by_side(letters[:-1] * self.width + letters[1:]) < 0
        cut[np.cumsum(lengths)[:-1]] = True
        begins = np.flatnonzero(cut)
        sizes = np.diff(np.r_[begins, len(letters)])
        longest_first = np.argsort(-sizes, kind="stable")
        begins, falling = begins[longest_first], -sizes[longest_first]
        # Index i of these arrays stands for the place after letter i; a part's own start scores zero.
        best, taken, piece = np.zeros(len(letters)), np.ones(len(letters), np.int64), alone
        for step in range(int(sizes.max(initial=0))):
            rows = int(np.searchsorted(falling, -step, side="left"))
            end = begins[:rows] + step
            before = best[end - 1] if step else np.zeros(rows)
            top, length, chosen = before + self.unknown, np.ones(rows, np.int64), alone[end]
            alive, state = np.arange(rows), np.zeros(rows, np.int64)
            for size in range(1, step + 2):
                state = self.moves(state * self.width + letters[end[alive] - size + 1])
                alive, state = alive[state >= 0], state[state >= 0]
                if not len(alive):
                    break
                total = self.scores[state] + (best[end[alive] - size] if size <= step else 0.0)
                better = total > top[alive]
                won = alive[better]
                top[won], length[won], chosen[won] = total[better], size, self.ids[state[better]]
            best[end], taken[end], piece[end] = top, length, chosen
        boundary = np.zeros(len(letters), bool)
        place = begins - falling - 1
        while len(place):
            boundary[place] = True
            place = place - taken[place]
            inside = place >= begins
            place, begins = place[inside], begins[inside]
        owner = np.repeat(np.arange(len(stretches)), lengths)
        return piece[boundary], np.bincount(owner[boundary], minlength=len(stretches))
