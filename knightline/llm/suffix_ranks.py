"""Approximate search in many words at once, by ranges of suffix ranks (an FM-index)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from knightline.llm.texts import runs


class SuffixRanks:
    """An index over distinct words, each written after a delimiter in one circular text.

    All rotations of the text are ranked. Those that start with a given string fill one
    range of ranks, and the range for the same string with one more letter before it
    follows from two look-ups. So a word is searched from its last letter to its first.
    """

    def __init__(self, words: list[str]) -> None:
        self.lengths = np.array(list(map(len, words)), np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        codes = np.unique(letters, return_inverse=True)[1] + 1
        self.ends = np.cumsum(self.lengths)
        self.codes = codes
        text = np.zeros(len(codes) + len(words), np.int64)
        text[np.arange(len(codes)) + np.repeat(np.arange(1, len(words) + 1), self.lengths)] = codes
        size, rank, reach = len(text), text, 1
        while rank.max(initial=0) < size - 1:
            rank = np.unique(rank * size + np.roll(rank, -reach), return_inverse=True)[1]
            reach *= 2
        places = np.argsort(rank)
        before = text[places - 1]  # the letter before each rotation, by rank
        self.size, self.letters = size, int(codes.max(initial=0)) + 1
        self.steps = np.sort(before * size + np.arange(size))
        self.before = before
        # Where the letter stood last in ``before``, to tell the first of its kind in a range.
        symbol, at = np.divmod(self.steps, size)
        self.earlier = np.full(size, -1, np.int64)
        same = symbol[1:] == symbol[:-1]
        self.earlier[at[1:][same]] = at[:-1][same]
        self.word_at = np.cumsum(text == 0)[places] - 1

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges after one more letter is put before what each range starts with."""
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every range the letters that could be put before it: (place of the range, letter).

        A narrow range is read; for one wider than the alphabet every letter is offered.
        """
        narrow = np.flatnonzero(high - low <= self.letters)
        widths = (high - low)[narrow]
        rank, owner = runs(low[narrow], widths), np.repeat(narrow, widths)
        real = (self.before[rank] > 0) & (self.earlier[rank] < low[owner])
        wide = np.flatnonzero(high - low > self.letters)
        every = np.arange(1, self.letters)
        return np.concatenate([owner[real], np.repeat(wide, len(every))]), np.concatenate([self.before[rank][real], np.tile(every, len(wide))])

    def one_error_ahead(self, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of an asked word and one that differs from it by one letter, the last half of the asked one unchanged.

        ``asked`` holds places in the indexed words. The last ``length // 2`` letters are
        matched exactly; ahead of them one letter is inserted, deleted or replaced.
        """
        left, first = self.lengths[asked], self.ends[asked] - self.lengths[asked]
        exact = left - left // 2
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(self.lengths))
        while len(asked):
            open_to_errors = np.flatnonzero(left <= exact)
            yield from self._with_error(asked[open_to_errors], first[open_to_errors], left[open_to_errors], low[open_to_errors], high[open_to_errors])
            going = left > 0
            asked, first, left, exact, low, high = (column[going] for column in (asked, first, left, exact, low, high))
            left = left - 1
            low, high = self.extend(self.codes[first + left], low, high)

    def _with_error(self, asked: np.ndarray, first: np.ndarray, left: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Make the one error here, then match what is left of each word exactly."""
        owner, letter = self.branches(low, high)
        new_low, new_high = self.extend(letter, low[owner], high[owner])
        rest = left[owner]
        replaced = (rest > 0) & (letter != self.codes[np.minimum(first[owner] + np.maximum(rest - 1, 0), len(self.codes) - 1)])
        deleted = np.flatnonzero(left > 0)
        asked, first = (np.concatenate([column[owner], column[owner[replaced]], column[deleted]]) for column in (asked, first))
        left = np.concatenate([rest, rest[replaced] - 1, left[deleted] - 1])
        low = np.concatenate([new_low, new_low[replaced], low[deleted]])
        high = np.concatenate([new_high, new_high[replaced], high[deleted]])
        while len(asked):
            done = left == 0
            start, end = self.extend(np.zeros(done.sum(), np.int64), low[done], high[done])
            yield np.repeat(asked[done], end - start), self.word_at[runs(start, end - start)]
            going = ~done & (high > low)
            asked, first, left, low, high = (column[going] for column in (asked, first, left, low, high))
            left = left - 1
            low, high = self.extend(self.codes[first + left], low, high)


def near_words(words: list[str], asked: np.ndarray) -> np.ndarray:
    """Distinct pairs of places (asked word, other word) found by ``one_error_ahead``, as two rows."""
    if not len(words):
        return np.zeros((2, 0), np.int64)
    found = list(SuffixRanks(words).one_error_ahead(asked))
    pairs = np.unique(np.concatenate([a * len(words) + b for a, b in found])) if found else np.zeros(0, np.int64)
    return np.stack(np.divmod(pairs, len(words)))
