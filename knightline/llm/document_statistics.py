"""Counts and shares that describe how a text is written, whatever its language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from knightline.llm.texts import WORD_BREAKS, as_bytes, mixed, word_codes

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"

# What the quality models see, in the order of the columns of ``features``.
FEATURES = (
    "log_words",
    "mean_word_chars",
    "symbols_per_word",
    "bars_per_word",
    "exclamations_per_word",
    "upper_share",
    "digit_share",
    "repeat_share",
    "same_as_previous_share",
    "duplicate_line_share",
    "vocabulary_growth",
)


def repeated_words(codes: np.ndarray, owner: np.ndarray, texts: int, window: int = WINDOW_WORDS) -> np.ndarray:
    """Per text: words that lie in a ``window``-word run found twice or more in that text."""
    starts = len(codes) - window + 1
    if starts <= 0:
        return np.zeros(texts, np.int64)
    spread = mixed(codes.astype(np.uint64) + np.uint64(1))
    runs = np.zeros(starts, np.uint64)
    for place in range(window):
        runs = runs * np.uint64(0x2545F4914F6CDD1D) + spread[place : place + starts]
    runs = mixed(runs) ^ mixed(owner[:starts].astype(np.uint64) + np.uint64(1 << 40))
    whole = np.flatnonzero(owner[:starts] == owner[window - 1 :])
    order = whole[np.argsort(runs[whole])]
    same = runs[order][1:] == runs[order][:-1]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    opened = np.bincount(order[twice], minlength=len(codes) + 1)
    closed = np.bincount(order[twice] + window, minlength=len(codes) + 1)
    covered = np.cumsum(opened - closed)[:-1] > 0
    return np.bincount(owner[covered], minlength=texts)


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Whole-number counts of every text of a slice; null counts as empty."""
    texts = as_bytes(column)
    codes, owner, _ = word_codes(column)
    size = len(texts)

    def per_text(count) -> np.ndarray:
        return np.fromiter((count(text) for text in texts), np.int64, size)

    previous = np.zeros(len(codes), bool)
    previous[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    known = np.int64(codes.max() + 1 if len(codes) else 1)
    pairs = np.sort(owner * known + codes)
    new = np.ones(len(pairs), bool)
    new[1:] = pairs[1:] != pairs[:-1]
    return {
        "n_words": np.bincount(owner, minlength=size),
        "word_chars": per_text(lambda t: len(t.translate(None, WORD_BREAKS).decode("utf-8", "replace"))),
        "n_symbols": per_text(lambda t: len(t) - len(t.translate(None, SYMBOLS))),
        "n_dup_lines": per_text(_duplicate_lines),
        "n_repeat_words": repeated_words(codes, owner, size),
        "n_lines": per_text(lambda t: t.count(b"\n") + 1),
        "n_bars": per_text(lambda t: t.count(b"|")),
        "n_exclamations": per_text(lambda t: t.count(b"!")),
        "n_upper": per_text(lambda t: len(t) - len(t.translate(None, _UPPER))),
        "n_digits": per_text(lambda t: len(t) - len(t.translate(None, _DIGITS))),
        "n_same": np.bincount(owner[previous], minlength=size),
        "n_distinct": np.bincount(pairs[new] // known, minlength=size),
    }


def features(c: dict[str, np.ndarray]) -> np.ndarray:
    """One row of ``FEATURES`` per text, from its counts."""
    words = np.maximum(c["n_words"], 1)
    chars = np.maximum(c["word_chars"], 1)
    columns = (
        np.log1p(c["n_words"]),
        c["word_chars"] / words,
        c["n_symbols"] / words,
        c["n_bars"] / words,
        c["n_exclamations"] / words,
        c["n_upper"] / chars,
        c["n_digits"] / chars,
        c["n_repeat_words"] / words,
        c["n_same"] / words,
        c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
        np.log1p(c["n_distinct"]) / np.log1p(words),
    )
    return np.column_stack(columns).astype(np.float64)
