"""Small document tables with every kind of odd row."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Columns whose names the operators use for their own results.
CLASHING = SCHEMA + ", score double, kept boolean, bits bigint, row bigint, size bigint, target double, label int, word string"

LETTERS = "etaoinshrdlu"


def sentence(seed: int, words: int) -> str:
    """Made-up words; the same seed gives the same text."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(LETTERS, k=rnd.randint(2, 7))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Plain texts, copies, near copies, empty and null texts, null and repeated ids, one very long text."""
    texts = [sentence(k, 40 + 7 * k) for k in range(12)]
    rows = [(k, text, "en", f"s{k % 3}", len(text)) for k, text in enumerate(texts)]
    rows += [
        (100, texts[3], "en", "s1", None),
        (101, texts[3].replace(" ", "\t \n", 5), None, None, 1),
        (102, "", "en", "s0", 0),
        (103, None, "en", "s0", 0),
        (104, " \n\t ", "en", "s0", 4),
        (105, texts[5] + " tail", "en", None, 9),
        (None, texts[7], "en", "s1", 9),
        (None, "alone without an id", None, None, None),
        (106, sentence(99, 30_000), "en", "s2", 9),
        (107, "$$$ &&& | é ▁ 日本 \U0001f600 \x00 mailto:", "en", "", 9),
        (8, texts[8], "en", "s2", len(texts[8])),
    ]
    return rows
