"""Finding personal data: fixed formats first, then further spans chosen by boosted trees.

Four formats are found by their exact rules. Loose generators then propose any
other run of characters that might identify someone or open an account. Trees
judge each proposal by its own format and by the text around it, and a threshold
per kind, set on all documents kept apart from the training, selects what is
redacted. What the words before it name is always selected.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightline.llm.boosting import Forest, fit_forest
from knightline.llm.samples import first_by_hash
from knightline.llm.texts import as_bytes, map_texts
from knightline.session import written_copy

Span = tuple[str, int, int]

BASE_KINDS = ("email", "ip", "card", "phone")
# What the generators may add. Their spans never overlap a base span.
ADDED_KINDS = ("secret", "account")
KINDS = BASE_KINDS + ADDED_KINDS

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only: from a later digit it would fail in the same way.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_PROPOSALS = {
    "secret": re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+"),
    "account": re.compile(r"(?<![0-9A-Za-z])[0-9](?:[\x20.-]?[0-9]){6,}+"),
}
_CREDENTIAL = re.compile(r"(?i)(?:token|secret|passw|api.?key|access.?key|credential)[^\n]{0,12}[=:]\W{0,4}$")
_HOLDER = re.compile(r"(?i)(?<![a-z])(?:account|iban|passport|licen[cs]e no|ssn|social security|tax id)[^\n]{0,12}$")
CONTEXT_CHARS = 32

MOST_WRONG = 0.05
# Probabilities are counted in steps of this fraction to find the thresholds.
STEPS = 10_000


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def _is_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255


def base_spans(text: str) -> list[Span]:
    """Emails, IP addresses, card and phone numbers, by kind and then start.

    Spans of one kind never overlap; those of two kinds may. What matches a format
    but fails its check is dropped whole, without trying parts of it.
    """
    found = _emails(text)
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_octet, m.groups()))]
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def proposals(text: str, taken: list[Span]) -> list[Span]:
    """Loose candidates outside the spans in ``taken``; they may overlap each other.

    A run without a digit is usually a word, so it is proposed only if the words before it name it.
    """
    found = [(kind, *m.span()) for kind, pattern in _PROPOSALS.items() for m in pattern.finditer(text)]
    found = [span for span in found if _DIGIT.search(text, span[1], span[2]) or is_named(text, span)]
    blocked = sorted((start, end) for _, start, end in taken)
    starts, ends = [s for s, _ in blocked], np.maximum.accumulate([e for _, e in blocked] or [0])
    before = np.searchsorted(starts, [end for _, _, end in found])
    return [span for span, k in zip(found, before) if not k or ends[k - 1] <= span[1]]


def describe(text: str, span: Span) -> list[float]:
    """Format and context of one proposal; the words that name some of them are left out, so that the others are found."""
    kind, start, end = span
    own, before, after = text[start:end], text[max(0, start - CONTEXT_CHARS) : start], text[end : end + 2]
    size = len(own)
    shares = np.array(list(Counter(own).values())) / size
    digits = sum(map(str.isdigit, own))
    return [
        float(kind == "secret"),
        size,
        digits / size,
        sum(c in "abcdefABCDEF" for c in own) / max(size - digits, 1),
        -float(shares @ np.log2(shares)),
        sum(c in "-_+/ ." for c in own) / size,
        sum(a.isdigit() != b.isdigit() for a, b in zip(own, own[1:])) / size,
        float(before[-1:] in ('"', "'") and after[:1] == before[-1:]),
        float(before.rstrip("\"' ")[-1:] in ("=", ":")),
    ]


def is_named(text: str, span: Span) -> bool:
    """Whether the words before a proposal say what it is; the trees learn from such cases."""
    before = text[max(0, span[1] - CONTEXT_CHARS) : span[1]]
    return bool((_CREDENTIAL if span[0] == "secret" else _HOLDER).search(before))


@dataclass(frozen=True)
class SpanModel:
    """Trees over proposals and the least probability for each added kind; above 1 selects only what is named."""

    trees: Forest
    least: dict[str, float]

    def select(self, text: str, taken: list[Span]) -> list[Span]:
        """The proposals that pass or are named; where they overlap, named ones first, then the first and longest."""
        found = proposals(text, taken)
        if not found:
            return []
        chance = self.trees.probability(np.array([describe(text, span) for span in found]))
        passed = []
        for span, p in zip(found, chance):
            named = is_named(text, span)
            if named or p >= self.least[span[0]]:
                passed.append((not named, span[1], -span[2], span[0]))
        kept: list[tuple[int, int, str]] = []
        for _, start, minus_end, kind in sorted(passed):
            at = bisect(kept, (start, -minus_end, kind))
            if (not at or kept[at - 1][1] <= start) and (at == len(kept) or -minus_end <= kept[at][0]):
                insort(kept, (start, -minus_end, kind))
        return sorted(((kind, start, end) for start, end, kind in kept), key=lambda s: (KINDS.index(s[0]), s[1]))


def fit_span_model(docs: DataFrame, sample_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> SpanModel:
    """Learn from the proposals in at most ``sample_rows`` documents, chosen by a hash of their ids.

    A proposal counts as personal when the words before it name it. The sample comes
    from one half of the ids. All documents outside it set the thresholds: the lowest
    at which at most ``MOST_WRONG`` of those selected are unnamed.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    half = named.select("doc_id").where(F.pmod(F.xxhash64(F.lit(1), F.col("doc_id")), F.lit(2)) == 0)
    chosen = F.broadcast(written_copy(first_by_hash(half, sample_rows).distinct(), "span-sample"))
    width = len(describe("0", ("secret", 0, 1)))

    def measured(part: pa.RecordBatch) -> Iterator[tuple[int, list[float], bool]]:
        for place, raw in enumerate(as_bytes(part.column("text"))):
            text = raw.decode("utf-8", "replace")
            for span in proposals(text, base_spans(text)):
                yield place, describe(text, span), is_named(text, span)

    def measure(part: pa.RecordBatch) -> pa.RecordBatch:
        places, rows, marks = list(zip(*measured(part))) or [(), (), ()]
        columns = [part.column("doc_id").take(pa.array(places, pa.int64())), pa.array(rows, pa.list_(pa.float64())), pa.array(marks, pa.bool_())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "named"])

    sample = map_texts(named.join(chosen, "doc_id"), "doc_id", "text", measure, "row array<double>, named boolean")
    found = sorted((row["doc_id"], list(row["row"]), row["named"]) for row in sample.collect())
    rows = np.array([row for _, row, _ in found]).reshape(-1, width)
    trees = fit_forest(rows, np.array([mark for *_, mark in found], np.int64))

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        _, rows, marks = list(zip(*measured(part))) or [(), (), ()]
        table = np.array(rows).reshape(-1, width)
        steps = np.floor(trees.probability(table) * STEPS).astype(int).tolist() if len(table) else []
        counted = Counter(zip((table[:, 0] > 0).tolist(), steps, marks))
        secret, step, mark = list(zip(*counted)) or [(), (), ()]
        columns = [pa.nulls(len(counted), part.column("doc_id").type), pa.array(secret, pa.bool_()), pa.array(step, pa.int32())]
        columns += [pa.array(mark, pa.bool_()), pa.array(list(counted.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "secret", "step", "named", "times"])

    others = named.join(chosen, "doc_id", "left_anti")
    counts = map_texts(others, "doc_id", "text", count, "secret boolean, step int, named boolean, times bigint")
    scores = counts.groupBy("secret", "step", "named").agg(F.sum("times").alias("times")).collect()
    least = {}
    for kind in ADDED_KINDS:
        own = np.zeros((2, STEPS + 1), np.int64)
        for row in scores:
            if row["secret"] == (kind == "secret"):
                own[int(row["named"]), row["step"]] = row["times"]
        wrong, right = own[:, ::-1].cumsum(axis=1)[:, ::-1]
        good = np.flatnonzero((wrong <= MOST_WRONG * (wrong + right)) & (own[1] > 0))
        least[kind] = max(0.5, float(good[0]) / STEPS) if len(good) else 2.0
    return SpanModel(trees, least)


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, a count for each base kind, ``base_sha256`` and ``spans`` for every row of ``docs``.

    Spans count code points, end exclusive, in the order of ``KINDS`` and then by
    start. ``spans`` holds the base spans and those that ``model`` adds;
    ``base_sha256`` is the digest of the base spans written alike. Null counts as empty.
    """

    def search(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for raw in as_bytes(part.column("text")):
            text = raw.decode("utf-8", "replace")
            base = base_spans(text)
            counted = Counter(kind for kind, *_ in base)
            digest = hashlib.sha256(written(base).encode()).hexdigest()
            rows.append((*(counted[kind] for kind in BASE_KINDS), digest, written(base + model.select(text, base))))
        columns = [part.column("doc_id"), *map(pa.array, zip(*rows))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"])

    counts = ", ".join(f"n_{kind} bigint" for kind in BASE_KINDS)
    return map_texts(docs, id_col, text_col, search, f"{counts}, base_sha256 string, spans string")


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans the first is named."""
    parts, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            parts += [text[free:start], f"<{kind}>"]
        free = max(free, end)
    return "".join([*parts, text[free:]])
