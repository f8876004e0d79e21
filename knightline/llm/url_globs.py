"""URL filters: all wildcard rules run at once over each address as one bit-parallel automaton.

Every place in every rule is one bit of a wide word. One step per character, a
shift and two masks, moves all rules forward on a whole batch of addresses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Hosts whose names offer spam; they decide where no rule fits.
SPAM_GLOBS = ("*spam*/**", "*cheap-*/**", "*pills*/**", "*casino*/**", "*free-money*/**", "*click-here*/**", "*xxx*/**")

_ADDRESS = re.compile(rb"://([^/?#]*)([^?#]*)")


class GlobSet:
    """Glob patterns as masks over one row of 64-bit words.

    ``?`` stands for one character, ``*`` for any run without ``/`` and ``**`` for
    any run. A pattern must match an address from end to end.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        places: list[tuple[int | None, str]] = []  # the byte that leads here (None: any), and the run allowed to stay
        first, last = [], []
        for pattern in patterns:
            first.append(len(places))
            places.append((-1, ""))
            for item in re.findall(rb"\*\*|.", pattern.encode(), re.DOTALL):
                if item in (b"*", b"**"):
                    places[-1] = (places[-1][0], item.decode())
                else:
                    places.append((None if item == b"?" else item[0], ""))
            last.append(len(places) - 1)
        self.width = max(1, -(-len(places) // 64))
        self.enter, self.stay = np.zeros((256, self.width), np.uint64), np.zeros((256, self.width), np.uint64)
        for at, (byte, run) in enumerate(places):
            word, bit = at // 64, np.uint64(1 << at % 64)
            for value in range(256):
                if byte is None or byte == value:
                    self.enter[value, word] |= bit
                if run == "**" or run == "*" and value != ord("/"):
                    self.stay[value, word] |= bit
        self.start = np.zeros(self.width, np.uint64)
        for at in first:
            self.start[at // 64] |= np.uint64(1 << at % 64)
        self.last = np.array(last, np.int64)

    def matches(self, addresses: Sequence[bytes]) -> np.ndarray:
        """One row per address, one column per pattern."""
        lengths = np.array([len(a) for a in addresses], np.int64)
        order = np.argsort(-lengths, kind="stable")
        joined = np.frombuffer(b"".join(addresses), np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(addresses), 1))
        falling = -lengths[order]
        for place in range(int(lengths.max(initial=0))):
            open_rows = int(np.searchsorted(falling, -place, side="left"))  # those longer than ``place``
            byte, now = joined[starts[:open_rows] + place], state[:open_rows]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:open_rows] = moved & self.enter[byte] | now & self.stay[byte]
        found = np.empty((len(addresses), len(self.last)), bool)
        found[order] = (state[:, self.last // 64] >> (self.last % 64).astype(np.uint64) & np.uint64(1)).astype(bool)
        return found


def host_and_path(url: bytes | None) -> tuple[bytes, bytes]:
    """The lower-cased host and the path; both empty for null and for text without ``://``."""
    found = _ADDRESS.search(url or b"")
    return (found[1].lower(), found[2]) if found else (b"", b"")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    spam_globs: Sequence[str] = SPAM_GLOBS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per row of ``pages``: ``page_id, host, path, rule, verdict``.

    A rule is a host with the start of a path, such as ``example.net/en/``, and a
    verdict. It fits the host and all its subdomains. The longest fitting rule
    decides, the first listed among equals. Without one, ``rule`` is null, an
    address that fits a spam glob is blocked, and any other, a null one too, is allowed.
    """
    # The host follows a dot, so that a rule meets whole labels only.
    globs = GlobSet([f"*.{rule}**" for rule, _ in rules] + list(spam_globs))
    ranked = sorted(range(len(rules)), key=lambda k: -len(rules[k][0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [host_and_path(url) for url in batch.column("url").cast(pa.binary()).to_pylist()]
            fits = globs.matches([b"." + host + (path or b"/") for host, path in parts])
            # An address without a path still has its host to be judged by, but no path for a rule to fit.
            fits[np.array([not path for _, path in parts], bool), : len(rules)] = False
            chosen = [next((k for k in ranked if row[k]), None) for row in fits]
            spam = fits[:, len(rules) :].any(axis=1)
            verdicts = [(BLOCK if bad else ALLOW) if k is None else rules[k][1] for k, bad in zip(chosen, spam)]
            columns = [
                batch.column("page_id"),
                pa.array([host for host, _ in parts], pa.binary()).cast(pa.string()),
                pa.array([path for _, path in parts], pa.binary()).cast(pa.string()),
                pa.array([None if k is None else rules[k][0] for k in chosen], pa.string()),
                pa.array(verdicts, pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict"])

    chosen = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
    kind = chosen.schema["page_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"page_id {kind}, host string, path string, rule string, verdict string")
