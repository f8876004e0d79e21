"""URL rules, personal data, licence notices and loss scores on worked cases."""

from __future__ import annotations

import fnmatch
import math
import random
import time
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from knightline.llm import loss_difference, personal_data, url_globs
from knightline.llm.licence_notices import TEMPLATES, NoticeFinder, pairs, words_of
from knightline.session import checkpoint_root
from tests.llm.rows import sentence

RULES = [("net/", "block"), ("example.net/en/", "allow")]


def test_the_longest_fitting_rule_decides(spark):
    cases = {
        "http://a.example.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://EXAMPLE.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.org/a.net/": ("example.org", "/a.net/", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://spam-farm.example.org": ("spam-farm.example.org", "", None, "block"),
        "http://example.org/about-spam/": ("example.org", "/about-spam/", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id int, url string")
    got = url_globs.judge_urls(pages, RULES).orderBy("page_id").collect()
    assert [tuple(row)[1:] for row in got] == list(cases.values())


def test_globs_match_as_one_by_one():
    rnd = random.Random(2)
    patterns = ["".join(rnd.choices(["a", "b", "?", "**"], k=rnd.randint(1, 30))) for _ in range(60)]
    texts = ["".join(rnd.choices("ab/", k=rnd.randint(0, 40))) for _ in range(80)]
    found = url_globs.GlobSet(patterns).matches([text.encode() for text in texts])
    assert found.tolist() == [[fnmatch.fnmatchcase(text, p.replace("**", "*")) for p in patterns] for text in texts]
    assert url_globs.GlobSet(["a*b"]).matches([b"axb", b"a/b", b"ab"]).tolist() == [[True], [False], [True]]


def _plain_spans(text):
    digits = lambda found: re.sub("[^0-9]", "", found)
    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ips = [m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    cards = [m for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m[0])) <= 19 and personal_data.passes_luhn(digits(m[0]))]
    phones = [m for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
    return [(kind, *m.span()) for kind, found in zip(personal_data.BASE_KINDS, (emails, ips, cards, phones)) for m in found]


def test_base_spans_match_plain_patterns():
    # Addresses and numbers made up for the test, then random text from the characters that formats share.
    texts = ["mail a.b@c.de, call +1 (555) 010-9999", "4111 1111 1111 1111 and 4111111111111112", "1.2.3.4.5 256.1.1.1 010.0.0.255"]
    rnd = random.Random(7)
    texts += ["".join(rnd.choices("a@.-+ 0123456789(", k=60)) for _ in range(3000)]
    for text in texts:
        assert personal_data.base_spans(text) == _plain_spans(text), text


def test_card_check_sum():
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_secrets_are_added_and_plain_text_left_alone(spark):
    rnd = random.Random(3)
    secret = lambda: "".join(rnd.choices("0123456789abcdef", k=40))  # made up for the test
    rows = [(k, f'{sentence(k, 9)} token = "{secret()}" {sentence(k, 5)}') for k in range(60)]
    rows += [(k, f"{sentence(k, 9)} {10_000_000 + k} {sentence(k, 5)}") for k in range(60, 120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = personal_data.find_personal_data(docs, personal_data.fit_span_model(docs)).collect()
    for row in found:
        text = rows[row["doc_id"]][1]
        start = text.find('"') + 1
        assert row["spans"] == (f"secret:{start}:{start + 40}" if start else "")
    text = rows[0][1]
    assert personal_data.redact(text, [("secret", text.find('"') + 1, text.rfind('"'))]).count("<secret>") == 1


def test_a_long_secret_is_covered_whole():
    key = "".join(random.Random(5).choices("0123456789abcdef", k=3000))  # made up for the test
    assert personal_data.proposals(f'token = "{key}"', [])[0] == ("secret", 9, 3009)


def test_letters_and_long_numbers_are_covered_whole():
    # Made up for the test.
    for text, span in [
        (f'token = "{"abcdefgh" * 6}7xyz"', ("secret", 9, 61)),
        (f"password: {'q' * 32}", ("secret", 10, 42)),
        (f"account {'1234567890' * 6}", ("account", 8, 68)),
    ]:
        assert span in personal_data.proposals(text, []), text
    assert personal_data.proposals("an internationalisation/localisation question", []) == []


def test_trees_find_secrets_that_nothing_names(spark):
    # Made up for the test: the model sees named secrets and plain numbers, then secrets without the naming word.
    rnd = random.Random(4)
    rows = [(k, f'{sentence(k, 9)} token = "{"".join(rnd.choices("0123456789abcdef", k=40))}" {sentence(k, 5)}') for k in range(200)]
    rows += [(k, f"{sentence(k, 9)} {10_000_000 + k} {sentence(k, 5)}".replace("ssn", "s")) for k in range(200, 400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = personal_data.fit_span_model(docs)
    unnamed = [text.replace("token", "value") for _, text in rows]
    found = [model.select(text, []) for text in unnamed]
    assert sum(len(spans) == 1 and spans[0][2] - spans[0][1] == 40 for spans in found[:200]) >= 180
    assert not any(found[200:])


def test_a_named_number_is_found_however_rare(spark):
    # Made up for the test: one passport number among many plain ones.
    rows = [(k, f"{sentence(k, 9)} {'passport ' if k == 77 else ''}{10_000_000 + k} {sentence(k, 5)}") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = personal_data.find_personal_data(docs, personal_data.fit_span_model(docs, sample_rows=20)).where("spans <> ''").collect()
    start = rows[77][1].find("10000077")
    assert [(row["doc_id"], row["spans"]) for row in found] == [(77, f"account:{start}:{start + 8}")]


def test_licence_notices():
    finder = NoticeFinder()
    full = TEMPLATES["MIT"][2].replace(", ", ",\n")
    text = f"{sentence(1, 20)}\nReleased under the MIT License.\n{sentence(2, 9)}\n{full}\n{sentence(3, 9)}\nall  RIGHTS reserved"
    found = [(n["licence"], n["first_line"], n["last_line"]) for n in finder.notices(text)]
    last = text.count("\n")
    assert found == [("MIT", 1, 1), ("MIT", 3, last - 2), ("All-rights-reserved", last, last)]
    assert not list(finder.notices("She was released under the bridge.\nNo rights are reserved here for anyone at all."))


def test_licence_notices_inside_other_text():
    finder = NoticeFinder()
    names = lambda text: [(n["licence"], n["first_line"], n["last_line"]) for n in finder.notices(text)]
    assert names(f"{sentence(1, 30)} Released under the MIT License. {sentence(2, 30)}") == [("MIT", 0, 0)]
    assert names("Copyright 2024 Acme. All rights reserved.") == [("All-rights-reserved", 0, 0)]
    assert names(f"{sentence(1, 30)} licensed under the Apache\nLicense, Version 2.0. {sentence(2, 30)}") == [("Apache-2.0", 0, 1)]
    for name, texts in TEMPLATES.items():
        for text in texts:
            assert names(text) == [(name, 0, 0)]
            assert names(f"{sentence(3, 300)} {text} {sentence(4, 300)}") == [(name, 0, 0)], text
    assert {"BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "LGPL-3.0", "AGPL-3.0"} <= TEMPLATES.keys()
    assert not names(f"{sentence(5, 30)} this work is licensed under the terms of the house {sentence(6, 30)}")


def test_short_forms_of_licence_notices():
    finder = NoticeFinder()
    forms = {
        "SPDX-License-Identifier: MIT": "MIT",
        "// SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0",
        "Licensed under the MIT license": "MIT",
        "The MIT License (MIT)": "MIT",
        "Licensed under the GPLv3": "GPL-3.0",
        "released under the Apache 2.0 license": "Apache-2.0",
    }
    for text, name in forms.items():
        assert [n["licence"] for n in finder.notices(text)] == [name], text
        assert [n["licence"] for n in finder.notices(f"{sentence(1, 40)} {text} {sentence(2, 40)}")] == [name], text


def test_blank_lines_after_a_notice_take_no_time():
    text = "Released under the MIT License.\n" + "\n" * 100_000 + "All rights reserved."
    start = time.perf_counter()
    found = [(n["licence"], n["first_line"], n["last_line"]) for n in NoticeFinder().notices(text)]
    assert found == [("MIT", 0, 0), ("All-rights-reserved", 100_001, 100_001)]
    assert time.perf_counter() - start < 2


def test_licence_notices_match_a_search_of_all_windows():
    templates = {"long": ("the work may be used and shared by anyone who keeps this notice with it",), "short": ("all rights are reserved",)}
    finder, rnd = NoticeFinder(templates), random.Random(8)
    made = [pairs(words_of(text)) for texts in templates.values() for text in texts]

    def in_a_window(words):
        """Whether any window of words reaches the coefficient with a template, counted as at least as long as that."""
        windows = [pairs(words[a:b]) for a in range(len(words)) for b in range(a + 2, len(words) + 1)]
        return any(2 * (w & t).total() / (max(w.total(), t.total()) + t.total()) >= 0.8 for w in windows for t in made)

    outcomes = set()
    for _ in range(300):
        words = words_of(rnd.choice([text for texts in templates.values() for text in texts]))
        for _ in range(rnd.randint(0, 3)):
            at = rnd.randrange(len(words))
            words[at : at + rnd.randint(0, 1)] = rnd.choices(["new", "the", "rights"], k=rnd.randint(0, 2))
            words = words or ["x"]
        words = sentence(rnd.randint(0, 9), 5).split() + words + sentence(rnd.randint(0, 9), 5).split()
        outcomes.add(in_a_window(words))
        assert bool(list(finder.notices(" ".join(words)))) == in_a_window(words), words
    assert outcomes == {True, False}


def test_documents_like_the_target_score_lower(spark):
    # Two made-up languages; half of the first are named as the target.
    rows = [(k, " ".join(random.Random(k).choices(("la", "mi", "so") if k % 2 else ("do", "re", "fa"), k=80))) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    target = docs.where((F.col("doc_id") % 2 == 1) & (F.col("doc_id") < 100))
    scored = loss_difference.score_documents(docs, loss_difference.fit_loss_models(docs, target)).collect()
    like = [r["loss_difference"] for r in scored if r["doc_id"] % 2]
    assert max(like) < min(r["loss_difference"] for r in scored if not r["doc_id"] % 2)


def test_losses_come_from_the_exact_counts(spark):
    texts = {k: sentence(k % 40, 30).split() + ["end"] * (k % 3) for k in range(60)}
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in texts.items()], "doc_id bigint, text string")
    models = loss_difference.fit_loss_models(docs, docs.where("doc_id < 20"))
    half = dict(zip(texts, loss_difference._fold(np.array(list(texts))).tolist()))
    vocabulary = len({word for words in texts.values() for word in words})

    def loss(doc_id, most):
        seen = [words for k, words in texts.items() if k < most and half[k] != half[doc_id]]
        pairs = Counter(pair for words in seen for pair in zip(["", *words], words))
        single, first = Counter(word for words in seen for word in words), Counter(before for before, _ in pairs.elements())
        chance = lambda b, w: (pairs[b, w] + 8 * (single[w] + 1) / (single.total() + vocabulary)) / (first[b] + 8)
        own = texts[doc_id]
        return -sum(math.log(chance(*pair)) for pair in zip(["", *own], own)) / len(own)

    for some in (docs, docs.where("doc_id % 7 = 0")):
        for row in loss_difference.score_documents(some, models).collect():
            expected = loss(row["doc_id"], 20), loss(row["doc_id"], 60)
            assert (row["target_loss"], row["background_loss"]) == pytest.approx(expected, rel=1e-5)


def test_frequent_words_are_counted_exactly_in_several_places(spark, monkeypatch):
    monkeypatch.setattr(loss_difference, "FREQUENT_USES", 20)
    monkeypatch.setattr(loss_difference, "PLACE_USES", 2)
    test_losses_come_from_the_exact_counts(spark)


def test_scoring_writes_less_than_the_texts_hold(spark):
    """No table of word pairs is written, however many different ones there are."""
    # Made-up words, so that nearly every pair is new.
    texts = [" ".join(f"{random.Random(k).getrandbits(16) + j:05x}" for j in range(500)) for k in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = sum(file.stat().st_size for file in folder.rglob("*") if file.is_file())
    scored = loss_difference.score_documents(docs, loss_difference.fit_loss_models(docs, docs.where("doc_id < 50")))
    assert scored.agg(F.sum("n_words")).first()[0] == 100_000
    written = sum(file.stat().st_size for file in folder.rglob("*") if file.is_file()) - before
    assert written < sum(map(len, texts)) / 10


def test_uses_of_a_place_are_unpacked_in_small_pieces():
    """Each use takes about a hundred bytes once unpacked, and a place may have a million of them."""
    rows = pa.RecordBatch.from_pydict({"place": [0] * 40 + [1] * 2, "uses": [bytes(100_000)] * 42})
    pieces = [[sum(map(len, piece.column("uses").to_pylist())) for piece in held] for held in loss_difference._places(iter([rows]))]
    assert list(map(sum, pieces)) == [4_000_000, 200_000]
    assert max(map(max, pieces)) <= 300_000
