"""Reply trees against plain recursion, and formatted conversations read back."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from knightline.llm import reply_trees

MESSAGES = "thread bigint, message bigint, parent bigint, role string, text string, score double"


def _best_branches(rows, branches):
    """Every path from a first message to an unanswered one, by mean score, length and last id."""
    by_thread: dict = {}
    for thread, message, parent, _, _, score in rows:
        by_thread.setdefault(thread, {})[message] = (parent, score or 0.0)
    found = {}
    for thread, tree in by_thread.items():
        paths = []
        for leaf in tree.keys() - {parent for parent, _ in tree.values()}:
            path, here = [], leaf
            while here in tree and here not in path:
                path.append(here)
                here = tree[here][0]
            if here not in path:
                paths.append((-sum(tree[k][1] for k in path) / len(path), -len(path), leaf, path[::-1]))
        for branch, path in enumerate(sorted(paths)[:branches], 1):
            found[thread, branch] = path[-1]
    return found


@pytest.mark.parametrize("branches", [1, 3])
def test_branches_match_plain_recursion(spark, branches):
    rnd = random.Random(branches)
    rows = []
    for thread in (1, 2, 3, None):
        for message in range(40):
            parent = rnd.choice([None, *range(message)][-6:]) if message else None
            rows.append((thread, message, parent, rnd.choice(["user", "assistant"]), f"t{message}", rnd.choice([None, 1.0, 2.0, 3.0])))
    rows += [(4, k, k - 1 if k else None, "user", f"t{k}", 1.0) for k in range(70)]
    rows += [(5, 1, 2, "user", "loop", 1.0), (5, 2, 1, "user", "loop", 1.0), (5, 3, 1, "user", "reply to a loop", 1.0)]
    rows += [(6, 1, 99, "user", "answers a lost message", 1.0)]
    table = spark.createDataFrame(rows, MESSAGES)
    found = reply_trees.format_branches(table, table, branches)
    turns = F.transform(reply_trees.read_turns(reply_trees.formatted(F.col("segments"))), lambda turn: turn["text"])
    got = {(r[0], r[1]): r[2] for r in found.select("thread", "branch", turns).collect()}
    assert got == {key: [f"t{k}" for k in path] if key[0] != 6 else ["answers a lost message"] for key, path in _best_branches(rows, branches).items()}


def test_conversations_read_back(spark):
    # Made-up turns full of template marks.
    rnd, signs = random.Random(5), ["<", "|", ">", "\\", "end", "\n", "$1", "user", "é", "\U0001f600", "</turn>", "### Assistant:"]
    rows = [
        (conv, turn, rnd.choice(["user", "assistant", "a|>\nb", "<|end|>\n", "\\|>"]), "".join(rnd.choices(signs, k=rnd.randint(0, 12))))
        for conv in range(60)
        for turn in range(rnd.randint(1, 9))
    ]
    rows += [(100, None, None, None), (100, 0, "assistant", None), (None, 1, "assistant", "x"), (101, 1, "user", "twice"), (101, 1, "user", "twice")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("score", F.lit("clash"))
    best = reply_trees.format_branches(*reply_trees.chain_turns(turns))
    read = reply_trees.read_turns(reply_trees.formatted(F.col("segments")))
    got = {r[0]: ([tuple(turn) for turn in r[1]], r[2]) for r in best.select("thread", read, reply_trees.learned_text(F.col("segments"))).collect()}
    expected: dict = {}
    for conv, _, role, text in rows:
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert got == {conv: (own, "".join(text for role, text in own if role == "assistant")) for conv, own in expected.items()}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert reply_trees.format_branches(*reply_trees.chain_turns(turns)).collect() == []
