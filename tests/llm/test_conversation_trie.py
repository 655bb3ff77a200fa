"""The conversation tree against rebuilt conversations in plain Python. All chats are made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

from feedlens.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"
BASE, HEAD = "conv_id - conv_id % 20", "crc32(string(conv_id)) % 4"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _expected(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [tuple(turn[2:]) for turn in sorted(turns)] for conv, turns in own.items()}
    members = defaultdict(list)
    ends = defaultdict(list)
    for conv in sorted(own):
        h = crc32(str(conv).encode()) % 4
        turns = (*own.get(conv - conv % 20, [])[:h], *own[conv][h:])
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    saved, leaves = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
    return sorted(str((
        min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node], saved[node],
        sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
    )) for node, convs in members.items())


def _found(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as depth", "2 as words", "3 as at").repartition(4)
    found = conversation_trie.conversation_trie(turns, BASE, HEAD)
    assert found.columns == COLUMNS
    return sorted(str(tuple(row)) for row in found.collect())


def _chats(seed):
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(140), 90):
        for turn in range(rng.choice([1, 1, 2, 3, 4, 9])):
            text = rng.choice(["hi", "hi there", "a  b\\tc", "", None, "é", "user:hi"])
            rows.append((conv, rng.choice([turn, turn, turn + 2, 7 * turn]), rng.choice(["user", "user", "bot", None]), text))
    seen = set()
    return [row for row in rows if row[:2] not in seen and not seen.add(row[:2])]


def test_nodes_equal_rebuilt_conversations(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BLOCK_TURNS", 2)
    monkeypatch.setattr(conversation_trie, "BLOCK_IDS", 3)
    rows = _chats(4)
    rows += [(conv, turn, "user", f"copy {turn}") for conv in range(200, 240) for turn in range(4)]
    rows += [(300, turn, "user", f"long {turn}") for turn in range(50)] + [(300, None, "user", "first")]
    rows += [rows[0], (None, 1, "user", "lost"), (301, 5, None, None), (310, 1, "user", "x" * 100_000)]
    assert _found(spark, rows) == _expected(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert _found(spark, []) == []
