"""The conversation trie against one built in memory, with many shards and with one."""

import collections
import hashlib
import random
import zlib

import pytest

from metrotrends.llm import conversation_trie as trie


def by_hand(rows):
    own = collections.defaultdict(list)
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own[conv_id].append((role or "", text or ""))
    nodes = collections.defaultdict(list)
    ends = collections.defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 9
        path = tuple(own.get(c - c % 5, [])[:h] + own[c][h:])
        ends[path].append(str(c))
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append(c)
    below = collections.defaultdict(list)
    for path in nodes:
        if path:
            below[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(nodes, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = (len(nodes[path]) - 1) * (len(path[-1][1].encode()) if path else 0) + sum(saved[p] for p in below[path])
    return sorted(((nodes[p][0], len(p), nodes[p[:-1]][0] if p else None, len(nodes[p]), len(below[p]), leaves[p], saved[p],
                    hashlib.sha256(",".join(ends[p]).encode()).hexdigest()) for p in nodes), key=str)


@pytest.fixture(scope="module")
def log():
    """Made-up chats: common first turns, equal chats, missing bases, one long chat, nulls."""
    rng = random.Random(7)
    rows = []
    for conv_id in range(900):
        if conv_id % 35 == 0:
            continue
        turns = 3 if conv_id % 3 == 0 else rng.randint(0, 12)
        for turn in range(turns):
            text = "same" if conv_id % 3 == 0 else rng.choice(["hi", "é€", None, "", f"own {conv_id}", "long " * 20])
            rows.append((conv_id, turn if turn else None, rng.choice(["user", None]) if conv_id % 3 else "user", text))
    rows += [(5000, t, "user", "again and again") for t in range(700)] + [(5001, t, "user", "again and again") for t in range(650)]
    return rows


@pytest.mark.parametrize("shard_rows,waiting,chunk", [(100_000, 50_000, 100_000), (40, 3, 5), (7, 50_000, 2)])
def test_trie_equals_one_in_memory(spark, log, monkeypatch, shard_rows, waiting, chunk):
    monkeypatch.setattr(trie, "WAITING", waiting)
    monkeypatch.setattr(trie, "CHUNK", chunk)
    turns = spark.createDataFrame(log, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as path", "2 as depth")
    got = trie.build_trie(trie.rebuilt_paths(turns), shard_rows)
    assert sorted(map(tuple, got.collect()), key=str) == by_hand(log)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.build_trie(trie.rebuilt_paths(turns)).count() == 0
