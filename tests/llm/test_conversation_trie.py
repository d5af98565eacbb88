import hashlib
import random
from collections import defaultdict

import pytest

from migralake.llm import conversation_trie
from migralake.llm.conversation_trie import conversation_keys, shared_beginnings
from migralake.llm.radix_tree import RadixTree


def table(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def brute_force(convs):
    """All figures of every node, straight from their definitions. ``convs`` maps ids to lists of (role, text)."""
    members = defaultdict(set)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        parts = [below[c] for c in children[node]]
        below[node] = (sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts))
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), *below[n],
                   hashlib.sha256(",".join(map(str, sorted(c for c in m if len(convs[c]) == len(n)))).encode()).hexdigest()) for n, m in members.items())


def result(df):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
                  for r in df.collect())


def made_up(seed, n):
    """Invented chats: many share their first turns, a third are copies of one, some have no turn."""
    rnd, convs = random.Random(seed), {}
    for c in rnd.sample(range(10 * n), n):
        kind = rnd.random()
        old = rnd.choice(list(convs.values())) if convs else []
        new = [(rnd.choice(["user", "assistant", ""]), rnd.choice(["", "é漢", "hello there", "ok"])) for _ in range(rnd.randrange(5))]
        convs[c] = [("user", "hi"), ("assistant", "hello")] if kind < 0.33 else [] if kind < 0.38 else old[:rnd.randrange(4)] + new
    return convs


@pytest.mark.parametrize("unit_bytes", [1, 3000, 1 << 24])
def test_matches_brute_force_however_conversations_are_split(spark, monkeypatch, unit_bytes):
    monkeypatch.setattr(conversation_trie, "UNIT_BYTES", unit_bytes)
    monkeypatch.setattr(conversation_trie, "ID_CHUNK", 3)
    convs = made_up(4, 150)
    keys = conversation_keys(table(spark, [(c, i, *t) for c, turns in convs.items() for i, t in enumerate(turns)]))
    empty = spark.createDataFrame([(c, bytearray(), []) for c, t in convs.items() if not t], keys.schema)
    assert result(shared_beginnings(keys.unionByName(empty))) == brute_force(convs)


def test_order_of_turns_nulls_ties_and_clashing_columns(spark):
    rows = [(1, 5, "user", "b"), (1, None, None, "a"), (1, 5, "user", "a"), (1, 5, "user", "a"), (2, 1, "", "a"), (None, 1, "user", "x"), (3, 0, "user", None)]
    turns = table(spark, rows).selectExpr("*", "1 as path", "2 as chars", "3 as key", "4 as depth")
    expected = {1: [("", "a"), ("user", "a"), ("user", "a"), ("user", "b")], 2: [("", "a")], 3: [("user", "")]}
    assert result(shared_beginnings(conversation_keys(turns))) == brute_force(expected)
    assert shared_beginnings(conversation_keys(turns.limit(0))).collect() == []


def test_role_and_text_cannot_be_mixed_up(spark):
    keys = conversation_keys(table(spark, [(1, 0, "ab", "c"), (2, 0, "a", "bc"), (3, 0, "", "1 ab")])).collect()
    assert len({bytes(k.path) for k in keys}) == 3


@pytest.mark.parametrize("width, letters", [(1, 256), (2, 60), (3, 20), (4, 3)])
def test_radix_tree_gives_each_prefix_of_whole_parts_once(width, letters):
    rnd = random.Random(width)
    keys = [bytes(rnd.randrange(letters) for _ in range(width * rnd.randrange(6))) for _ in range(700)]
    tree, expected = RadixTree(width), defaultdict(list)
    for i, key in enumerate(keys):
        tree.insert(key, i)
        for end in range(0, len(key) + 1, width):
            expected[key[:end]] += [i] if end == len(key) else []
    parts = list(tree.parts())
    # Parents come first, and nodes come in the order of their keys.
    assert [(d, v) for d, _, v in parts] == [(len(k) // width, v) for k, v in sorted(expected.items())]
    assert all(p == -1 if not d else p < i and parts[p][0] == d - 1 for i, (d, p, _) in enumerate(parts))
