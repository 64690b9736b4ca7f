"""Conversation prefix trie against counting every opening, on conversations made up for the test."""

import random
from hashlib import sha256

import pytest

from loadscope.llm import turn_trie

TURNS = "conversation long, position long, role string, text string, key string"


def counted(conversations):
    """Nodes by (smallest member, depth), from all prefixes of all conversations."""
    members, below = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    found = {}
    for p in sorted(members, key=len, reverse=True):
        children = [below[k] for k in members if len(k) == len(p) + 1 and k[:-1] == p]
        saved = (len(members[p]) - 1) * (len(p[-1][1] or "") if p else 0) + sum(s for _, s in children)
        below[p] = sum(leaves for leaves, _ in children) or 1, saved
        ends = ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
        found[min(members[p]), len(p)] = (min(members[p[:-1]]) if p else None, len(members[p]), len(children), *below[p],
                                          sha256(ends.encode()).hexdigest())
    return found


def nodes(frame, **options):
    rows = turn_trie.prefix_trie(frame, **options).collect()
    found = {(r["conversation"], r["depth"]): (r["parent_conversation"], r["members"], r["children"], r["leaves"], r["saved"],
                                               r["ends_sha256"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("block_rows", [1, 4, 50_000])
def test_nodes_match_counted_prefixes(spark, block_rows):
    rng = random.Random(8)
    conversations = {c: tuple((rng.choice("ua"), rng.choice(["", "hi", "hello"])) for _ in range(rng.randint(0, 4)))
                     for c in range(-20, 60)}
    conversations |= {c: (("u", "same"), ("a", "answer")) for c in range(100, 140)}
    rows = [(c, i, *turn, "clash") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rows += [(c, None, None, None, "clash") for c in conversations]
    rng.shuffle(rows)
    assert nodes(spark.createDataFrame(rows, TURNS).repartition(5), block_rows=block_rows) == counted(conversations)


def test_odd_rows(spark):
    rows = [(1, 0, None, None, ""), (2, 0, "", "", ""), (None, 0, "u", "lost", ""), (3, 5, "u", "x" * 100000, ""),
            (3, 5, "u", "x" * 100000, ""), (4, None, None, None, "")]
    long_text = ("u", "x" * 100000)
    assert nodes(spark.createDataFrame(rows, TURNS)) == counted(
        {1: (("", ""),), 2: (("", ""),), 3: (long_text, long_text), 4: ()})
    assert nodes(spark.createDataFrame([], TURNS)) == {}


def test_tree_keeps_keys_of_every_layout():
    rng = random.Random(2)
    keys = [bytes(rng.randrange(256) for _ in range(2)) + b"common" * rng.randint(0, 3) for _ in range(3000)]
    keys += [b"", keys[0] + b"more"]
    root = turn_trie.Node(keys[0], [])
    for i, key in enumerate(keys):
        root.insert(key, i)
    found, stack = {}, [(b"", root)]
    while stack:
        before, node = stack.pop()
        here = before + node.path
        for i in node.ends:
            found[i] = here
        for label in range(256):
            child = node.children.get(label)
            if child is not None:
                stack.append((here + bytes([label]), child))
        assert [c.path for c in node.children] == [c.path for c in map(node.children.get, range(256)) if c is not None]
    assert found == dict(enumerate(keys))
