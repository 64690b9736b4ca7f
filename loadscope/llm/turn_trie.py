"""Prefix trie of conversations: which openings they share, and how much that saves.

Every turn gets a fixed-width id (16 bytes of its digest), so that a conversation is a
byte string and one that opens another is a prefix of it.  The strings are sorted over
all tasks.  Each task puts them into adaptive radix trees, a bounded block at a time,
and reads the trie's nodes off at the byte depths where turns end.

A node whose conversations lie in one block is finished there.  Those that go on into
the next block, such as the root or an opening that a third of all conversations
share, leave one row per block, and these rows are added up.  To count children and
leaves once, a block only has to know how many turns it shares with its neighbours.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.texts import map_rows
from loadscope.session import settle

WIDTH = 16
BLOCK_BYTES = 32 << 20


class SortedChildren:
    """Up to 16 children: their first bytes in order, and the nodes beside them."""

    __slots__ = ("labels", "nodes")

    def __init__(self):
        self.labels, self.nodes = bytearray(), []

    def get(self, label: int) -> Node | None:
        i = self.labels.find(label)
        return self.nodes[i] if i >= 0 else None

    def add(self, label: int, node: Node) -> SortedChildren | IndexedChildren:
        """Add a new child; returns the layout that holds all of them now."""
        if len(self.nodes) == 16:
            return IndexedChildren(self).add(label, node)
        i = bisect(self.labels, label)
        self.labels.insert(i, label)
        self.nodes.insert(i, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class IndexedChildren:
    """17 to 48 children: a table from each first byte to its place among the nodes."""

    __slots__ = ("places", "nodes")

    def __init__(self, smaller: SortedChildren):
        self.places, self.nodes = bytearray(256), list(smaller.nodes)
        for place, label in enumerate(smaller.labels, start=1):
            self.places[label] = place

    def get(self, label: int) -> Node | None:
        place = self.places[label]
        return self.nodes[place - 1] if place else None

    def add(self, label: int, node: Node) -> IndexedChildren | DirectChildren:
        if len(self.nodes) == 48:
            return DirectChildren(self).add(label, node)
        self.nodes.append(node)
        self.places[label] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[place - 1] for place in self.places if place)


class DirectChildren:
    """Up to 256 children: one slot per first byte."""

    __slots__ = ("slots",)

    def __init__(self, smaller: IndexedChildren):
        self.slots = [smaller.get(label) for label in range(256)]

    def get(self, label: int) -> Node | None:
        return self.slots[label]

    def add(self, label: int, node: Node) -> DirectChildren:
        self.slots[label] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.slots if node is not None)


class Node:
    """A place where keys part or end: the bytes that lead to it, the keys that end here, and what follows."""

    __slots__ = ("path", "ends", "children")

    def __init__(self, path: bytes, ends: list[int]):
        self.path, self.ends, self.children = path, ends, SortedChildren()

    def insert(self, key: bytes, value: int) -> None:
        """Add a key below this node, which stands before the key's first byte."""
        node, at = self, 0
        while True:
            path = node.path
            if not key.startswith(path, at):
                node._split(len(commonprefix([key[at:at + len(path)], path])))
                path = node.path
            at += len(path)
            if at == len(key):
                node.ends.append(value)
                return
            below = node.children.get(key[at])
            if below is None:
                node.children = node.children.add(key[at], Node(key[at + 1:], [value]))
                return
            node, at = below, at + 1

    def _split(self, length: int) -> None:
        """End this node's path after ``length`` bytes, and hang what it held on a new child."""
        lower = Node(self.path[length + 1:], self.ends)
        lower.children = self.children
        label, self.path, self.ends, self.children = self.path[length], self.path[:length], [], SortedChildren()
        self.children.add(label, lower)


class _Below:
    """What is known of the keys below a place in the tree, while it is read from the leaves up."""

    __slots__ = ("members", "smallest", "row", "first", "last", "tops", "new", "leaves", "saved")

    def __init__(self, ids: list[int], ends: list[int], last_row: int):
        self.members = len(ends)
        self.smallest = min((ids[i] for i in ends), default=None)
        self.row = ends[0] if ends else None
        self.first, self.last = 0 in ends[:1], last_row in ends[-1:]
        self.tops, self.new, self.leaves, self.saved = [], 0, 0, 0

    def add(self, other: _Below) -> None:
        self.members += other.members
        self.smallest = other.smallest if self.smallest is None else min(self.smallest, other.smallest)
        self.row = other.row if self.row is None else self.row
        self.first, self.last = self.first or other.first, self.last or other.last
        if len(other.tops) > len(self.tops):
            self.tops, other.tops = other.tops, self.tops
        self.tops += other.tops
        self.new, self.leaves, self.saved = self.new + other.new, self.leaves + other.leaves, self.saved + other.saved


def _prefixes(key: bytes, turns: int) -> list[bytes]:
    """Digests of the first 0, 1, ... ``turns`` turns of a key."""
    running = sha256()
    found = [running.digest()]
    for at in range(0, turns * WIDTH, WIDTH):
        running.update(key[at:at + WIDTH])
        found.append(running.digest())
    return found


def block_nodes(rows: list[dict], before: int, after: int) -> list[dict]:
    """Trie nodes of conversations sorted by (key, conversation).

    ``before`` and ``after`` are the turns that the first and last row share with their
    neighbours outside the block, -1 without such a neighbour.  Nodes that a neighbour
    has too carry the digest of their turns in ``prefix``, and only this block's share
    of every number.
    """
    ids = [row["conversation"] for row in rows]
    root = Node(rows[0]["key"], [])
    for i, row in enumerate(rows):
        root.insert(row["key"], i)
    opening, closing = _prefixes(rows[0]["key"], before), _prefixes(rows[-1]["key"], after)
    nodes: list[dict] = []

    def emit(depth: int, below: _Below, ends: list[int]) -> None:
        earlier, later = below.first and depth <= before, below.last and depth <= after
        chars = rows[below.row]["chars"][depth - 1] if depth else 0
        below.leaves += not below.tops and not later
        below.saved += chars * (below.members - (not earlier))
        prefix = (opening if earlier else closing)[depth] if earlier or later else None
        text = ",".join(str(ids[i]) for i in ends)
        for top in below.tops:
            nodes[top]["parent_prefix" if prefix else "parent_conversation"] = prefix or below.smallest
        below.tops, n_children, below.new = [len(nodes)], below.new, int(not earlier)
        nodes.append({"conversation": below.smallest, "depth": depth, "parent_conversation": None,
                      "members": below.members, "children": n_children, "leaves": below.leaves, "saved": below.saved,
                      "ends_sha256": None if prefix else sha256(text.encode()).hexdigest(),
                      "ends": text if prefix else None, "prefix": prefix, "parent_prefix": None})

    # Each entry: a tree node, the byte depths above it and at its end, its children still to read, their sum.
    end = len(root.path)
    stack = [(root, -1, end, iter(root.children), _Below(ids, root.ends, len(rows) - 1))]
    while stack:
        node, above, end, children, below = stack[-1]
        child = next(children, None)
        if child is not None:
            stack.append((child, end, end + 1 + len(child.path), iter(child.children),
                          _Below(ids, child.ends, len(rows) - 1)))
            continue
        stack.pop()
        for depth in range(end // WIDTH, above // WIDTH, -1):
            emit(depth, below, node.ends if depth * WIDTH == end else [])
        if stack:
            stack[-1][4].add(below)
    return nodes


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two keys have in common at their start; -1 if one is missing."""
    return -1 if a is None or b is None else len(commonprefix([a, b])) // WIDTH


class _Blocks:
    """Nodes of sorted rows, in blocks of bounded size within each slice of the order."""

    def __init__(self, borders: dict[int, tuple[int, int]], block_rows: int):
        self.borders, self.block_rows = borders, block_rows

    def __call__(self, rows: Iterable[dict]) -> Iterator[dict]:
        for part, group in groupby(rows, key=lambda row: row["part"]):
            before, after = self.borders[part]
            block, size, number = [], 0, 0
            for row in group:
                if len(block) >= self.block_rows or size >= BLOCK_BYTES:
                    shared = shared_turns(block[-1]["key"], row["key"])
                    yield from self._placed(block_nodes(block, before, shared), part, number)
                    block, size, number, before = [], 0, number + 1, shared
                block.append(row)
                size += len(row["key"])
            yield from self._placed(block_nodes(block, before, after), part, number)

    @staticmethod
    def _placed(nodes: list[dict], part: int, number: int) -> Iterator[dict]:
        return ({**node, "part": part, "block": number} for node in nodes)


def _add_up(rows: Iterable[dict]) -> Iterator[dict]:
    """One node from its rows of all blocks, which come in order."""
    for prefix, group in groupby(rows, key=lambda row: row["prefix"]):
        total, digest, separator = None, sha256(), ""
        for row in group:
            if row["ends"]:
                digest.update((separator + row["ends"]).encode())
                separator = ","
            if total is None:
                total = row
                continue
            total["conversation"] = min(total["conversation"], row["conversation"])
            for name in ("members", "children", "leaves", "saved"):
                total[name] += row[name]
        yield {**total, "ends_sha256": digest.hexdigest(), "ends": None}


_COUNTS = "members long, children long, leaves long, saved long, ends_sha256 string"
_NODES = f"conversation long, depth long, parent_conversation long, {_COUNTS}"
_PIECES = f"{_NODES}, ends string, prefix binary, parent_prefix binary, part long, block long"


def _keys(turns: DataFrame) -> DataFrame:
    """(conversation, key, chars) per conversation: its turns' ids in order, and the length of each turn's text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("position", F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256),
                                            1, 2 * WIDTH).alias("id"), F.length(text).cast("long").alias("chars"))
    ordered = turns.where("conversation is not null").groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.when(F.col("position").isNotNull(), turn))).alias("turns"))
    return ordered.select("conversation", F.unhex(F.array_join("turns.id", "")).alias("key"),
                          F.col("turns.chars").alias("chars"))


def _borders(stored: DataFrame) -> dict[int, tuple[int, int]]:
    """Per slice of the order, the turns that its ends share with the slices beside it: two numbers a slice."""
    ends = stored.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    order = Window.orderBy("part")  # one row per slice
    beside = ends.select("part", "first", "last", F.lag("last").over(order).alias("previous"),
                         F.lead("first").over(order).alias("next"))
    shared = map_rows(beside, _shared_ends, "part long, before int, after int")
    return {row["part"]: (row["before"], row["after"]) for row in shared.collect()}


def _shared_ends(rows: Iterable[dict]) -> Iterator[dict]:
    for row in rows:
        yield {"part": row["part"], "before": shared_turns(row["previous"], row["first"]),
               "after": shared_turns(row["last"], row["next"])}


def prefix_trie(turns: DataFrame, block_rows: int = 50_000) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns(conversation, position, role, text)``.

    An opening is the first ``depth`` turns of some conversation, from the root with
    none; its members are all conversations that start with it.  Returned per node:
    ``conversation`` (its smallest member), ``depth``, ``parent_conversation`` (null for the
    root), ``members``, ``children``, ``leaves`` (childless nodes at or below it), ``saved``
    (for it and every node below, the characters of the last turn times the members
    but one) and ``ends_sha256``, the digest of the ids, ascending and joined by commas,
    of the members that end here.

    Null roles and texts are empty.  A row with a null position only names its
    conversation, which then may have no turns; rows without a conversation are
    ignored.  Turns that share a position are put in a fixed order.  Further columns
    are ignored, and without conversations there are no nodes.

    A task holds ``block_rows`` conversations at a time; the nodes don't depend on it.
    One conversation's ids (16 bytes a turn) must fit in a task.  The digest of one
    node's ids is taken by one task, which reads them as a stream.
    """
    ranged = _keys(turns).repartitionByRange("key", "conversation")
    stored = settle(ranged.withColumn("part", F.spark_partition_id().cast("long")), "conversation-keys")
    ordered = stored.repartition("part").sortWithinPartitions("part", "key", "conversation")
    pieces = settle(map_rows(ordered, _Blocks(_borders(stored), block_rows), _PIECES), "trie-pieces")
    shared = pieces.where("prefix is not null").repartition("prefix").sortWithinPartitions("prefix", "part", "block")
    spread = settle(map_rows(shared, _add_up, _PIECES), "trie-spread-nodes")
    whole = pieces.where("prefix is null")
    parents = spread.select(F.col("prefix").alias("parent_prefix"), F.col("conversation").alias("_parent"))
    below = spread.unionByName(whole.where("parent_prefix is not null")).join(parents, "parent_prefix", "left")
    columns = [c.split()[0] for c in _NODES.split(", ")]
    return whole.where("parent_prefix is null").select(*columns).unionByName(
        below.withColumn("parent_conversation", F.col("_parent")).select(*columns))
