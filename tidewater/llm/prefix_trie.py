"""Which conversations begin alike: a trie over their turns, with what its shared openings save.

Turns are replaced by numbers from a dictionary. The distinct sequences of
numbers are sorted and cut into ranges; each range becomes a ternary search
tree, filled from the median outwards so that it stays balanced. All figures of
a node are sums over its range, given that a node which lies in several ranges
is counted by the first of them only. A range finds out by looking at the last
sequence before it and the first one after it, and the few nodes on its edges
are then added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.staging import stage

#: Turns of the distinct sequences in one range, about.
RANGE_TURNS = 2**18

NODES = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_at long, "
         "parent_conv_id long, edge binary, parent_edge binary")


def encode(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, and for its turns in order their numbers ``keys`` and lengths ``sizes``.

    Turns have one number if role and text are equal. NULL roles and texts are
    empty. NULL turn numbers come first; turns that share a number follow in an
    order that depends on their contents only; repeated rows are turns of their
    own. Rows without an id belong to no conversation. ``conversations`` may
    name more conversations by id, which have no turns if they have no rows. A
    conversation's numbers, not its texts, must fit in a task.
    """
    text = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    role, said = text(role_col), text(text_col)
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, said), 256))
    rows = stage(turns.where(F.col(f"`{id_col}`").isNotNull())
                 .select(F.col(f"`{id_col}`").cast("long").alias("conv_id"), F.col(f"`{turn_col}`").alias("turn"),
                         digest.alias("digest"), F.char_length(said).alias("size")), "turns")
    numbers = stage(rows.select("digest").distinct().withColumn("key", F.monotonically_increasing_id()), "turn-numbers")
    # The hint keeps the join alike at every size; a very common turn's rows can then be split among tasks.
    known = rows.join(numbers.hint("merge"), "digest").groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "digest", "key", "size"))).alias("turns"))
    if conversations is not None:
        every = conversations.select(F.col(f"`{id_col}`").cast("long").alias("conv_id")).where("conv_id is not null")
        known = every.distinct().join(known, "conv_id", "full")
    listed = lambda field, kind: F.coalesce(F.col(f"turns.{field}"), F.array().cast(f"array<{kind}>")).alias(f"{field}s")
    return stage(known.select("conv_id", listed("key", "long"), listed("size", "int")), "conversations")


def build(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie over the result of ``encode``.

    A node is a sequence of turns with which at least one conversation begins;
    the root has none. It is named by ``conv_id``, its smallest conversation,
    and ``depth``. ``n_convs`` conversations begin with it; ``ends_at`` is the
    smallest of those that end there, else NULL. ``n_children`` counts its
    direct extensions, ``n_leaves`` the nodes without any in its subtree.
    ``saved_tokens`` is what storing each node of the subtree once saves, in
    characters of text. No conversations give no nodes.
    """
    same = conversations.groupBy("keys", "sizes").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"))
    turns = conversations.agg(F.coalesce(F.sum(F.size("keys") + 1), F.lit(0))).first()[0]
    ranges = stage(same.repartitionByRange(turns // RANGE_TURNS + 1, "keys").withColumn("range", F.spark_partition_id()),
                   "ranges")
    along = Window.orderBy("range")  # one row per range
    edges = (ranges.groupBy("range").agg(F.min("keys").alias("lowest"), F.max("keys").alias("highest"))
             .select("range", F.lag("highest").over(along).alias("before"), F.lead("lowest").over(along).alias("after")))
    nodes = stage(ranges.groupBy("range").cogroup(edges.groupBy("range")).applyInArrow(_range_nodes, NODES), "trie-nodes")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = nodes.where("edge is not null").groupBy("edge").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *[F.sum(c).alias(c) for c in sums],
        F.min("ends_at").alias("ends_at"), F.max("parent_edge").alias("parent_edge"))
    columns = ["conv_id", "depth", *sums, "ends_at"]
    inner = nodes.where("edge is null")
    below = inner.where("parent_edge is not null").select(*columns, "parent_edge").union(merged.select(*columns, "parent_edge"))
    parents = merged.select(F.col("edge").alias("parent_edge"), F.col("conv_id").alias("parent_conv_id"))
    return (inner.where("parent_edge is null").select(*columns, "parent_conv_id")
            .union(below.join(parents, "parent_edge", "left").select(*columns, "parent_conv_id")))


def _shared(a: list[int] | None, b: list[int] | None) -> int:
    """Length of the common beginning of two sequences; -1 if one does not exist."""
    if a is None or b is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _medians(n: int) -> Iterator[int]:
    """0 to n-1, the middle first, then the middles of both halves and so on."""
    open_spans = [(0, n)]
    while open_spans:
        low, high = open_spans.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            open_spans += [(low, middle), (middle + 1, high)]


class SearchTree:
    """A ternary search tree: a node's ``low`` and ``high`` lead to its siblings, ``equal`` to its first child."""

    def __init__(self):
        self.key, self.size, self.parent, self.depth = [0], [0], [-1], [0]
        self.low, self.equal, self.high = [0], [0], [0]

    def path(self, keys: list[int], sizes: list[int]) -> list[int]:
        """The nodes of a sequence from the root on; missing ones are added."""
        nodes = [0]
        for key, size in zip(keys, sizes):
            above = nodes[-1]
            links, at = self.equal, above
            while (node := links[at]) and self.key[node] != key:
                links, at = (self.low if key < self.key[node] else self.high), node
            if not node:
                node = links[at] = len(self.key)
                for values, value in ((self.key, key), (self.size, size), (self.parent, above),
                                      (self.depth, len(nodes)), (self.low, 0), (self.equal, 0), (self.high, 0)):
                    values.append(value)
            nodes.append(node)
        return nodes


def _range_nodes(rows: pa.Table, edge: pa.Table) -> pa.Table:
    rows = sorted(zip(*(rows[c].to_pylist() for c in ("keys", "sizes", "n", "first"))))
    before, after = edge["before"][0].as_py(), edge["after"][0].as_py()
    tree, ends = SearchTree(), {}
    for i in _medians(len(rows)):
        ends[tree.path(*rows[i][:2])[-1]] = i
    count = len(tree.key)
    # Nodes on the edges, each with a name that it also has in the ranges beside this one.
    seen_before, seen_after = _shared(before, rows[0][0]), _shared(rows[-1][0], after)
    names, counted = [None] * count, [1] * count
    for row, upto in ((rows[0], seen_before), (rows[-1], seen_after)):
        name = b""
        for node in tree.path(*row[:2])[:upto + 1]:
            name = names[node] = blake2b(name + tree.key[node].to_bytes(8, "little"), digest_size=16).digest()
    for node in tree.path(*rows[0][:2])[:seen_before + 1]:
        counted[node] = 0
    convs, smallest, children, leaves, saved = [0] * count, [None] * count, [0] * count, [0] * count, [0] * count
    for node, i in ends.items():
        convs[node], smallest[node] = rows[i][2:]
        goes_on = tree.equal[node] or (i == len(rows) - 1 and seen_after == len(rows[i][0]))
        leaves[node] = 0 if goes_on else 1
    # Nodes come after their parents, so this meets children first.
    for node in range(count - 1, -1, -1):
        saved[node] += (convs[node] - counted[node]) * tree.size[node]
        if node:
            above = tree.parent[node]
            convs[above] += convs[node]
            smallest[above] = min(smallest[node], smallest[above] if smallest[above] is not None else smallest[node])
            children[above] += counted[node]
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    above = tree.parent[1:]
    return pa.table({
        "conv_id": pa.array(smallest, pa.int64()), "depth": pa.array(tree.depth, pa.int64()),
        "n_convs": pa.array(convs, pa.int64()), "n_children": pa.array(children, pa.int64()),
        "n_leaves": pa.array(leaves, pa.int64()), "saved_tokens": pa.array(saved, pa.int64()),
        "ends_at": pa.array([rows[ends[i]][3] if i in ends else None for i in range(count)], pa.int64()),
        "parent_conv_id": pa.array([None] + [None if names[p] else smallest[p] for p in above], pa.int64()),
        "edge": pa.array(names, pa.binary()), "parent_edge": pa.array([None] + [names[p] for p in above], pa.binary())})
