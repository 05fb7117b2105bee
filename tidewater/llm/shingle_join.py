"""Near-duplicate join on word shingles with signature trees.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold. The join is exact and has three steps:

1. A document most of whose shingles occur nowhere else cannot link; a fixed
   part of the hash range is enough to prove that for most documents.
2. The rest is split into blocks that no link can leave: documents that share
   one of the rare shingles which any linked pair must share.
3. Each block is joined by signature trees. A node holds the bitmap of all its
   shingles and the range of its set sizes; a traversal of pairs of nodes
   leaves out those whose largest possible overlap is too small.

Shingles are 64-bit hashes, so results are exact up to hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.staging import stage

WORDS = 5
#: A link needs an overlap of at least NUMERATOR / DENOMINATOR of the union.
NUMERATOR, DENOMINATOR = 3, 4
#: Part of the hash range that the first step looks at.
PROBED = 0.375
BUCKET_BYTES = 2**25
BUCKET_SHINGLES = 2**21
#: Shingles of a bucket that are sorted at once, about; the arrays that this takes are many times their size.
SORTED = 2**18
BLOCK = 256
FANOUT = 8

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_U64 = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has one for its whole word sequence;
    without words, or NULL, its set is empty.
    """
    words = [(t or "").encode("utf-8", "replace").translate(_LOWER).split() for t in texts]
    counts = np.array([len(w) for w in words])
    flat = np.fromiter((xxhash.xxh3_64_intdigest(w) for doc in words for w in doc), _U64, int(counts.sum()))
    ends = np.cumsum(counts)
    shingles = flat.copy()
    for i in range(1, WORDS):
        shingles = _mix(shingles[:len(shingles) - 1] * _U64(0x9E3779B97F4A7C15) + flat[i:]) if len(shingles) else shingles
    out = []
    for end, n in zip(ends.tolist(), counts.tolist()):
        if n >= WORDS:
            own = np.sort(shingles[end - n:end - WORDS + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            out.append(np.array([xxhash.xxh3_64_intdigest(flat[end - n:end].tobytes(), n)] if n else [], _U64))
    return out


# Shingles travel as packed arrays: per bucket of the hash range the owners, their set sizes, how many
# shingles each has there, and the shingles.
_DEALT = "bucket int, owners binary, sizes binary, counts binary, shingles binary"


def _deal(owners: np.ndarray, sets: list[np.ndarray], buckets: int, below: float, combine: bool) -> Iterator[dict]:
    sizes = np.array([len(s) for s in sets], np.int64)
    tokens = np.concatenate([*sets, np.zeros(0, _U64)])
    place = np.repeat(np.arange(len(sets)), sizes)
    if below < 1:
        chosen = tokens < _U64(int(below * 2.0**64))
        tokens, place = tokens[chosen], place[chosen]
    shared = np.zeros(0, _U64)
    if combine:
        # What repeats within these rows needs no owner: two entries tell that it is not unique.
        order = np.argsort(tokens)
        ranked = tokens[order]
        equal = ranked[1:] == ranked[:-1]
        repeats = np.concatenate([[False], equal]) | np.concatenate([equal, [False]]) if len(ranked) else equal
        shared = np.repeat(np.unique(ranked[repeats]), 2)
        alone = np.sort(order[~repeats])
        tokens, place = tokens[alone], place[alone]
    bucket_of = lambda x: np.minimum((x >> _U64(32)).astype(np.float64) * (buckets / (below * 2.0**32)), buckets - 1).astype(np.int32)
    bucket, shared_bucket = bucket_of(tokens), bucket_of(shared)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    shared_edges = np.searchsorted(shared_bucket, np.arange(buckets + 1))
    for b in range(buckets):
        own = order[edges[b]:edges[b + 1]]
        rest = shared[shared_edges[b]:shared_edges[b + 1]]
        if len(own) or len(rest):
            who, counts = np.unique(place[own], return_counts=True)
            yield {"bucket": b, "owners": np.append(owners[who], -1).tobytes(), "sizes": np.append(sizes[who], 0).tobytes(),
                   "counts": np.append(counts, len(rest)).astype(np.int64).tobytes(),
                   "shingles": np.concatenate([tokens[own], rest]).tobytes()}


def _unpacked(batches: Iterator[pa.RecordBatch], *columns: str) -> list[np.ndarray]:
    """The numbers in packed columns, end to end. Those of one batch lie so already and are not copied."""
    parts = [[_numbers(batch.column(c), np.int64 if c in ("owners", "sizes", "counts", "heads") else _U64) for c in columns]
             for batch in batches]
    return parts[0] if len(parts) == 1 else [np.concatenate(column) for column in zip(*parts)]


def _numbers(packed: pa.Array, kind: type) -> np.ndarray:
    _, offsets, values = packed.buffers()
    ends = np.frombuffer(offsets, np.int64 if pa.types.is_large_binary(packed.type) else np.int32)
    first, last = int(ends[packed.offset]), int(ends[packed.offset + len(packed)])
    return np.frombuffer(values, kind, (last - first) // 8, first) if last > first else np.zeros(0, kind)


def _portions(shingles: np.ndarray) -> Iterator[np.ndarray]:
    """Places of the shingles in portions of about ``SORTED``. Equal ones, and those with the same first 40 bits, are in one."""
    portions = 1 << min(8, (len(shingles) // SORTED).bit_length())
    own = (shingles >> _U64(24)).astype(np.uint8) & np.uint8(portions - 1)
    for i in range(portions):
        yield np.flatnonzero(own == i)


def _runs(ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.zeros(0, int)
    return starts, np.diff(np.append(starts, len(ranked)))


def _batches(table: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    for i in range(0, table.num_rows, size):
        yield table.slice(i, size)


def _sets_of(rows: pa.RecordBatch) -> list[np.ndarray]:
    """Shingle sets of the texts in the second column. Split texts take many times the memory of their sets, so few are split at once."""
    return [s for part in _batches(rows, 256) for s in shingle_sets(part.column(1).to_pylist())]


def unlinkable(docs: DataFrame) -> DataFrame:
    """``row_key`` and ``n_alone``, the number of shingles, of rows of which over a quarter of the shingles occur nowhere else.

    An overlap of three quarters of the set is then out of reach. Rows with equal
    keys have equal texts, so none of them is in the result.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = size // BUCKET_BYTES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _batches(batch, 2048):
                rows = list(_deal(part.column(0).to_numpy(), _sets_of(part), buckets, PROBED, True))
                yield pa.RecordBatch.from_pylist(rows, _schema(_DEALT))

    def count_unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, sizes, counts, tokens = _unpacked(batches, "owners", "sizes", "counts", "shingles")
        place = np.repeat(np.arange(len(owners), dtype=np.int32), counts)
        unique = np.zeros(len(owners), np.int64)
        for order in _portions(tokens):
            order = order[np.argsort(tokens[order])]
            starts, lengths = _runs(tokens[order])
            np.add.at(unique, place[order[starts[lengths == 1]]], 1)
        some = np.flatnonzero(unique)
        yield _by_part(owners[some], buckets, sizes=sizes[some], counts=unique[some])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, sizes, unique = _unpacked(batches, "owners", "sizes", "counts")
        order = np.argsort(owners, kind="stable")
        starts, _ = _runs(owners[order])
        size = sizes[order][starts]
        alone = DENOMINATOR * np.add.reduceat(unique[order], starts) > (DENOMINATOR - NUMERATOR) * size
        yield pa.RecordBatch.from_pydict({"row_key": owners[order][starts][alone], "n_alone": size[alone]})

    return (docs.where("doc_id IS NOT NULL").select("row_key", "text").mapInArrow(deal, _DEALT)
            .groupBy("bucket").applyInArrow(count_unique, "part int, owners binary, sizes binary, counts binary")
            .groupBy("part").applyInArrow(decide, "row_key long, n_alone long"))


def _schema(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def _by_part(owners: np.ndarray, parts: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Packed columns dealt by owner."""
    part = owners % parts
    order = np.argsort(part, kind="stable")
    starts, lengths = _runs(part[order])
    chosen = [order[a:a + n] for a, n in zip(starts.tolist(), lengths.tolist())]
    return pa.RecordBatch.from_arrays(
        [pa.array(part[order][starts], pa.int32()),
         *[pa.array([v[i].tobytes() for i in chosen], pa.binary()) for v in (owners, *columns.values())]],
        ["part", "owners", *columns])


def shingled(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a ``digest`` of the set and its packed ``shingles``.

    Rows with ``n_alone`` keep that number and need no set: their ``digest`` is
    NULL, as it is without words.
    """
    docs = docs.select("doc_id", F.when(F.col("n_alone").isNull(), F.col("text")).alias("text"), "n_alone")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _batches(batch, 1024):
                sets = [s.tobytes() for s in _sets_of(part)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pc.coalesce(part.column(2), pa.array([len(s) // 8 for s in sets], pa.int64())),
                     pa.array([blake2b(s, digest_size=16).digest() if s else None for s in sets], pa.binary()),
                     pa.array(sets, pa.binary())],
                    ["doc_id", "n_shingles", "digest", "shingles"])

    return docs.mapInArrow(add, "doc_id long, n_shingles long, digest binary, shingles binary")


def block_links(sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that hold together all sets which any chain of links could join.

    With all shingles in one order, rarest first, two linked sets share one
    among the first quarter of each. Each set is paired with the smallest id
    that has such a shingle.
    """
    total = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    buckets = total // BUCKET_SHINGLES + 1
    # A shared shingle takes four times the memory of a plain one.
    parts = 4 * buckets

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _batches(batch, 2048):
                own = [np.frombuffer(s, _U64) for s in part.column(1).to_pylist()]
                rows = list(_deal(part.column(0).to_numpy(), own, buckets, 1.0, False))
                yield pa.RecordBatch.from_pylist(rows, _schema(_DEALT))

    def find_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, sizes, counts, tokens = _unpacked(batches, "owners", "sizes", "counts", "shingles")
        place = np.repeat(np.arange(len(owners), dtype=np.int32), counts)
        for order in _portions(tokens):
            order = order[np.argsort(tokens[order])]
            starts, lengths = _runs(tokens[order])
            heads = np.minimum.reduceat(owners[place[order]], starts) if len(starts) else starts
            shared = np.repeat(lengths > 1, lengths)
            rank = (np.minimum(lengths, 2**23).astype(_U64) << _U64(40)) | (tokens[order][starts] >> _U64(24))
            who = place[order][shared]
            yield _by_part(owners[who], parts, sizes=sizes[who], ranks=np.repeat(rank, lengths)[shared],
                           heads=np.repeat(heads, lengths)[shared])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, sizes, ranks, heads = _unpacked(batches, "owners", "sizes", "ranks", "heads")
        order = np.lexsort((ranks, owners))
        starts, lengths = _runs(owners[order])
        size = sizes[order][starts]
        needed = -(-NUMERATOR * size // DENOMINATOR)
        # Shingles of one set only come first in the order and take up part of the prefix.
        first = size - needed + 1 - (size - lengths)
        chosen = order[np.arange(len(order)) - np.repeat(starts, lengths) < np.repeat(first, lengths)]
        pairs = pd.DataFrame({"a": owners[chosen], "b": heads[chosen]})
        yield pa.RecordBatch.from_pandas(pairs[pairs["a"] != pairs["b"]].drop_duplicates(), preserve_index=False)

    return (sets.select("id", "shingles").mapInArrow(deal, _DEALT)
            .groupBy("bucket").applyInArrow(find_shared, "part int, owners binary, sizes binary, ranks binary, heads binary")
            .groupBy("part").applyInArrow(pair, "a long, b long"))


class Node:
    """A set, or up to eight nodes, with their common bitmap and the range of set sizes."""

    __slots__ = ("bits", "low", "high", "hidden", "items", "children")

    def __init__(self, bits: int, low: int, high: int, hidden: int, items: list[int], children: list[Node]):
        self.bits, self.low, self.high, self.hidden = bits, low, high, hidden
        self.items, self.children = items, children


def build_tree(sets: list[np.ndarray], members: range) -> Node:
    """A signature tree over some of the non-empty ``sets``; those with the same smallest shingles are neighbours.

    All trees over the same ``sets`` have bitmaps of one width.
    """
    width = 1 << max(10, (2 * max(map(len, sets))).bit_length())
    nodes = []
    for i in sorted(members, key=lambda i: tuple(sets[i][:2].tolist())):
        flags = np.zeros(width, bool)
        flags[(sets[i] & _U64(width - 1)).astype(np.int64)] = True
        bits, n = int.from_bytes(np.packbits(flags).tobytes(), "big"), len(sets[i])
        nodes.append(Node(bits, n, n, n - bits.bit_count(), [i], []))
    while len(nodes) > 1:
        groups = [nodes[i:i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        nodes = []
        for group in groups:
            bits = 0
            for node in group:
                bits |= node.bits
            nodes.append(Node(bits, min(x.low for x in group), max(x.high for x in group), max(x.hidden for x in group),
                              [i for x in group for i in x.items], group))
    return nodes[0]


def may_link(a: Node, b: Node) -> bool:
    """Whether any set of ``a`` can link with any of ``b``.

    Common shingles set common bits, except those hidden behind another one of their own set.
    """
    if a.high * DENOMINATOR < b.low * NUMERATOR or b.high * DENOMINATOR < a.low * NUMERATOR:
        return False
    most = min((a.bits & b.bits).bit_count() + min(a.hidden, b.hidden), a.high, b.high)
    return most * (NUMERATOR + DENOMINATOR) >= NUMERATOR * (a.low + b.low)


def tree_links(sets: list[np.ndarray], first: int = 0) -> list[tuple[int, int]]:
    """All links among ``sets``, each once, found by a dual traversal.

    With ``first``, only those between the first so many sets and the others.
    """
    if first:
        todo = [(build_tree(sets, range(first)), build_tree(sets, range(first, len(sets))))]
    else:
        todo = [(build_tree(sets, range(len(sets))),) * 2]
    near: list[list[int]] = [[] for _ in sets]
    while todo:
        a, b = todo.pop()
        if a is b:
            todo += [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
        elif may_link(a, b):
            if a.children or b.children:
                wide, other = (a, b) if len(a.items) >= len(b.items) else (b, a)
                todo += [(x, other) for x in wide.children]
            else:
                near[a.items[0]].append(b.items[0])
    places = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(places, np.cumsum([len(s) for s in sets])[:-1])
    links, marked = [], np.zeros(len(places), bool)
    for i, others in enumerate(near):
        marked[own[i]] = True
        links += [(i, j) for j in others if np.count_nonzero(marked[own[j]]) * (NUMERATOR + DENOMINATOR)
                  >= NUMERATOR * (len(own[i]) + len(own[j]))]
        marked[own[i]] = False
    return links


def join_blocks(sets: DataFrame, blocks: DataFrame) -> DataFrame:
    """For each set ``id`` with links in a tile, how many documents they lead to, and an edge ``a``, ``b`` between documents.

    Large blocks are dealt into chunks, and each pair of chunks is one tile and
    one task. Links within a chunk count in its tile with itself only. The edges
    of a tile connect what its links connect.
    """
    # Only blocks of several chunks, of which there are few, need a look-up.
    sizes = blocks.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("chunks")).where("chunks > 1")
    dealt = blocks.join(sizes, "component", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1).cast("long")))
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks"))
    tiles = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda i: F.struct(F.least(i, chunk).alias("i"), F.greatest(i, chunk).alias("j")))
    side = F.when(F.col("tile.i") == F.col("tile.j"), 0).when(F.col("tile.i") == chunk, 1).otherwise(2)
    placed = (dealt.select("id", "component", "chunks", F.explode(tiles).alias("tile"))
              .select("id", "component", "tile", side.alias("side")))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("side")
        sides, ids, docs, copies = (rows[c].to_numpy() for c in ("side", "id", "doc_id", "copies"))
        first = int((sides == 1).sum())
        if sides[0] and first in (0, len(rows)):
            return pd.DataFrame({"id": [], "a": [], "b": [], "n_links": []})
        counts, parent = np.zeros(len(rows), np.int64), list(range(len(rows)))

        def find(i: int) -> int:
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        links = tree_links([np.frombuffer(s, _U64) for s in rows["shingles"]], first)
        for i, j in links:
            parent[find(j)] = find(i)
        if links:
            i, j = np.array(links).T
            np.add.at(counts, i, copies[j])
            np.add.at(counts, j, copies[i])
        some = np.flatnonzero(counts)
        heads = docs[[find(i) for i in some.tolist()]] if len(some) else docs[:0]
        return pd.DataFrame({"id": ids[some], "a": docs[some], "b": heads, "n_links": counts[some]})

    # Each id is in as many tiles as its block has chunks, which the planner does not see: never send them to all tasks.
    return (placed.join(sets.select("id", "doc_id", "copies", "shingles").hint("merge"), "id").groupBy("component", "tile")
            .applyInPandas(join, "id long, a long, b long, n_links long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every row.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. ``n_links`` is the number of other rows whose text links with the
    row's own. Documents without words link with nothing. Equal sets are compared
    once, however many documents have them. Rows that repeat an id are one node
    and keep a row each. A row without an id has no component and no links. An
    empty table gives an empty result.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    # Ids may repeat with other texts, so the first step tells rows apart by both.
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    alone = stage(unlinkable(docs), "unlinkable")
    rows = stage(shingled(docs.join(alone.hint("merge"), "row_key", "left")), "shingled")
    named = rows.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    sets = stage(named.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"),
                                             F.first("n_shingles").alias("n_shingles"), F.first("shingles").alias("shingles"))
                 .withColumn("id", F.monotonically_increasing_id()), "distinct-sets")
    blocks = stage(components(block_links(sets)), "blocks")
    links = stage(join_blocks(sets, blocks), "links")
    counts = links.groupBy("id").agg(F.sum("n_links").alias("others")).hint("merge")
    linked = sets.select("id", "digest", "copies", F.col("doc_id").alias("head")).join(counts, "id", "left").select(
        "digest", "head", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    members = stage(named.select("doc_id", "n_shingles", "digest").join(linked.hint("merge"), "digest").drop("digest"), "members")
    joined = components(links.select("a", "b").union(members.select(F.col("doc_id").alias("a"), F.col("head").alias("b"))))
    others = rows.where("doc_id IS NULL OR digest IS NULL").select("doc_id", "n_shingles", F.lit(0).cast("long").alias("n_links"))
    return (members.select("doc_id", "n_shingles", "n_links").union(others)
            .join(joined.withColumnRenamed("id", "doc_id").hint("merge"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), "n_links"))
