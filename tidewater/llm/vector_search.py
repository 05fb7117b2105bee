"""Exact top-k search by inner product over an impact-ordered index.

The index holds blocks of vectors of whole numbers as postings: vector,
component and value, sorted by descending impact, which is the value's size to
the nearest power of two below. Postings of one impact are a segment, stored
with the norms of what comes after it. A search adds up scores a segment at a
time, largest impacts first. The norms bound what is still missing, and the
search stops early only if they prove that few vectors can be among the best;
those are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.staging import stage

INDEX_BLOCK = 8192
QUERY_BLOCK = 512
#: The rest is scored exactly once at most this part of the pairs can still matter.
POSSIBLE = 0.05
#: So many queries of a block are asked first whether stopping, or a further stop, can pay.
PROBES = 8
#: Whole numbers below are exact in single precision.
EXACT = 2**24

INDEX = "ids binary, rows binary, places binary, components binary, values binary, ends array<int>, left binary"


def quantised(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id``, ``vector`` of whole numbers ``floor(scale * x)`` and ``row``, which tells rows of one id apart.

    Rows with a NULL id, a NULL vector, or a component that is NULL or not finite
    are left out; an empty vector scores 0. ``row`` numbers hold for one computation, so write the
    result before it is searched.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return (vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & finite)
            .select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"),
                    F.monotonically_increasing_id().alias("row")))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows of one matrix, shorter ones filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(int(lengths.max()), 1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


@dataclass
class Postings:
    """Non-zero values of a block of vectors by descending impact, in segments that end at ``ends``."""

    places: np.ndarray
    components: np.ndarray
    values: np.ndarray
    ends: list[int]
    #: By segment: each vector's norm without the postings up to the segment's end, rounded up.
    left: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Postings:
        places, components = np.nonzero(matrix)
        values = matrix[places, components]
        impact = np.frexp(values)[1]
        order = np.argsort(-impact, kind="stable")
        places, components, values = (x[order] for x in (places.astype(np.int32), components.astype(np.int32), values))
        ends = [*(np.flatnonzero(np.diff(impact[order])) + 1).tolist(), len(values)]
        squares = np.stack([np.bincount(places[end:], values[end:]**2, len(matrix)) for end in ends])
        return cls(places, components, values, ends, (np.sqrt(squares) * (1 + 1e-6)).astype(np.float32))


def search_block(queries: np.ndarray, query_rows: np.ndarray, index: Postings, rows: np.ndarray,
                 k: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """Positions and scores of each query's best ``k`` vectors other than its own row, ties to the first.

    Also returns how many segments were added up before the search stopped.
    """
    width = max(queries.shape[1], int(index.components.max(initial=0)) + 1)
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    lengths = np.linalg.norm(queries, axis=1) * (1 + 1e-6)
    single = lengths.max(initial=0) * np.sqrt(float(np.max(np.bincount(index.places, index.values**2), initial=0))) < EXACT
    kind = np.float32 if single else np.float64
    queries, k = queries.astype(kind), min(k, len(rows))
    scores, part, done, read = np.zeros((len(queries), len(rows)), kind), np.zeros((len(rows), width), kind), 0, 0
    kth = lambda x: np.partition(x, len(rows) - k, axis=1)[:, len(rows) - k, None]

    def add(end: int) -> None:
        nonlocal scores, done
        part[:] = 0
        part[index.places[done:end], index.components[done:end]] = index.values[done:end]
        scores += queries @ part.T
        done = end

    def possible(some: slice) -> np.ndarray:
        missing = lengths[some, None] * index.left[read - 1]
        own = np.where(query_rows[some, None] == rows, -np.inf, scores[some])
        return own + missing >= kth(own - missing)

    while done < index.ends[-1]:
        # Small segments are not worth a stop of their own.
        read = next(i for i, end in enumerate(index.ends, 1) if end == index.ends[-1] or end - done > len(rows))
        add(index.ends[read - 1])
        if done == index.ends[-1]:
            break
        share = possible(slice(PROBES)).mean()
        if share > 0.5:
            read = len(index.ends)
            add(index.ends[-1])
        elif share <= POSSIBLE and (left := possible(slice(None))).mean() <= 2 * POSSIBLE:
            part[:] = 0
            part[index.places, index.components] = index.values
            q, v = np.nonzero(left)
            scores = np.full_like(scores, -np.inf)
            scores[q, v] = np.einsum("ij,ij->i", queries[q], part[v])
            break
    scores[query_rows[:, None] == rows] = -np.inf
    out = []
    for row, limit in zip(scores, kth(scores)):
        found = np.flatnonzero((row >= limit) & (row > -np.inf))
        found = found[np.argsort(-row[found], kind="stable")[:k]]
        out.append((found, row[found]))
    return out, read


def _index(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors as postings."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, INDEX_BLOCK):
                part = batch.slice(i, INDEX_BLOCK)
                ids, own = part.column(0).to_numpy(), part.column(2).to_numpy()
                order = np.lexsort((own, ids))
                postings = Postings.of(_matrix(part.column(1))[order])
                values = (ids[order], own[order], postings.places, postings.components, postings.values)
                yield pa.RecordBatch.from_arrays([*(pa.array([v.tobytes()]) for v in values), pa.array([postings.ends], pa.list_(pa.int32())),
                                                  pa.array([postings.left.tobytes()])], [c.split()[0] for c in INDEX.split(", ")])

    return vectors.select("id", "vector", "row").mapInArrow(build, INDEX)


def _asked(queries: DataFrame) -> DataFrame:
    """Blocks of queries as matrices."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, QUERY_BLOCK):
                part = batch.slice(i, QUERY_BLOCK)
                values = (part.column(0).to_numpy(), part.column(2).to_numpy(), _matrix(part.column(1)))
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()]) for v in values], ["query_ids", "query_rows", "queries"])

    return queries.select("id", "vector", "row").mapInArrow(build, "query_ids binary, query_rows binary, queries binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both inputs come from :func:`quantised`. A row is never its own result,
    but others with its id can be; with fewer than ``k`` others, all are returned.
    Each query row has its own ranks. Ties go to the smaller id.
    Missing components of shorter vectors count as 0. Scores are exact while
    they stay below 2**53. An empty side gives an empty result.
    """
    index = stage(_index(vectors), "vector-index")
    # Every block of vectors lies in one slot and every block of queries visits all slots.
    slots = max(index.count(), 1)
    asked = _asked(queries).withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    placed = index.withColumn("slot", F.pmod(F.xxhash64("rows"), F.lit(slots)).cast("int"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, rows, query_ids, query_rows = (np.frombuffer(row[c], np.int64) for c in ("ids", "rows", "query_ids", "query_rows"))
                places, components = (np.frombuffer(row[c], np.int32) for c in ("places", "components"))
                postings = Postings(places, components, np.frombuffer(row["values"]), row["ends"],
                                    np.frombuffer(row["left"], np.float32).reshape(len(row["ends"]), -1))
                found, _ = search_block(np.frombuffer(row["queries"]).reshape(len(query_ids), -1), query_rows, postings, rows, k)
                counts = [len(p) for p, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, counts)), pa.array(np.repeat(query_rows, counts)),
                     pa.array(np.concatenate([ids[p] for p, _ in found])),
                     pa.array(np.concatenate([s for _, s in found]).astype(np.int64))], ["query_id", "query_row", "vec_id", "score"])

    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (placed.join(asked, "slot").drop("slot").mapInArrow(search, "query_id long, query_row long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
