"""Packing token streams into training windows with a controlled mixture.

Every source has a queue of documents. A window is the batch of sequences that
are trained on together. Deficit round-robin fills it: each source earns its
target share of the window, is served what it has earned in whole tokens, and
carries the rest over to the next window. Tables are packed in shards; a shard
starts with the deficits that the shards before it leave, which follow from
token counts alone, so shards are packed side by side.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.staging import stage
from tidewater.llm.tokens import as_binary, portions, word_encoder

SEQUENCE = 4096
WINDOW = 32 * SEQUENCE
SHARD_TOKENS = 2**21

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "sequence_length long, window_id long, source string, ids binary")


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``n_tokens`` and ``ids``, the end id last."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for part in portions(batch, 2):
                ids, counts = encoder.encode(part.column(2), end_id)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(counts), as_binary(ids, counts)],
                                                 ["doc_id", "source", "n_tokens", "ids"])

    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                       F.col(f"`{source_col}`").cast("string").alias("source"),
                       F.col(f"`{text_col}`").alias("text")).mapInArrow(
        encode, "doc_id long, source string, n_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", keep_ids: bool = True) -> DataFrame:
    """Cut all documents into pieces and lay the pieces gapless into sequences of at most 4096 tokens.

    A source's target is its share of all tokens. Each token lies in exactly one
    piece. The last tokens of a shard go into sequences whose lengths are powers
    of two, so nothing is padded. NULL texts are empty and hold the end id
    only; a NULL source is a source of its own; repeated rows are packed as
    often as they occur. An empty table gives no pieces. ``ids`` holds a
    piece's token ids as little-endian unsigned 32-bit integers, or NULL
    without ``keep_ids``.
    """
    tokens = stage(tokenize(docs, tokenizer_path, end_id, id_col, text_col, source_col)
                   .withColumn("row", F.monotonically_increasing_id()), "tokens")
    total = tokens.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    shards = total // SHARD_TOKENS + 1
    tokens = tokens.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    packed = tokens.groupBy("shard").cogroup(stage(_plan(tokens, total), "pack-plan").groupBy("shard"))
    return packed.applyInPandas(lambda rows, plan: _pack_shard(rows, plan, keep_ids), PIECES)


def _plan(tokens: DataFrame, total: int) -> DataFrame:
    """Per shard and source: target share and starting deficit; and where the shard's sequences and windows begin."""
    counts = tokens.groupBy("shard", "source").agg(F.sum("n_tokens").alias("n"))
    size = counts.groupBy("shard").agg(F.sum("n").alias("size"))
    tail = F.col("size") % SEQUENCE
    before = Window.partitionBy().orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    upto = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    size = size.select("shard", "size", upto(F.col("size")).alias("size_before"),
                       upto(F.floor(F.col("size") / SEQUENCE) + F.bit_count(tail)).alias("first_sequence"),
                       upto(F.ceil(F.col("size") / WINDOW)).alias("first_window"))
    share = F.sum("n").over(Window.partitionBy("source")) / F.lit(float(max(total, 1)))
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    served = counts.select("shard", "source", share.alias("share"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("served"))
    return served.join(size, "shard").select(
        "shard", "source", "share", (F.col("share") * F.col("size_before") - F.col("served")).alias("deficit"),
        "first_sequence", "first_window")


def _pack_shard(rows: pd.DataFrame, plan: pd.DataFrame, keep_ids: bool) -> pd.DataFrame:
    if rows.empty:
        return pd.DataFrame({c.split()[0]: [] for c in PIECES.split(", ")})
    rows = rows.sort_values("row")
    ids = rows["ids"].tolist()
    wide = np.dtype("<u2" if len(ids[0]) == 2 * rows["n_tokens"].iloc[0] else "<u4")
    ids = [np.frombuffer(x, wide).astype("<u4") for x in ids]
    doc_ids = rows["doc_id"].astype("Int64").tolist()
    names = [None if pd.isna(s) else s for s in plan["source"]]
    place = {s: i for i, s in enumerate(names)}
    queues = [deque() for _ in names]
    for i, source in enumerate(rows["source"]):
        queues[place[None if pd.isna(source) else source]].append((i, 0))
    left = np.array([sum(len(ids[i]) for i, _ in q) for q in queues], np.int64)
    share, deficit = plan["share"].to_numpy(float), plan["deficit"].to_numpy(float).copy()
    sequence, window = int(plan["first_sequence"].iloc[0]), int(plan["first_window"].iloc[0])
    total, done, offset, out = int(left.sum()), 0, 0, []
    room = _sequence_length(total)
    length = room
    while done < total:
        size = min(WINDOW, total - done)
        served, deficit = serve(deficit + share * size, left, size)
        left -= served
        for s in np.nonzero(served)[0]:
            want, queue = int(served[s]), queues[s]
            while want:
                i, start = queue[0]
                n = min(want, room, len(ids[i]) - start)
                piece = ids[i][start:start + n].tobytes()
                out.append((doc_ids[i], start, n, zlib.crc32(piece), len(ids[i]), sequence, offset, length, window,
                            names[s], piece if keep_ids else None))
                want, room, offset, done = want - n, room - n, offset + n, done + n
                if start + n == len(ids[i]):
                    queue.popleft()
                else:
                    queue[0] = (i, start + n)
                if not room:
                    sequence, offset, room = sequence + 1, 0, _sequence_length(total - done)
                    length = room
        window += 1
    return pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")])


def _sequence_length(left: int) -> int:
    """A full sequence while there are tokens for it, then the largest power of two that they fill."""
    return SEQUENCE if left >= SEQUENCE else 1 << max(left.bit_length() - 1, 0)


def serve(earned: np.ndarray, left: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that each queue sends into a window of ``size``, and the deficits it carries over.

    A queue sends the whole tokens it has earned, as far as it has them, and all
    send less in proportion if that is more than fits. Room that stays free goes
    to the queues by what they still hold, the last tokens to those owed most.
    """
    served = np.minimum(np.clip(np.floor(earned), 0, None), left).astype(np.int64)
    if served.sum() > size:
        served = served * size // served.sum()
    while (gap := size - int(served.sum())) > 0:
        more = left - served
        extra = more * gap // more.sum()
        if not extra.any():
            owed = np.argsort(served - earned, kind="stable")
            extra[owed[more[owed] > 0][:gap]] = 1
        served += extra
    return served, earned - served
