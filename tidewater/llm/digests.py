"""Checksums of what operators made of conversations, to compare whole results by."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.chat_format import parse, unescape

_COLUMNS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

_ENDINGS = pa.schema([("ends_at", pa.int64()), ("ends_sha256", pa.string())])


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns parsed from each formatted conversation and the text under its loss mask, as counts and digests.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_sha256`` all text that carries loss, without escapes.
    """

    def digest(conv_id: int | None, text: str, spans: list[dict]) -> dict:
        turns = parse(text)
        loss = "".join(unescape(text[s["begin"]:s["end"]]) for s in spans)
        whole = "".join(f"{role}\n{said}\n" for role, said in turns)
        return {"conv_id": conv_id, "n_turns": len(turns), "turns_sha256": sha256(whole.encode()).hexdigest(),
                "loss_chars": len(loss), "loss_sha256": sha256(loss.encode()).hexdigest(), "formatted_chars": len(text)}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            yield pa.RecordBatch.from_pylist([digest(*row) for row in rows], _COLUMNS)

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        add, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def ending_digests(conversations: DataFrame) -> DataFrame:
    """For each distinct sequence of turns its smallest conversation, ``ends_at``, and a digest of all of them.

    ``conversations`` is the result of ``prefix_trie.encode``. ``ends_sha256``
    covers the ids in ascending order, joined by commas. A digest can only be
    taken in order, so ids are joined side by side first, up to 4096 at a time.
    """
    ids = F.array_sort(F.collect_list("conv_id"))
    parts = (conversations.groupBy("keys", F.floor(F.col("conv_id") / 4096).alias("part")).agg(ids.alias("ids"))
             .select("keys", "part", F.col("ids")[0].alias("first"), F.array_join("ids", ",").alias("text")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, first, running = None, None, None
        for batch in batches:
            done = []
            for keys, _, smallest, text in zip(*(c.to_pylist() for c in batch.columns)):
                if running is not None and keys == current:
                    running.update(b"," + text.encode())
                    continue
                if running is not None:
                    done.append({"ends_at": first, "ends_sha256": running.hexdigest()})
                current, first, running = keys, smallest, sha256(text.encode())
            yield pa.RecordBatch.from_pylist(done, _ENDINGS)
        if running is not None:
            yield pa.RecordBatch.from_pylist([{"ends_at": first, "ends_sha256": running.hexdigest()}], _ENDINGS)

    return (parts.repartition("keys").sortWithinPartitions("keys", "part")
            .mapInArrow(digest, "ends_at long, ends_sha256 string"))


def with_ending_digests(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add ``ends_sha256`` to the nodes of a trie: the digest of the conversations that end there, or of no text."""
    some = nodes.where("ends_at is not null").join(ending_digests(conversations), "ends_at")
    none = nodes.where("ends_at is null").withColumn("ends_sha256", F.lit(sha256(b"").hexdigest()))
    return some.unionByName(none)
