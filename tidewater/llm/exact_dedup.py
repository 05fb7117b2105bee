"""Exact deduplication by radix partitioning from the most significant byte.

Documents are split by their byte length and their leading bytes. A group ends
when it holds one document or when the compared bytes reach the end of its
texts; what is left is split again by more bytes. The compared part grows
sixteenfold a round, so even very long texts need few rounds, and only
documents that still share everything seen so far take part in the next one.
Equality is decided on the bytes themselves, without a digest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage

FIRST_BYTES = 64
GROWTH = 16
ADDED = ("keep_id", "group_size", "kept")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep_text: bool = True) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Rows with equal texts form a group; the largest id in it stays. NULL texts
    equal the empty text. Rows are never merged: repeated rows count in
    ``group_size``, and all rows with the id that stays are ``kept``. A NULL id
    loses to any other; a group with NULL ids only keeps all its rows. An
    empty table gives an empty result. Other columns pass through,
    except that those named like the new ones are replaced;
    ``keep_text=False`` leaves the text out of the result.
    """
    names = [c for c in docs.columns if c.lower() not in ADDED]
    row = F.struct(*[F.col(f"`{c}`") for c in names if c != text_col])
    text = F.coalesce("text", F.lit("")).cast("binary")
    active = docs.select(row.alias("row"), F.col(f"`{text_col}`").alias("text")).withColumn("length", F.octet_length(text))
    ended, upto = [], FIRST_BYTES
    while True:
        split = active.withColumn("lead", F.substring(text, 1, upto))
        # Groups are written before the join, whose two sides then are plain shuffles: rows of a large group
        # can be split among tasks. The hint keeps the join alike at every size.
        groups = stage(split.groupBy("length", "lead").agg(F.count(F.lit(1)).alias("group_size"),
                                                           F.max(f"row.`{id_col}`").alias("keep_id"))
                       .where("group_size > 1"), "radix-groups")
        size = F.coalesce("group_size", F.lit(1)).alias("group_size")
        keep = F.when(F.col("group_size").isNull(), F.col(f"row.`{id_col}`")).otherwise(F.col("keep_id")).alias("keep_id")
        again = F.col("group_size").isNotNull() & (F.col("length") > upto)
        parts = stage(split.join(groups.hint("merge"), ["length", "lead"], "left").select(
            "row", "length", size, keep, again.alias("again"),
            F.when(again | F.lit(keep_text), F.col("text")).alias("text")), "radix")
        ended.append(parts.where(~F.col("again")))
        active = parts.where("again").select("row", "text", "length")
        if active.isEmpty():
            break
        upto *= GROWTH
    done = reduce(DataFrame.union, ended)
    columns = [F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c)
               for c in names if keep_text or c != text_col]
    own = F.col(f"row.`{id_col}`")
    return done.select(*columns, F.col("keep_id"), F.col("group_size"), own.eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` per distinct text, that with the largest id; its columns stay as they are.

    Repeated rows with the same id and text leave one row.
    """
    own = docs.withColumnsRenamed({c: f"__own_{c}" for c in docs.columns if c.lower() in ADDED})
    marked = mark_copies(own, id_col, text_col).withColumn("__text", F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    alone = marked.where(F.col("group_size") == 1)
    stays = marked.where((F.col("group_size") > 1) & F.col("kept")).dropDuplicates(["__text"])
    both = alone.union(stays).select(*[F.col(f"`{c}`") for c in own.columns])
    return both.withColumnsRenamed({f"__own_{c}": c for c in docs.columns if c.lower() in ADDED})
