"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is as long as its input. It is cut into blocks of equally many words,
which go to the sources by highest quotients ``target / (2k + 1)``. Each source
spreads its blocks over its shards in the same way, so every shard has an
integer quota, and a shard fills its quota from its documents laid end to end
in a seeded order. Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.staging import count_words, stage

BLOCK_WORDS = 64
SHARD_WORDS = 2**20
MAX_REPEATS = 3


def apportion(df: DataFrame, groups: Sequence[str], keys: Sequence[str], votes: str, seats: str) -> DataFrame:
    """Share ``seats`` (one value per group) among the group's rows by Sainte-Lague quotients of ``votes``.

    With m rows in a group, a row's seats lie within ``share * m / 2 + 1`` of its
    exact quota. Only the quotients in that range are ranked, which is a few
    per row however many seats there are. Ties go to the smaller ``keys``.
    Returns ``groups``, ``keys`` and ``seats_won``; rows without votes win none.
    """
    group = Window.partitionBy(*groups)
    share = F.when(F.col("total") > 0, F.col(votes) / F.col("total")).otherwise(0.0)
    reach = (F.ceil(share * F.col("rows") / 2) + 1).cast("long")
    ranked = (df.select(*groups, *keys, F.col(votes).cast("double").alias(votes), F.col(seats).cast("long").alias(seats))
              .withColumn("total", F.sum(votes).over(group)).withColumn("rows", F.count(F.lit(1)).over(group))
              .withColumn("reach", reach)
              .withColumn("sure", F.greatest(F.lit(0), F.round(share * F.col(seats)).cast("long") - F.col("reach")))
              .withColumn("open", F.col(seats) - F.sum("sure").over(group))
              .withColumn("k", F.explode(F.sequence(F.col("sure"), F.col("sure") + 2 * F.col("reach"))))
              .withColumn("quotient", F.col(votes) / (2 * F.col("k") + 1)))
    order = Window.partitionBy(*groups).orderBy(F.desc("quotient"), *[F.asc_nulls_last(k) for k in keys], "k")
    won = (F.col("quotient") > 0) & (F.row_number().over(order) <= F.col("open"))
    return (ranked.withColumn("won", won.cast("long")).groupBy(*groups, *keys)
            .agg((F.first("sure") + F.sum("won")).alias("seats_won")))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source of (``source``, ``size``): its size, weight and target in words.

    Sources in code point order, NULL last, weigh 1, 2, 3, 1, 2, ... A target stops
    at three times the source's size and the excess is shared again by weight.
    The common level of words per unit of weight is the largest of those that
    result from capping the 0, 1, 2, ... sources which reach their cap first.
    """
    cap = F.lit(MAX_REPEATS) * F.col("source_size")
    everything = Window.partitionBy()
    order = everything.orderBy(F.asc_nulls_last("source"))
    by_cap = everything.orderBy(cap / F.col("weight"), F.asc_nulls_last("source"))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
            .withColumn("all_words", F.sum("source_size").over(everything))
            .withColumn("level", (F.col("all_words") - F.coalesce(F.sum(cap).over(before), F.lit(0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "all_words",
                    F.least(cap.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
        seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to every row of ``docs``.

    ``taken`` is the number of the row's words in the mix, repeats counted: at most
    three times its size, and in total near its source's target. Empty documents
    take 0. A NULL source is a source of its own. Repeated rows are documents of
    their own. Columns of ``docs`` named like the new ones are replaced. The choice depends on ids, sizes and the seed only, so reruns agree.
    ``docs`` is read three times, the first two only for id, source and size.
    """
    added = ("source_size", "target", "taken")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added])
    base = docs.select(row.alias("row"), F.col(f"`{source_col}`").alias("source"),
                       F.col(f"`{size_col}`").cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), F.col(f"`{size_col}`")).alias("draw"))
    sources = source_targets(base)
    blocks = F.round(F.max("all_words").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    sources = sources.withColumn("blocks", blocks).withColumn("one", F.lit(1))
    won = apportion(sources, ["one"], ["source"], "target", "blocks")
    # The struct key matches NULL sources, which a plain equality would not.
    key = F.struct("source").alias("key")
    sources = stage(sources.select(key, "source_size", "target").join(won.select(key, "seats_won"), "key")
                    .withColumn("shards", F.ceil(F.col("source_size") / SHARD_WORDS) + 1), "mix-sources")
    shard = F.pmod("draw", "shards").alias("shard")
    placed = base.select("*", key).join(sources, "key").select("row", "key", "size", "draw", "source_size", "target",
                                                              "seats_won", shard)
    shards = (placed.groupBy("key", "shard").agg(F.sum("size").alias("shard_size"),
                                                 F.first("seats_won").alias("blocks")))
    quotas = stage(apportion(shards, ["key"], ["shard"], "shard_size", "blocks")
                   .join(shards.select("key", "shard", "shard_size"), ["key", "shard"])
                   .select("key", "shard", "shard_size", F.least(
                       F.col("seats_won") * BLOCK_WORDS, F.col("shard_size") * MAX_REPEATS).alias("quota")), "mix-quotas")
    line = (Window.partitionBy("key", "shard").orderBy("draw", "size")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (placed.drop("seats_won").join(quotas, ["key", "shard"])
            .withColumn("end", F.sum("size").over(line))
            .select("row.*", "source_size", "target", _taken().alias("taken")))


def _taken() -> Column:
    """Whole repeats of the shard, then its first words up to the quota."""
    size, start = F.col("size"), F.col("end") - F.col("size")
    rest = F.expr("quota % nullif(shard_size, 0)")
    part = F.greatest(F.lit(0), F.least(F.col("end"), rest) - start)
    return F.when(size > 0, F.expr("quota div nullif(shard_size, 0)") * size + part).otherwise(0).cast("long")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                  text_col: str = "text") -> DataFrame:
    """The mix as whole documents with the columns of ``docs``.

    A document that the mix takes r times its size appears round(r) times, so a
    document cut by a block's edge stays whole or is left out.
    """
    names = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"), F.col(f"`{id_col}`").alias("id"),
                       F.col(f"`{source_col}`").alias("from"), count_words(F.col(f"`{text_col}`")).alias("size"))
    copies = F.round(F.col("taken") / F.greatest(F.col("size"), F.lit(1))).cast("int")
    return mix(rows, "id", "from").select(F.explode(F.array_repeat("doc", copies)).alias("doc")).select("doc.*")
