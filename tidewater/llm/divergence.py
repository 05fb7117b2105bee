"""How much the vocabularies of a language's sources differ, and which terms set a source apart.

Every source gives each term a smoothed, scaled frequency. Two sources differ by
the sum of absolute differences over all terms. These depend on a term's two
counts only, so terms are not compared one by one: for every source and count
there is a bitmap of the terms with that count, and the AND of two bitmaps has
as many bits as terms have that pair of counts. Terms that a source lacks follow
as complements. Bitmaps cover blocks of terms that are about equally frequent,
since few different counts occur in such a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.staging import stage

#: Frequencies are counted in units of 1 / SCALE.
SCALE = 10**9
BLOCK_TERMS = 1024
#: Rows of counts that a task holds before it passes them on.
HELD_ROWS = 2**21

# Letters and all characters beyond ASCII make up terms; A-Z become small, everything else parts terms.
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[:128] = [b if chr(b).isalpha() else 32 for b in bytes(range(128)).lower()]

COUNTS = "lang string, source string, term string, n long, docs long"


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Occurrences of each term and documents with it by language and source, summed within parts of the table."""
    names = ["lang", "source", "term"]
    sums = [("n", "sum"), ("docs", "sum")]

    def merged(held: list[pa.Table]) -> pa.Table:
        total = pa.concat_tables(held).group_by(names, use_threads=False).aggregate(sums)
        return total.select([*names, "n_sum", "docs_sum"]).rename_columns([*names, "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for i in range(0, batch.num_rows, 2048):
                held.append(_count(*batch.slice(i, 2048).columns))
                if sum(t.num_rows for t in held) > HELD_ROWS:
                    held = [merged(held)]
                    if held[0].num_rows > HELD_ROWS // 2:
                        yield from held.pop().to_batches(max_chunksize=2**16)
        if held:
            yield from merged(held).to_batches(max_chunksize=2**16)

    text = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    return docs.select(text(lang_col), text(source_col), text(text_col)).mapInArrow(count, COUNTS)


def _count(langs: pa.Array, sources: pa.Array, texts: pa.Array) -> pa.Table:
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    plain = _BYTES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]]
    texts = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(plain)])
    parts = pc.ascii_split_whitespace(texts)
    terms = pc.list_flatten(parts).dictionary_encode()
    # One row per document and term, then one per language, source and term.
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    found = pa.table({"doc": doc, "term": terms.indices}).group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    at = found["doc"].combine_chunks()
    langs, sources = langs.dictionary_encode(), sources.dictionary_encode()
    summed = pa.table({"lang": langs.indices.take(at), "source": sources.indices.take(at), "term": found["term"],
                       "n": found["count_all"]}).group_by(["lang", "source", "term"], use_threads=False).aggregate(
        [("n", "sum"), ("n", "count")])
    back = lambda words, name: words.dictionary.take(summed[name].combine_chunks())
    counts = pa.table({"lang": back(langs, "lang"), "source": back(sources, "source"), "term": back(terms, "term"),
                       "n": summed["n_sum"], "docs": summed["n_count"]})
    return counts.filter(pc.not_equal(counts["term"], ""))


def audit(docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top_terms: int = 50, lang_col: str = "lang",
          source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Compare the sources of each language: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A language keeps the terms that occur in at least ``min_docs`` of its
    documents. A term's frequency is ``1 + floor(SCALE * (count + smoothing) /
    (all + smoothing * terms))``, in whole numbers. Part ``pair`` holds for every
    other source of the language the sum of absolute differences over all terms,
    0 without terms. Part ``term`` holds the ``top_terms`` terms of the source
    that exceed their frequency in the whole language most. Ranks follow the
    value, ties the item's bytes.

    NULL languages, sources and texts are empty ones; a source without terms
    is compared as well. Repeated rows count as often as they occur. An empty
    table gives no rows. Other columns are ignored.
    """
    # The counts are dealt by term, so a term's sources meet without another shuffle.
    summed = (term_counts(docs, lang_col, source_col, text_col).repartition("lang", "term")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = stage(summed.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"),
                                                    F.collect_list(F.struct("source", "n")).alias("counts"))
                 .where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    text = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    found = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source")).distinct()
    by_source = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    by_lang = kept.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.count(F.lit(1)).alias("terms"))
    none = lambda c: F.coalesce(c, F.lit(0))
    sources = stage(found.join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left").select(
        "lang", "source", (none("n") + smoothing * none("terms")).alias("total"),
        (none("lang_n") + smoothing * none("terms")).alias("lang_total")), "sources")
    pairs = _pairs(kept, sources, smoothing)
    terms = (kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts")).join(sources, ["lang", "source"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     (_frequency("n", "total", smoothing) - _frequency("lang_n", "lang_total", smoothing)).alias("value"))
             .where("value > 0"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .union(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)))


def _frequency(count: str, total: str, smoothing: int) -> Column:
    return F.expr(f"1 + (cast({count} + {smoothing} as decimal(20, 0)) * {SCALE}) div cast({total} as decimal(20, 0))")


def _pairs(kept: DataFrame, sources: DataFrame, smoothing: int) -> DataFrame:
    """Part ``pair``, without ranks."""
    size = F.floor(F.log2("n")).cast("int")
    wide = kept.groupBy("lang", size.alias("size")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_TERMS).alias("slots"))
    placed = (kept.withColumn("size", size).join(wide, ["lang", "size"])
              .select("lang", "size", F.pmod(F.xxhash64("term"), "slots").alias("slot"), "counts"))
    key = ["lang", "size", "slot"]
    # Each block meets all sources of its language. A first, empty block gives languages without terms their pairs.
    blocks = (wide.select("lang", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)).alias("slot"))
              .union(sources.select("lang", F.lit(-1), F.lit(0).cast("long")).distinct()))
    meet = blocks.toDF(*key).join(sources.select("lang", "source", "total"), "lang")

    def compare(terms: pa.Table, own: pa.Table) -> pa.Table:
        own = own.sort_by("source")
        names = own["source"].combine_chunks()
        first, second, value = differences(terms["counts"].combine_chunks(), names, own["total"].to_pylist(), smoothing)
        return pa.table({"lang": own["lang"].combine_chunks().take(first), "a": names.take(first), "b": names.take(second),
                         "value": value})

    halves = (placed.groupBy(*key).cogroup(meet.groupBy(*key))
              .applyInArrow(compare, "lang string, a string, b string, value long")
              .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    halves = stage(halves, "source-pairs")
    pair = lambda a, b: halves.select("lang", F.col(a).alias("source"), F.lit("pair").alias("part"), F.col(b).alias("item"),
                                      "value")
    return pair("a", "b").union(pair("b", "a"))


def differences(counts: pa.Array, names: pa.Array, totals: list[int], smoothing: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Sum of absolute frequency differences over the terms of one block, for each two of its sources.

    ``counts`` lists for each term the sources that have it and how often.
    Returns the places of both sources in ``names`` and the value.
    """
    n_terms, n_sources = len(counts), len(names)
    entries = pc.list_flatten(counts)
    term = pc.list_parent_indices(counts).to_numpy(zero_copy_only=False)
    source = pc.index_in(entries.field("source"), names).to_numpy(zero_copy_only=False).astype(np.int64)
    count = entries.field("n").to_numpy(zero_copy_only=False).astype(np.int64)
    # A level is one count of one source; levels are sorted by source.
    levels, level = np.unique(np.stack([source, count]), axis=1, return_inverse=True)
    bits = np.zeros((levels.shape[1], -(-n_terms // 64) * 64), bool)
    bits[level.reshape(-1), term] = True
    maps = np.packbits(bits, axis=1).view(np.uint64)
    size = bits.sum(axis=1)
    frequency = lambda s, c: SCALE * (c + smoothing) // totals[s] + 1
    own = np.array([frequency(s, c) for s, c in levels.T.tolist()], np.int64)
    zero = np.array([frequency(s, 0) if totals[s] else 0 for s in range(n_sources)], np.int64)
    starts = np.searchsorted(levels[0], np.arange(n_sources + 1))
    first, second = np.triu_indices(n_sources, 1)
    # As if no term were in both: each lies in one source against none, or in neither.
    having = np.bincount(source, minlength=n_sources)
    result = np.abs(zero[first] - zero[second]) * (n_terms - having[first] - having[second])
    # alone[s, t]: the terms of source s against a source t that has none of them.
    alone = np.zeros((n_sources, n_sources), np.int64)
    np.add.at(alone, levels[0], size[:, None] * np.abs(own[:, None] - zero[None, :]))
    result += alone[first, second] + alone[second, first]
    both = np.zeros((n_sources, n_sources), np.int64)
    for i, s in enumerate(levels[0].tolist()):
        later = slice(starts[s + 1], None)
        joint = np.bitwise_count(maps[i] & maps[later]).sum(axis=1, dtype=np.int64)
        t = levels[0][later]
        # A term in both was counted once in each ``alone`` and is missing among those in neither.
        gain = np.abs(own[i] - own[later]) - np.abs(own[i] - zero[t]) - np.abs(own[later] - zero[s]) + np.abs(zero[s] - zero[t])
        np.add.at(both[s], t, joint * gain)
    return pa.array(first), pa.array(second), pa.array(result + both[first, second])
