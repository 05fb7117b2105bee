"""Ordered per-key computations that stay parallel when one key is very large.

A window partitioned only by the entity key sends every row of that key to
one task; with a key holding a third of the rows, that task becomes the job.
These operators split each key into buckets of its ordering column (for
example one hour of event time), compute the ordered result inside each
(key, bucket) slice, and fix up slice boundaries with a small per-bucket table
(one row per key and bucket). Results equal the plain window over the key.

``bucket`` must be a Column that never decreases along the ordering, so
that slices follow each other in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_SLICE = "__slice"
_ENTITY = "__entity"


def _with_slice(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Add the slice key: one struct of the entity keys and the bucket.

    A struct compares NULL fields as equal, so NULL keys form their own entity
    while joins stay plain equi-joins on one column. Operators chained on the
    same slice key keep the rows' hash partitioning instead of reshuffling.
    """
    if _SLICE in df.columns:
        return df
    return df.withColumn(_SLICE, F.struct(*[F.col(k) for k in keys], bucket.alias("__b")))


def _entity_of(keys: Sequence[str]) -> Column:
    return F.struct(*[F.col(_SLICE)[k] for k in keys])


def _per_slice(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Aggregate per slice; returns the slice key, the entity key, the bucket and the aggregates."""
    return df.groupBy(_SLICE).agg(*aggs).withColumn(_ENTITY, _entity_of(keys)) \
        .withColumn("__b", F.col(_SLICE)["__b"])


def running_sum(df: DataFrame, keys: Sequence[str], order: Column | str | Sequence[Column | str],
                value: Column | str, bucket: Column, out: str, keep_slice: bool = False) -> DataFrame:
    """Running sum of ``value`` per key along ``order``; rows tied in ``order`` share one value.

    Equals ``sum(value) OVER (PARTITION BY keys ORDER BY order RANGE BETWEEN
    UNBOUNDED PRECEDING AND CURRENT ROW)``. Ties fall in the same bucket because
    the bucket is a function of the ordering.
    """
    value = F.col(value) if isinstance(value, str) else value
    df = _with_slice(df, keys, bucket).withColumn("__v", value)
    order = list(order) if isinstance(order, (list, tuple)) else [order]
    local = (Window.partitionBy(_SLICE).orderBy(*order)
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("__local", F.sum("__v").over(local))
    totals = _per_slice(df, keys, F.sum("__v").alias("__bt"))
    before = Window.partitionBy(_ENTITY).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_SLICE, F.sum("__bt").over(before).alias("__offset"))
    joined = df.join(offsets, _SLICE, "left")
    both_null = F.col("__offset").isNull() & F.col("__local").isNull()
    total = F.when(both_null, F.lit(None)).otherwise(
        F.coalesce(F.col("__offset"), F.lit(0)) + F.coalesce(F.col("__local"), F.lit(0)))
    out_df = joined.withColumn(out, total).drop("__v", "__local", "__offset")
    return out_df if keep_slice else out_df.drop(_SLICE)


def running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column | str,
                       bucket: Column, out: str) -> DataFrame:
    """Maximum of ``value`` over the key's earlier rows along ``order`` (NULL for the first row).

    Equals ``max(value) OVER (PARTITION BY keys ORDER BY order ROWS BETWEEN
    UNBOUNDED PRECEDING AND 1 PRECEDING)``; ``order`` should be total.
    """
    value = F.col(value) if isinstance(value, str) else value
    df = _with_slice(df, keys, bucket).withColumn("__v", value)
    local = Window.partitionBy(_SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("__local", F.max("__v").over(local))
    tops = _per_slice(df, keys, F.max("__v").alias("__bm"))
    before = Window.partitionBy(_ENTITY).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select(_SLICE, F.max("__bm").over(before).alias("__carry"))
    joined = df.join(carry, _SLICE, "left")
    best = F.greatest(F.col("__carry"), F.col("__local"))
    return joined.withColumn(out, best).drop(_SLICE, "__v", "__local", "__carry")


def row_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket: Column,
               out: str, keep_slice: bool = False) -> DataFrame:
    """1-based position per key along ``order`` (which should be total), as ``row_number()`` would give."""
    df = _with_slice(df, keys, bucket)
    local = Window.partitionBy(_SLICE).orderBy(*order)
    df = df.withColumn("__local", F.row_number().over(local))
    sizes = _per_slice(df, keys, F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(_ENTITY).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_SLICE, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    joined = df.join(offsets, _SLICE, "left")
    out_df = joined.withColumn(out, (F.col("__offset") + F.col("__local")).cast("int")).drop("__local", "__offset")
    return out_df if keep_slice else out_df.drop(_SLICE)


def with_neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                   prev: dict[str, str] | None = None, nxt: dict[str, str] | None = None,
                   has_prev: str | None = None, keep_slice: bool = False) -> DataFrame:
    """Add columns from the previous and next row of the same key.

    ``order`` lists ascending, NULLs-first columns that order each key's rows
    (identical rows are interchangeable). ``prev`` and ``nxt`` map output names
    to source columns; outputs are NULL where no such row exists. ``has_prev``,
    if given, names a boolean column telling whether a previous row exists.
    """
    prev = prev or {}
    nxt = nxt or {}
    df = _with_slice(df, keys, bucket)
    cols = sorted(set(prev.values()) | set(nxt.values()))
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in cols])
    local = Window.partitionBy(_SLICE).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    df = df.withColumn("__first", F.lag(F.lit(1)).over(local).isNull()) \
           .withColumn("__last", F.lead(F.lit(1)).over(local).isNull())
    for name, src in prev.items():
        df = df.withColumn(f"__lp_{name}", F.lag(src).over(local))
    for name, src in nxt.items():
        df = df.withColumn(f"__ln_{name}", F.lead(src).over(local))
    edges = _per_slice(df, keys, F.min_by(payload, ordering).alias("__head"),
                       F.max_by(payload, ordering).alias("__tail"))
    across = Window.partitionBy(_ENTITY).orderBy("__b")
    edges = edges.select(_SLICE, F.lag("__tail").over(across).alias("__pt"),
                         F.lead("__head").over(across).alias("__nh"))
    joined = df.join(edges, _SLICE, "left")
    for name, src in prev.items():
        joined = joined.withColumn(name, F.when(F.col("__first"), F.col("__pt")[src])
                                   .otherwise(F.col(f"__lp_{name}")))
    for name, src in nxt.items():
        joined = joined.withColumn(name, F.when(F.col("__last"), F.col("__nh")[src])
                                   .otherwise(F.col(f"__ln_{name}")))
    if has_prev:
        joined = joined.withColumn(has_prev, ~F.col("__first") | F.col("__pt").isNotNull())
    drop = ["__first", "__last", "__pt", "__nh"] + [f"__lp_{n}" for n in prev] + [f"__ln_{n}" for n in nxt]
    out_df = joined.drop(*drop)
    return out_df if keep_slice else out_df.drop(_SLICE)


def in_ranges(df: DataFrame, order: Sequence[Column | str], out: str = "range") -> DataFrame:
    """Add a bucket column for ``order``: the number of the row's range in the sorted table.

    For orderings whose values say nothing about how many rows share them. The
    ranges follow from the rows, so they are about equally large even where one
    key holds most rows or all its values tie. The checkpoint keeps them the
    same for every reader.
    """
    return df.repartitionByRange(*order).withColumn(out, F.spark_partition_id()).checkpoint()


def time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket of a TIMESTAMP column, NULL times first."""
    return F.coalesce(F.floor(F.unix_micros(ts) / (seconds * 1_000_000)), F.lit(-(2 ** 62)))


def number_bucket(x: Column, width: float) -> Column:
    """Bucket of a numeric column, NULLs first."""
    return F.coalesce(F.floor(x / width), F.lit(-(2 ** 62)))


def global_position(df: DataFrame, order: Sequence[Column | str], out: str) -> DataFrame:
    """1-based position of every row in one total order over the whole table.

    Sorts with a range-partitioned shuffle, checkpoints the sorted rows so
    both passes see the same partitions, counts rows per partition, and adds
    each partition's starting offset. Only one row per partition is small
    enough to broadcast; no window runs over the whole table in one task.
    """
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("__pid", F.spark_partition_id()) \
                    .withColumn("__idx", F.monotonically_increasing_id() -
                                F.shiftleft(F.spark_partition_id().cast("long"), 33))
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    upto = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(upto), F.lit(0)).alias("__start"))
    positioned = tagged.join(F.broadcast(offsets), "__pid")
    return positioned.withColumn(out, F.col("__start") + F.col("__idx") + 1).drop("__pid", "__idx", "__start")


def swap_by_offset(df: DataFrame, id_col: str, value_col: str, k: int) -> DataFrame:
    """Odd ids take the value k positions later, even ids k positions earlier, in id order.

    A row whose partner position does not exist keeps its own value. Positions
    come from ``global_position``; the move is an equi-join on position.
    """
    placed = global_position(df.select(id_col, value_col), [id_col], "__pos")
    want = F.when(F.col(id_col) % 2 == 1, F.col("__pos") + k).otherwise(F.col("__pos") - k)
    wanted = placed.withColumn("__want", want)
    other = placed.select(F.col("__pos").alias("__want"), F.col(value_col).alias("__other"),
                          F.lit(True).alias("__found"))
    moved = wanted.join(other, "__want", "left")
    return moved.select(id_col, F.when(F.col("__found"), F.col("__other")).otherwise(F.col(value_col))
                        .alias(value_col))


def runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str, time_col: str,
         bucket: Column) -> DataFrame:
    """Collapse consecutive rows with equal ``value_col`` (NULL equals NULL) into runs per key.

    ``order`` lists ascending, NULLs-first columns ordering each key's rows.
    Returns keys, the value, the first and last ``time_col`` of the run and
    its row count. One window inside each (key, bucket) slice finds value
    changes; a per-slice summary (first value, last value, changes inside)
    carried across slices numbers the runs, so only one carry table is joined back.
    """
    df = _with_slice(df, keys, bucket)
    ordering = F.struct(*[F.col(c) for c in order])
    local = Window.partitionBy(_SLICE).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_value = F.lag(value_col).over(local)
    first = F.lag(F.lit(1)).over(local).isNull()
    df = df.withColumn("__chg", F.when(first, F.lit(0)).otherwise(
        (~F.col(value_col).eqNullSafe(prev_value)).cast("long")))
    df = df.withColumn("__local_run", F.sum("__chg").over(upto))
    summary = _per_slice(df, keys, F.min_by(F.struct(F.col(value_col).alias("v")), ordering).alias("__head"),
                         F.max_by(F.struct(F.col(value_col).alias("v")), ordering).alias("__tail"),
                         F.sum("__chg").alias("__inside"))
    across = Window.partitionBy(_ENTITY).orderBy("__b")
    summary = summary.withColumn("__prev_tail", F.lag("__tail").over(across))
    summary = summary.withColumn("__head_start", F.when(
        F.col("__prev_tail").isNull() | ~F.col("__head.v").eqNullSafe(F.col("__prev_tail.v")), F.lit(1))
        .otherwise(F.lit(0)).cast("long"))
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        _SLICE, "__head_start",
        F.coalesce(F.sum(F.col("__head_start") + F.col("__inside")).over(before), F.lit(0)).alias("__before"))
    numbered = df.join(summary, _SLICE, "left").withColumn(
        "__run", F.col("__before") + F.col("__head_start") + F.col("__local_run"))
    grouped = numbered.groupBy(*keys, "__run").agg(
        F.max(value_col).alias(value_col),
        F.min_by(time_col, ordering).alias("start"),
        F.max_by(time_col, ordering).alias("end"),
        F.count(F.lit(1)).alias("n"))
    return grouped.drop("__run")
