"""Point-in-time questions over a history table.

A history table holds one row per changed key per version: the key, its
value columns after the commit, ``version``, ``commit_time`` (rising with
version) and an operation ``type`` where 'delete' marks removal. Version 0 is
the empty table. Every function here is a grouped or windowed pass over that
table; per-key work is bounded by the number of versions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater import tables

MIN_RETENTION_HOURS = 168


@dataclass(frozen=True)
class HistorySpec:
    key: str
    values: Sequence[str]
    version: str = "version"
    commit_time: str = "commit_time"
    kind: str = "type"


def _latest(rows: DataFrame, spec: HistorySpec) -> DataFrame:
    payload = F.struct(*[F.col(c) for c in spec.values], F.col(spec.kind).alias("__kind"),
                       F.col(spec.version).alias("__version"))
    latest = rows.groupBy(spec.key).agg(F.max_by(payload, spec.version).alias("__l"))
    return (latest.filter(F.col("__l.__kind") != "delete")
            .select(spec.key, *[F.col(f"__l.{c}").alias(c) for c in spec.values],
                    F.col("__l.__version").alias(spec.version)))


def as_of_version(history: DataFrame, spec: HistorySpec, n: int) -> DataFrame:
    """State at version ``n``: per key the latest row at or before n, unless it is a delete."""
    if n < 0:
        raise ValueError("version must not be negative")
    return _latest(history.filter(F.col(spec.version) <= n), spec)


def as_of_timestamp(history: DataFrame, spec: HistorySpec, t: Column) -> DataFrame:
    """State of the highest version committed at or before ``t`` (empty before the first commit).

    Commit times rise with versions, so the rows of all versions up to that one
    are exactly the rows committed at or before ``t``; no version lookup is needed.
    """
    return _latest(history.filter(F.col(spec.commit_time) <= t), spec)


def change_history(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Per version: commit time and rows inserted, updated and deleted, judged by state, not by label."""
    w = Window.partitionBy(spec.key).orderBy(spec.version)
    prev_kind = F.lag(spec.kind).over(w)
    present_before = prev_kind.isNotNull() & (prev_kind != "delete")
    rows = history.select(spec.version, spec.commit_time,
                          (F.col(spec.kind) != "delete").alias("__after"),
                          present_before.alias("__before"))
    return rows.groupBy(spec.version).agg(
        F.max(spec.commit_time).alias(spec.commit_time),
        F.count_if(~F.col("__before") & F.col("__after")).alias("num_inserted"),
        F.count_if(F.col("__before") & F.col("__after")).alias("num_updated"),
        F.count_if(F.col("__before") & ~F.col("__after")).alias("num_deleted"),
    )


def diff_states(old: DataFrame, new: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Rows added and removed between two states with one row per key (whole rows, NULL equals NULL).

    A changed key appears once as 'removed' (old values) and once as 'added' (new values).
    """
    o = old.select(key, F.struct(*values).alias("__o"))
    n = new.select(key, F.struct(*values).alias("__n"))
    j = o.join(n, key, "full").filter(~F.col("__o").eqNullSafe(F.col("__n")))
    changes = F.array_compact(F.array(
        F.when(F.col("__o").isNotNull(), F.struct(F.lit("removed").alias("change"), F.col("__o").alias("v"))),
        F.when(F.col("__n").isNotNull(), F.struct(F.lit("added").alias("change"), F.col("__n").alias("v"))),
    ))
    return j.select(key, F.explode(changes).alias("c")).select(
        "c.change", key, *[F.col(f"c.v.{c}").alias(c) for c in values])


def restore_rows(history: DataFrame, spec: HistorySpec, n: int, commit_time: Column) -> DataFrame:
    """History rows of a new version that returns the table to its state at version ``n``.

    For every key whose state at the latest version differs from its state at
    n: a 'delete' when the key is absent at n, else an 'update' with its values at n.
    """
    latest_version = history.select(F.max(spec.version)).scalar()
    current = _latest(history, spec).drop(spec.version)
    target = as_of_version(history, spec, n).drop(spec.version)
    d = diff_states(current, target, spec.key, spec.values)
    at_n = d.filter(F.col("change") == "added").select(spec.key, *spec.values, F.lit("update").alias(spec.kind))
    gone = (d.filter(F.col("change") == "removed").join(at_n.select(spec.key), spec.key, "left_anti")
            .select(spec.key, *[F.lit(None).cast(t).alias(c) for c, t in current.select(*spec.values).dtypes],
                    F.lit("delete").alias(spec.kind)))
    return at_n.unionByName(gone).select(
        spec.key, *spec.values, spec.kind, (latest_version + 1).alias(spec.version),
        commit_time.alias(spec.commit_time))


def check_retention(retain_hours: float, override: bool = False) -> None:
    if retain_hours < MIN_RETENTION_HOURS and not override:
        raise ValueError(f"retention below {MIN_RETENTION_HOURS} hours needs an explicit override")


def purge_split(history: DataFrame, spec: HistorySpec, cutoff: Column) -> tuple[DataFrame, DataFrame]:
    """(kept, purged): a row is purged when its key has a later row committed at or before the cutoff.

    The latest row of every key is always kept, so every version committed at
    or after the cutoff reads exactly as before.
    """
    w = Window.partitionBy(spec.key).orderBy(spec.version)
    nxt = history.withColumn("__next", F.lead(spec.commit_time).over(w))
    purged = F.coalesce(F.col("__next") <= cutoff, F.lit(False))
    return nxt.filter(~purged).drop("__next"), nxt.filter(purged).drop("__next")


class HistoryTable:
    """A history table stored under a folder, with its retention cutoff recorded beside its rows.

    Reading a version committed before the cutoff raises instead of returning
    partial data. Rows and cutoff are published together, and a cutoff stays in
    force for every later write, since purged rows do not come back.
    """

    RETENTION_FILE = "_retention.json"

    def __init__(self, spark: SparkSession, root: str, spec: HistorySpec):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.table = tables.VersionedTable(spark, f"{self.root}/rows")

    def write(self, history: DataFrame, cutoff: str | None = None) -> None:
        """Replace the rows. ``cutoff`` (UTC, 'yyyy-MM-dd HH:mm:ss') moves the retention cutoff forward, never back."""
        known = [c for c in (self.cutoff(), cutoff) if c is not None]
        staged = self.table.stage(history)
        tables.write_text_file(self.spark, f"{staged}/{self.RETENTION_FILE}",
                               json.dumps({"cutoff": max(known, default=None)}))
        self.table.publish(staged)

    def rows(self) -> DataFrame:
        return self.table.read()

    def cutoff(self) -> str | None:
        path = self.table.current_path()
        meta = tables.read_text_file(self.spark, f"{path}/{self.RETENTION_FILE}") if path else None
        return json.loads(meta)["cutoff"] if meta else None

    def purge(self, now: str, retain_hours: float, override: bool = False, dry_run: bool = False) -> DataFrame:
        """Purge superseded rows older than the retention; a dry run only returns what would go."""
        check_retention(retain_hours, override)
        cutoff = F.to_timestamp(F.lit(now)) - F.make_dt_interval(secs=F.lit(retain_hours * 3600.0))
        kept, purged = purge_split(self.rows(), self.spec, cutoff)
        if dry_run:
            return purged
        cutoff_text = self.spark.range(1).select(cutoff.cast("string")).first()[0]
        self.write(kept, cutoff_text)
        return self.rows()

    def current(self) -> DataFrame:
        """The latest state, readable whatever was purged: the last row of every key is always kept."""
        return _latest(self.rows(), self.spec)

    def as_of_version(self, n: int) -> DataFrame:
        """State at version ``n``; raises when that version was committed before the retention cutoff."""
        cutoff = self.cutoff()
        rows = self.rows()
        if cutoff is not None:
            readable = (rows.filter(F.col(self.spec.version) <= n)
                        .agg(F.max(self.spec.commit_time) >= F.to_timestamp(F.lit(cutoff)))
                        .first()[0])
            if not readable:
                raise ValueError(f"version {n} was committed before the retention cutoff {cutoff}")
        return as_of_version(rows, self.spec, n)
