"""Row mutation on immutable Parquet tables: each function returns the table's next state.

Merge rules: the first clause whose condition is true wins; NULL keys never
match; several source rows matching one target row are an error when a
matched clause exists; unmatched source duplicates are all inserted. ``*``
assignments map source columns to target columns by name and ignore extra
source columns. Conditions and assignments are SQL expressions over the
aliases ``t`` (target) and ``s`` (source).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater import tables


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE t SET c = e WHERE p``: assignments read pre-update values and keep the column type."""
    types = dict(df.dtypes)
    cols = []
    for name in df.columns:
        if name in assignments:
            new = F.when(F.coalesce(condition, F.lit(False)), assignments[name].cast(types[name]))
            cols.append(new.otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def delete_where(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """``DELETE FROM t [WHERE p]``: drop rows where p is TRUE; NULL keeps the row."""
    if condition is None:
        return df.limit(0)
    return df.filter(~F.coalesce(condition, F.lit(False)))


@dataclass
class WhenMatchedUpdate:
    condition: str | None = None
    set: dict[str, str] | None = None  # None means every target column from the source by name


@dataclass
class WhenMatchedDelete:
    condition: str | None = None


@dataclass
class WhenNotMatchedInsert:
    condition: str | None = None
    values: dict[str, str] | None = None  # None means every target column from the source by name


@dataclass
class MergeResult:
    table: DataFrame
    metrics: Observation = field(repr=False)

    def counts(self) -> dict[str, int]:
        """Rows inserted, updated and deleted; available once ``table`` has been written or counted."""
        got = self.metrics.get
        return {k: int(got[k] or 0) for k in ("num_inserted", "num_updated", "num_deleted")}

    def write(self, path: str) -> dict[str, int]:
        """Write the merged table to ``path`` and keep its counts beside it as ``_merge_metrics.json``."""
        self.table.write.mode("errorifexists").parquet(path)
        counts = self.counts()
        tables.write_text_file(self.table.sparkSession, f"{path}/_merge_metrics.json", json.dumps(counts))
        return counts


def merge(target: DataFrame, source: DataFrame, on: Sequence[str],
          clauses: Sequence[WhenMatchedUpdate | WhenMatchedDelete | WhenNotMatchedInsert],
          check_unique_source: bool = True) -> MergeResult:
    """``MERGE INTO target USING source ON keys`` as one full outer join.

    Presence flags (not nullable keys) tell matched, target-only and
    source-only rows apart; one CASE picks each row's action.
    """
    matched = [c for c in clauses if not isinstance(c, WhenNotMatchedInsert)]
    if matched and check_unique_source:
        keys_present = F.lit(True)
        for k in on:
            keys_present = keys_present & F.col(k).isNotNull()
        dup = (source.filter(keys_present)
               .groupBy(*on).count().filter("count > 1")
               .join(target.select(*on), list(on), "left_semi").limit(1).count())
        if dup:
            raise ValueError("merge: several source rows match one target row")
    t = target.withColumn("__tp", F.lit(True)).alias("t")
    s = source.withColumn("__sp", F.lit(True)).alias("s")
    cond = None
    for k in on:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full")
    both = F.col("t.__tp").isNotNull() & F.col("s.__sp").isNotNull()
    only_s = F.col("t.__tp").isNull()
    action = None
    for i, clause in enumerate(clauses):
        base = only_s if isinstance(clause, WhenNotMatchedInsert) else both
        test = base if clause.condition is None else base & F.coalesce(F.expr(clause.condition), F.lit(False))
        label = F.lit(f"{type(clause).__name__}:{i}")
        action = F.when(test, label) if action is None else action.when(test, label)
    action = action if action is not None else F.lit(None)
    joined = joined.withColumn("__action", action.cast("string"))
    obs = Observation()
    joined = joined.observe(
        obs,
        F.count_if(F.col("__action").startswith("WhenNotMatchedInsert")).alias("num_inserted"),
        F.count_if(F.col("__action").startswith("WhenMatchedUpdate")).alias("num_updated"),
        F.count_if(F.col("__action").startswith("WhenMatchedDelete")).alias("num_deleted"),
    )
    types = dict(target.dtypes)
    source_cols = set(source.columns)
    out_cols = []
    for name in target.columns:
        expr = F.col(f"t.{name}")
        for i, clause in enumerate(clauses):
            label = f"{type(clause).__name__}:{i}"
            if isinstance(clause, WhenMatchedUpdate):
                if clause.set is None:
                    value = F.col(f"s.{name}") if name in source_cols else None
                else:
                    value = F.expr(clause.set[name]) if name in clause.set else None
                if value is not None:
                    expr = F.when(F.col("__action") == label, value.cast(types[name])).otherwise(expr)
            elif isinstance(clause, WhenNotMatchedInsert):
                if clause.values is None:
                    value = F.col(f"s.{name}") if name in source_cols else F.lit(None)
                else:
                    value = F.expr(clause.values[name]) if name in clause.values else F.lit(None)
                expr = F.when(F.col("__action") == label, value.cast(types[name])).otherwise(expr)
        out_cols.append(expr.alias(name))
    kept = joined.filter(
        (F.col("t.__tp").isNotNull() & ~F.coalesce(F.col("__action").startswith("WhenMatchedDelete"), F.lit(False)))
        | F.coalesce(F.col("__action").startswith("WhenNotMatchedInsert"), F.lit(False)))
    return MergeResult(kept.select(*out_cols), obs)


def insert_new(target: DataFrame, source: DataFrame, on: Sequence[str],
               condition: Column | None = None) -> MergeResult:
    """Insert-only merge: append source rows whose key matches no target row and that pass ``condition``.

    An anti-join instead of a full merge. Unmatched source repeats are all
    inserted; NULL keys never match.
    """
    new = source.join(target.select(*on).dropDuplicates(list(on)), list(on), "left_anti")
    if condition is not None:
        new = new.filter(F.coalesce(condition, F.lit(False)))
    obs = Observation()
    new = new.select(*target.columns).observe(obs, F.count(F.lit(1)).alias("num_inserted"))
    return _InsertResult(target.unionByName(new), obs)


class _InsertResult(MergeResult):
    def counts(self) -> dict[str, int]:
        return {"num_inserted": int(self.metrics.get.get("num_inserted") or 0), "num_updated": 0, "num_deleted": 0}


def apply_changes(target: DataFrame, changes: DataFrame, key: str, sequence: str, kind: str,
                  value_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Apply a change feed version by version, in one pass.

    Per key, changes are applied in ``sequence`` order: an update of a present
    key sets its values, a delete of a present key removes it, an insert of an
    absent key adds it; an update or delete of an absent key and an insert of a
    present key change nothing. The result equals one merge per version in
    ascending order.

    A key's presence before each change is decided by the latest earlier insert
    or delete (or by the target when there is none), so the effective changes
    follow from one window over each key's changes, which holds at most one row
    per version. Returns the final table and the rows inserted, updated
    and deleted per version, zeros included.
    """
    initial = target.select(key, F.lit(True).alias("__init"))
    ch = changes.join(initial.dropDuplicates([key]), key, "left")
    w = Window.partitionBy(key).orderBy(sequence).rowsBetween(Window.unboundedPreceding, -1)
    last_presence_change = F.last(F.when(F.col(kind) != "update", F.col(kind) == "insert"), ignorenulls=True)
    ch = ch.withColumn("__before", F.coalesce(last_presence_change.over(w), F.col("__init"), F.lit(False)))
    effective = (((F.col(kind) == "update") & F.col("__before"))
                 | ((F.col(kind) == "delete") & F.col("__before"))
                 | ((F.col(kind) == "insert") & ~F.col("__before")))
    per_version = ch.groupBy(sequence).agg(
        F.count_if(effective & (F.col(kind) == "insert")).alias("num_inserted"),
        F.count_if(effective & (F.col(kind) == "update")).alias("num_updated"),
        F.count_if(effective & (F.col(kind) == "delete")).alias("num_deleted"),
    )
    eff = ch.filter(effective)
    last = eff.groupBy(key).agg(F.max_by(F.struct(F.col(kind).alias("__kind"), *value_cols), F.col(sequence)).alias("__l"))
    final = target.join(last, key, "full")
    kept = final.filter(F.coalesce(F.col("__l.__kind") != "delete", F.col("__l").isNull()))
    cols = [F.when(F.col("__l").isNotNull(), F.col(f"__l.{c}")).otherwise(F.col(c)).alias(c) if c in value_cols
            else F.col(c) for c in target.columns]
    return kept.select(*cols), per_version


def change_clauses(kind: str = "type") -> list:
    """Merge clauses of a change feed: update and delete present keys, insert absent ones."""
    return [
        WhenMatchedUpdate(condition=f"s.{kind} = 'update'"),
        WhenMatchedDelete(condition=f"s.{kind} = 'delete'"),
        WhenNotMatchedInsert(condition=f"s.{kind} = 'insert'"),
    ]


def apply_versions(table: tables.VersionedTable, changes: DataFrame, key: str, sequence: str, kind: str,
                   applied_through: int | None = None) -> list[dict]:
    """Apply each change-feed version after ``applied_through`` as its own merge and commit.

    For feeds that arrive a few versions at a time: every version is one
    atomic commit of the table (a new version folder published only when
    complete), with its inserted, updated and deleted counts. Replaying a long
    feed at once is cheaper with ``apply_changes``, which gives the same table.
    """
    pending = changes if applied_through is None else changes.filter(F.col(sequence) > applied_through)
    versions = [r[0] for r in pending.select(sequence).distinct().orderBy(sequence).collect()]
    report = []
    for v in versions:
        batch = pending.filter(F.col(sequence) == v)
        result = merge(table.read(), batch, [key], change_clauses(kind))
        table.commit(result.table)
        report.append({sequence: v, **result.counts()})
    return report
