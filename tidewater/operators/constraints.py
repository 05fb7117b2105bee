"""Write rules for Parquet tables: generated columns, CHECK constraints and schema enforcement.

Each rule is checked by one aggregate over the rows to be written, before
anything reaches the target, so a violating write leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ConstraintViolation(ValueError):
    pass


def with_generated(df: DataFrame, name: str, expr: Column, data_type: str) -> DataFrame:
    """Compute column ``name`` from ``expr`` when it is omitted; reject the write if a supplied value differs.

    Supplied values are compared NULL-safely; one differing row rejects the whole write.
    """
    computed = expr.cast(data_type)
    if name not in df.columns:
        return df.withColumn(name, computed)
    bad = df.filter(~F.col(name).eqNullSafe(computed)).limit(1).count()
    if bad:
        raise ConstraintViolation(f"supplied values of generated column {name} differ from {name}'s expression")
    return df


def check_counts(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One row per constraint: rows checked and rows where the condition is not TRUE (NULL violates)."""
    aggs = [F.count(F.lit(1)).alias("__checked")]
    aggs += [F.count_if(~F.coalesce(cond, F.lit(False))).alias(f"__v_{name}") for name, cond in checks.items()]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("constraint"), F.col("__checked").alias("checked"),
                              F.col(f"__v_{n}").alias("violations")) for n in checks])
    return wide.select(F.inline(rows))


def enforce_checks(df: DataFrame, checks: dict[str, Column]) -> None:
    """Raise, naming the constraints, when any row violates one."""
    counts = check_counts(df, checks).filter("violations > 0").collect()
    if counts:
        names = ", ".join(f"{r['constraint']} ({r['violations']} rows)" for r in counts)
        raise ConstraintViolation(f"CHECK constraint violated: {names}")


def align_for_append(target_schema: T.StructType, batch: DataFrame, evolve: bool = False) -> tuple[T.StructType, DataFrame]:
    """Match a batch to a table's schema by column name before an append.

    Without evolution any column difference is rejected. With evolution, new
    batch columns are added at the end of the table schema and columns missing
    from the batch are padded with typed NULLs. Returns the new table schema and
    the aligned batch.
    """
    target_cols = {f.name: f.dataType for f in target_schema.fields}
    batch_cols = {f.name: f.dataType for f in batch.schema.fields}
    extra = [n for n in batch.columns if n not in target_cols]
    missing = [n for n in target_cols if n not in batch_cols]
    if (extra or missing) and not evolve:
        raise ConstraintViolation(f"schema mismatch: new columns {extra}, missing columns {missing}")
    new_schema = T.StructType(list(target_schema.fields) + [f for f in batch.schema.fields if f.name in extra])
    aligned = batch.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in batch_cols else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in new_schema.fields])
    return new_schema, aligned
