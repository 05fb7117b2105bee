"""Physical layout of Parquet tables: compaction, clustering and file statistics.

Rewrites go to a new version folder of a ``VersionedTable`` and are published
only when complete, so readers never see a partial result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import tables

TARGET_FILE_BYTES = 128 * 1024 * 1024


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """Data files under a table folder with their lengths, listed without reading their contents.

    Hidden and metadata files (names starting with '_' or '.') are skipped by
    the file index.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").load(path).select("path", "length"))


def table_detail(spark: SparkSession, path: str) -> DataFrame:
    """One row: location, number of data files, their total size and the table's row count."""
    files = data_files(spark, path)
    num_rows = spark.read.parquet(path).select(F.count(F.lit(1))).scalar()
    return files.agg(
        F.lit(path).alias("location"),
        F.count(F.lit(1)).alias("num_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("size_in_bytes"),
    ).withColumn("num_rows", num_rows)


def file_count(spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """How many files of about ``target_bytes`` hold the Parquet data under ``path``."""
    total = data_files(spark, path).agg(F.sum("length")).first()[0] or 0
    return max(1, math.ceil(total / target_bytes))


def compact(table: tables.VersionedTable, target_bytes: int = TARGET_FILE_BYTES) -> str:
    """Rewrite the current version into about ``ceil(total bytes / target)`` files; rows are unchanged.

    Whole input splits are put together, so no row is shuffled.
    """
    spark = table.spark
    current = table.current_path()
    return table.commit(spark.read.parquet(current).coalesce(file_count(spark, current, target_bytes)))


def _interleave(a: Column, b: Column, bits: int) -> Column:
    """Morton code of two non-negative integers below 2**bits."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(1), 2 * i + 1))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(1), 2 * i))
    return z


def zorder_key(df: DataFrame, columns: Sequence[str], bits: int = 16) -> Column:
    """A Z-order value over two numeric columns scaled to ``2**bits`` equal-width buckets each.

    Column ranges come from one aggregate (scalar subqueries), so nothing is
    collected; NULLs go to bucket 0.
    """
    if len(columns) != 2:
        raise ValueError("zorder_key interleaves exactly two columns")
    parts = []
    for c in columns:
        lo = df.select(F.min(F.col(c).cast("double"))).scalar()
        hi = df.select(F.max(F.col(c).cast("double"))).scalar()
        width = F.greatest(hi - lo, F.lit(1e-12))
        scaled = F.least(F.floor((F.col(c).cast("double") - lo) / width * (2 ** bits - 1)), F.lit(2 ** bits - 1))
        parts.append(F.coalesce(scaled, F.lit(0)).cast("long"))
    return _interleave(parts[0], parts[1], bits)


def zorder_layout(df: DataFrame, columns: Sequence[str], num_files: int) -> DataFrame:
    """Rows range-partitioned and sorted on their Z-order value, ready to write as ``num_files`` files."""
    z = df.withColumn("__z", zorder_key(df, columns))
    return z.repartitionByRange(num_files, "__z").sortWithinPartitions("__z").drop("__z")


def zorder(table: tables.VersionedTable, columns: Sequence[str], num_files: int | None = None) -> str:
    """Rewrite the current version so rows close in both columns share files, by default as many as it has."""
    num_files = num_files or data_files(table.spark, table.current_path()).count()
    return table.commit(zorder_layout(table.read(), columns, num_files))


def files_touched(df: DataFrame, predicate: Column, columns: Sequence[str]) -> int:
    """How many files a filter must read, judged by per-file min/max of the filtered columns.

    A file counts when the predicate can be true for some value in its
    column ranges; this is what Parquet statistics let a reader skip.
    """
    stats = df.groupBy(F.col("_metadata.file_path").alias("f")).agg(
        *[F.min(c).alias(f"lo_{c}") for c in columns], *[F.max(c).alias(f"hi_{c}") for c in columns])
    return stats.filter(predicate).count()
