"""Files as input: inventories, checksums of whole files and line-numbered reads."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import work_dir
from tidewater.sources import csv_lines


def qualified_path(spark: SparkSession, root: str) -> str:
    """The path part of a folder's fully qualified URI, as file listings report it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toUri().getPath().rstrip("/")


def relative_to(spark: SparkSession, path_col: str, root: str):
    return F.regexp_extract(F.col(path_col), re.escape(qualified_path(spark, root)) + r"/(.*)$", 1)


def inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with its path relative to the root and its length in bytes.

    The ``binaryFile`` source reads a file's bytes only when ``content`` is
    selected, so this lists metadata without reading contents.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return listed.select(relative_to(spark, "path", root).alias("path"), "length")


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text files as (file_name, line_number, line) rows, numbered from 1 within each file.

    Files are read whole (one task per file), which is what line numbers need.
    """
    whole = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    files = whole.select(relative_to(spark, "_metadata.file_path", root).alias("path"),
                         F.col("value").alias("content"))
    return csv_lines.file_lines(files)


def checksums(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with the SHA-256 of its bytes and, if others hold the same, the first of them.

    ``copy_of`` is the smallest path with identical bytes, NULL for that file
    itself. Files are read as raw bytes, one at a time, and must fit in a task.
    Empty files are not listed, as Spark's readers pass over them.
    """
    whole = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    files = whole.select(relative_to(spark, "path", root).alias("path"), "length", F.sha2("content", 256).alias("sha256"))
    path = work_dir(spark, "file-checksums")
    files.write.parquet(path)  # so that contents are read once
    files = spark.read.parquet(path)
    first = files.groupBy("sha256").agg(F.min("path").alias("first"))
    return files.join(first, "sha256").select("path", "length", "sha256", F.expr("nullif(first, path)").alias("copy_of"))
