"""Loading input tables and publishing written ones.

Input tables are single Parquet datasets named ``<name>.parquet`` under a data
folder. Written tables are never overwritten in place: each write goes to a new
version folder and readers switch to it only once a commit marker is written
after the write (and any checks) succeeded, so a reader never sees a partial result.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import use_utc


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` (the session computes in UTC from here on)."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file (a saved schema, a pointer) through Hadoop FS."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Give a file another path on the same file system; the target must not exist."""
    fs, jpath = _fs(spark, target)
    fs.mkdirs(jpath.getParent())
    if fs.exists(jpath) or not fs.rename(spark._jvm.org.apache.hadoop.fs.Path(source), jpath):
        raise OSError(f"cannot move {source} to {target}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


class VersionedTable:
    """A table folder whose versions are written side by side.

    ``commit`` writes a DataFrame to a new version folder and then marks it
    committed; ``read`` returns the newest committed version. ``stage`` writes a
    version without marking it, so checks can run before ``publish``. A failed,
    interrupted or rejected write is never read.
    """

    MARKER = "_COMMITTED"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> list[str]:
        return [name for name in list_dirs(self.spark, self.root)
                if name.startswith("v=") and path_exists(self.spark, f"{self.root}/{name}/{self.MARKER}")]

    def current_path(self) -> str | None:
        versions = self._committed()
        return f"{self.root}/{versions[-1]}" if versions else None

    def exists(self) -> bool:
        return self.current_path() is not None

    def stage(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        path = f"{self.root}/v={time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def publish(self, path: str) -> str:
        write_text_file(self.spark, f"{path}/{self.MARKER}", "")
        return path

    def commit(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        return self.publish(self.stage(df, partition_by))

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def read_all(self) -> DataFrame:
        """The rows of all committed versions together, for tables whose versions hold only what was added."""
        versions = self._committed()
        if not versions:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(*[f"{self.root}/{name}" for name in versions])
