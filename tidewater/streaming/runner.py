"""Starting, draining and observing streaming queries."""

from __future__ import annotations

import json
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewater import tables
from tidewater.session import use_utc


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over one input table, ``<name>.parquet`` under ``data_dir``: a single file or a folder of files."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if tables.is_dir(spark, path):
        return reader.parquet(path)
    # A file stream watches a folder, not a file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


@contextmanager
def _state_partitions(count: int | None):
    """Create new stream state with ``count`` partitions (the session's shuffle partitions when None).

    The number is fixed in a stream's checkpoint when it first starts, so it
    should suit the largest cluster the stream will run on.
    """
    spark = SparkSession.getActiveSession()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(count or before))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def one_per_core(spark: SparkSession) -> int:
    """State partitions for streams that keep little state: one per core, at most the session's shuffle partitions."""
    return min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def drain(writer: DataStreamWriter, path: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Run a stream until all available input is processed, then stop (``availableNow``)."""
    with _state_partitions(state_partitions):
        query = writer.trigger(availableNow=True).start(path)
    query.awaitTermination()
    return query


def run_then_stop(writer: DataStreamWriter, path: str | None = None, interval: str = "1 second",
                  state_partitions: int | None = None) -> StreamingQuery:
    """Run on a fixed processing-time trigger until current input is processed, then stop it."""
    with _state_partitions(state_partitions):
        query = writer.trigger(processingTime=interval).start(path)
    query.processAllAvailable()
    query.stop()
    return query


def save_progress(spark: SparkSession, path: str, progress: list[dict]) -> None:
    """Keep a run's per-batch progress as JSON lines beside the table it fed."""
    tables.write_text_file(spark, path, "\n".join(json.dumps(p) for p in progress))


def batch_progress(query: StreamingQuery) -> list[dict]:
    """Per-batch id, input rows and duration, as reported by the query."""
    return [{"batch_id": p["batchId"], "input_rows": p["numInputRows"],
             "duration_ms": p.get("durationMs", {}).get("triggerExecution")}
            for p in query.recentProgress]
