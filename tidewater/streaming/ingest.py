"""Incremental file ingest: load-once copies and the envelope bronze stream.

Landed files are discovered by Structured Streaming's file source, whose
checkpoint records every file already processed; rerunning a load therefore
skips files it has seen, and a stopped stream resumes exactly where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import use_utc
from tidewater.sources import envelopes as env
from tidewater.streaming import runner

BRONZE_STREAM_COLUMNS = ["topic", "partition", "offset", "user_id", "event_name", "event_timestamp", "arrival_time"]


def landed_json(spark: SparkSession, landing_dir: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of JSON-lines files under ``landing_dir`` read with a declared schema (binary as base64)."""
    use_utc(spark)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(landing_dir)


def copy_into(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
              schema: T.StructType) -> list[dict]:
    """Append the rows of every landed file not loaded before; returns the per-batch progress.

    Each file is loaded at most once however often this runs: the file
    source's checkpoint remembers loaded files, and a run with nothing new
    appends nothing.
    """
    stream = landed_json(spark, landing_dir, schema)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    return runner.batch_progress(runner.drain(writer, table_dir))


def envelope_events(raw: DataFrame) -> DataFrame:
    """Valid envelope messages parsed into the bronze stream columns (repeated deliveries kept)."""
    return env.parse_events(env.decode(raw)).select(*BRONZE_STREAM_COLUMNS)


def envelope_bronze_writer(spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None):
    stream = landed_json(spark, landing_dir, env.ENVELOPE_SCHEMA, max_files_per_trigger)
    return (envelope_events(stream).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_dir).option("path", bronze_dir))


def stream_envelopes_once(spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint_dir: str) -> list[dict]:
    """Run the bronze stream on a processing-time trigger until caught up, then stop it."""
    return runner.batch_progress(runner.run_then_stop(envelope_bronze_writer(spark, landing_dir, bronze_dir,
                                                                             checkpoint_dir)))


def drain_envelopes(spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int = 2) -> list[dict]:
    """Resume the bronze stream from its checkpoint and drain new files a few files per batch."""
    writer = envelope_bronze_writer(spark, landing_dir, bronze_dir, checkpoint_dir, max_files_per_trigger)
    return runner.batch_progress(runner.drain(writer))


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return spark.read.parquet(bronze_dir).select(*BRONZE_STREAM_COLUMNS)


def arrival_date(timestamp_ms: str = "timestamp"):
    """UTC date of an envelope's arrival time, used to group landed files."""
    return F.to_date(F.timestamp_millis(F.col(timestamp_ms)))
