"""Incremental CSV ingest of landed files with schema discovery, type hints, rescue and evolution.

Files are read as a stream of whole files (each file once, tracked by the
checkpoint), split into numbered lines and parsed with the RFC 4180 rules of
``sources.csv_lines``. The column list is discovered from the first landed
file and saved beside the checkpoint. Every batch is written to its own folder
keyed by batch id, so a replayed batch overwrites itself instead of
duplicating rows.

With ``evolve=False`` values that do not fit (unconvertible hinted values,
columns outside the schema) go to ``_rescued_data`` as a JSON object. With
``evolve=True`` a new column stops the stream after widening the saved
schema; restarting picks the batch up again with the new column.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import tables
from tidewater.session import use_utc
from tidewater.sources import csv_lines as csv
from tidewater.sources import files
from tidewater.streaming import runner

RESCUE_COLUMN = "_rescued_data"
CUSTOMER_HINTS = {"postcode": "int", "units_purchased": "int", "lon": "double", "lat": "double"}


class SchemaChanged(RuntimeError):
    """New columns were found; the saved schema was widened and the stream must be restarted."""


def _schema_file(checkpoint_dir: str) -> str:
    return f"{checkpoint_dir.rstrip('/')}/_schema.json"


def relative_path(spark: SparkSession, path: Column, root: str) -> Column:
    """A file path relative to the landing root."""
    return F.regexp_extract(path, re.escape(files.qualified_path(spark, root)) + r"/(.*)$", 1)


def discover_columns(spark: SparkSession, landing_dir: str) -> list[str]:
    """Header names of the first landed file (by path order), read in one small batch query."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing_dir)
             .select("path").orderBy("path").limit(1).collect())
    if not files:
        raise FileNotFoundError(f"no landed files under {landing_dir}")
    header = spark.read.text(files[0][0]).limit(1).collect()[0][0]
    names = spark.range(1).select(csv.split_fields(F.lit(header)).alias("h")).first()[0]
    return [n or "" for n in names]


def infer_hints(spark: SparkSession, landing_dir: str) -> dict[str, str]:
    """Column types inferred from the files landed so far, in one batch pass (non-string types only)."""
    whole = (spark.read.option("recursiveFileLookup", "true").text(landing_dir, wholetext=True)
             .select(F.col("_metadata.file_path").alias("path"), "value"))
    lines = csv.file_lines(whole.withColumnRenamed("value", "content"))
    good = csv.data_lines(lines).filter(~F.col("malformed"))
    return {r["column_name"]: r["data_type"] for r in csv.infer_types(good).collect()
            if r["data_type"] != "string" and r["column_name"]}


def saved_schema(spark: SparkSession, landing_dir: str, checkpoint_dir: str, hints: dict[str, str],
                 infer: bool = False) -> dict:
    """The saved column list and hints, discovered (and, with ``infer``, typed) and saved on the first run.

    Explicit hints win over inferred types.
    """
    text = tables.read_text_file(spark, _schema_file(checkpoint_dir))
    if text:
        return json.loads(text)
    if infer:
        hints = {**infer_hints(spark, landing_dir), **hints}
    schema = {"columns": discover_columns(spark, landing_dir), "hints": hints}
    tables.write_text_file(spark, _schema_file(checkpoint_dir), json.dumps(schema))
    return schema


def parse_files(spark: SparkSession, files: DataFrame, landing_dir: str, columns: list[str],
                hints: dict[str, str], rescue: bool = True) -> DataFrame:
    """Whole-file rows (path, value) to one typed row per well-formed data line."""
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    split = files.select(relative_path(spark, F.col("path"), landing_dir).alias("file_name"),
                         F.split(body, "\n", -1).alias("lines"))
    with_header = split.select("file_name", csv.split_fields(F.col("lines")[0]).alias("header"),
                               F.posexplode("lines").alias("pos", "line"))
    data = with_header.filter(F.col("pos") > 0).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_number"), "line",
        F.transform("header", lambda h: F.coalesce(h, F.lit(""))).alias("header"),
        csv.split_fields(F.col("line")).alias("fields"),
        F.col("line").rlike(csv.WELL_FORMED).alias("well_formed"))
    good = data.filter((F.col("line") != "") & F.col("well_formed") & (F.size("fields") == F.size("header")))
    cells = F.map_from_arrays(F.col("header"), F.col("fields"))
    out = [F.col("file_name"), F.col("line_number")]
    for name in columns:
        text = F.try_element_at(cells, F.lit(name))
        out.append((text.try_cast(hints[name]) if name in hints else text).alias(name))
    if rescue:
        known = F.array(*[F.lit(c) for c in columns])
        hinted = F.create_map(*[x for n, t in hints.items() for x in (F.lit(n), F.lit(t))]) if hints else None

        def misfit(entry: Column) -> Column:
            name, value = entry["header"], entry["value"]
            outside = ~F.array_contains(known, name)
            if hinted is None:
                bad_cast = F.lit(False)
            else:
                kind = F.try_element_at(hinted, name)
                bad_cast = F.lit(False)
                for t in sorted(set(hints.values())):
                    bad_cast = bad_cast | ((kind == t) & value.try_cast(t).isNull())
            return value.isNotNull() & (value != "") & (outside | bad_cast)

        entries = F.filter(F.arrays_zip(F.col("header").alias("header"), F.col("fields").alias("value")), misfit)
        rescued = F.when(F.size(entries) > 0, F.to_json(F.map_from_entries(entries)))
        out.append(rescued.alias(RESCUE_COLUMN))
    return good.select(*out)


def _file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    use_utc(spark)
    reader = (spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir).select(F.col("_metadata.file_path").alias("path"), "value")


def ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
           hints: dict[str, str] | None = None, evolve: bool = False,
           max_files_per_trigger: int | None = None, load_time: Column | None = None,
           infer: bool = False) -> list[dict]:
    """Ingest every landed file not seen before into ``table_dir``; returns per-batch progress.

    Rows carry ``file_name`` (relative to the landing root), ``line_number``, the
    saved columns and, without evolution, ``_rescued_data``; plus ``load_time``.
    Raises ``SchemaChanged`` after widening the saved schema when ``evolve`` is
    set and a file brings new columns.
    """
    hints = dict(hints or {})
    schema = saved_schema(spark, landing_dir, checkpoint_dir, hints, infer=infer)
    columns, hints = schema["columns"], schema["hints"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if evolve:
            seen = [r[0] for r in batch.select(F.explode(csv.split_fields(
                F.split(F.col("value"), "\n", 2)[0])).alias("h")).distinct().collect()]
            new = [c for c in seen if c is not None and c not in columns]
            if new:
                widened = {"columns": columns + sorted(new), "hints": hints}
                tables.write_text_file(spark, _schema_file(checkpoint_dir), json.dumps(widened))
                raise SchemaChanged(f"new columns {sorted(new)}; saved schema widened, restart the stream")
        rows = parse_files(spark, batch, landing_dir, columns, hints, rescue=not evolve)
        rows = rows.withColumn("load_time", load_time if load_time is not None else F.current_timestamp())
        rows.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={batch_id:012d}")

    writer = (_file_stream(spark, landing_dir, max_files_per_trigger).writeStream
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir))
    return runner.batch_progress(runner.drain(writer))


def ingest_evolving(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                    **kwargs) -> list[dict]:
    """Run ``ingest`` with evolution, restarting from the checkpoint after each schema change.

    Restarts go on for as long as each one widens the saved schema.
    """
    while True:
        before = tables.read_text_file(spark, _schema_file(checkpoint_dir))
        try:
            return ingest(spark, landing_dir, table_dir, checkpoint_dir, evolve=True, **kwargs)
        except Exception as err:  # the stream wraps the batch error
            widened = tables.read_text_file(spark, _schema_file(checkpoint_dir)) != before
            if "SchemaChanged" not in str(err) or not widened:
                raise


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested rows of all batches, columns widened across batches."""
    return spark.read.option("mergeSchema", "true").parquet(table_dir).drop("batch")


def table_schema(spark: SparkSession, checkpoint_dir: str) -> T.StructType | None:
    text = tables.read_text_file(spark, _schema_file(checkpoint_dir))
    if not text:
        return None
    saved = json.loads(text)
    fields = [T.StructField("file_name", T.StringType()), T.StructField("line_number", T.IntegerType())]
    hint_types = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
                  "boolean": T.BooleanType()}
    for c in saved["columns"]:
        fields.append(T.StructField(c, hint_types.get(saved["hints"].get(c), T.StringType())))
    return T.StructType(fields)
