"""Incremental ingest of landed JSON files whose columns and types come from the files themselves.

Every batch of new files is read as text lines. One aggregation over the lines
gives the types they need, nested ones included; these are merged with the
saved schema, which only grows. A batch is then parsed with the merged schema
and written below a folder that is numbered by schema version, so reading the
table needs one step per version and not per batch.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import tables
from tidewater.session import use_utc
from tidewater.streaming import runner


def infer_schema(lines: DataFrame) -> T.StructType:
    """The columns of JSON lines in column ``value``, in one pass.

    Quoted values are strings, whole numbers bigint, other numbers double.
    Fields that are always null, and elements of arrays that are always empty,
    have no type yet (``void``). Lines that are no JSON object add nothing.
    """
    parsed = F.try_parse_json("value")
    found = lines.agg(F.schema_of_variant_agg(F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed))).first()[0]
    if not found or not found.startswith("OBJECT<"):
        return T.StructType()
    # Variant type names become those of columns, outside quoted field names only.
    names = [(r"\bOBJECT\b", "STRUCT"), (r"\bDECIMAL\(\d+, ?0\)", "DECIMAL(38,0)"), (r"\bDECIMAL\(\d+, ?[1-9]\d*\)", "DOUBLE"),
             (r"\bVARIANT\b", "STRING")]
    parts = re.split(r"(`(?:[^`]|``)*`)", found)
    for kind, name in names:
        parts[::2] = [re.sub(kind, name, p) for p in parts[::2]]
    return T.DataType.fromDDL("".join(parts))


def merge_types(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds values of both; fields of ``a`` come first. Values of different kinds become strings."""
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        both = {f.name: f.dataType for f in a}
        for f in b:
            both[f.name] = merge_types(both[f.name], f.dataType) if f.name in both else f.dataType
        return T.StructType([T.StructField(name, kind) for name, kind in both.items()])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(merge_types(a.elementType, b.elementType))
    numbers = [T.LongType(), T.DecimalType(38, 0), T.DoubleType()]
    if a in numbers and b in numbers:
        return max(a, b, key=numbers.index)
    return T.StringType()


def _typed(kind: T.DataType) -> T.DataType:
    """``kind`` with strings where no type is known yet, as files need one."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _typed(f.dataType)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_typed(kind.elementType))
    return T.StringType() if isinstance(kind, T.NullType) else kind


def _widened(value: Column, old: T.DataType, new: T.DataType) -> Column:
    """A value written with type ``old`` as one of the later type ``new``."""
    if old == new:
        return value
    if isinstance(old, T.NullType):
        return F.lit(None).cast(_typed(new))
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        had = {f.name: f.dataType for f in old}
        fields = [(_widened(value[f.name], had[f.name], f.dataType) if f.name in had else F.lit(None).cast(_typed(f.dataType)))
                  .alias(f.name) for f in new]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return F.transform(value, lambda x: _widened(x, old.elementType, new.elementType))
    return F.to_json(value) if isinstance(old, (T.StructType, T.ArrayType)) else value.cast(_typed(new))


def _schemas(spark: SparkSession, checkpoint_dir: str) -> list[T.StructType]:
    """All saved schema versions, the latest last."""
    text = tables.read_text_file(spark, f"{checkpoint_dir}/_schemas.json")
    return [T.StructType.fromJson(s) for s in json.loads(text)] if text else []


def ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
           max_files_per_trigger: int | None = None) -> list[dict]:
    """Load every landed file not loaded before; returns the progress of each batch.

    The checkpoint remembers loaded files, and a batch that is repeated after a
    failure replaces its own folder. Lines that are no JSON object give a row of
    NULLs, once any column is known.
    """
    use_utc(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        saved = _schemas(spark, checkpoint_dir)
        known = saved[-1] if saved else T.StructType()
        schema = merge_types(known, infer_schema(batch))
        if not schema.fields:
            return
        if schema != known or not saved:
            saved.append(schema)
            tables.write_text_file(spark, f"{checkpoint_dir}/_schemas.json", json.dumps([s.jsonValue() for s in saved]))
        rows = batch.select(F.from_json("value", _typed(schema)).alias("row")).select("row.*")
        rows.write.mode("overwrite").parquet(f"{table_dir}/schema={len(saved) - 1}/batch={batch_id}")

    files = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        files = files.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = files.text(landing_dir).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return runner.batch_progress(runner.drain(writer))


def read_table(spark: SparkSession, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """All rows loaded so far with the latest columns; a column that came later is NULL in earlier rows."""
    saved = _schemas(spark, checkpoint_dir)
    if not saved:
        raise FileNotFoundError(f"nothing loaded below {table_dir}")
    latest, parts = saved[-1], None
    for version, schema in enumerate(saved):
        path = f"{table_dir}/schema={version}"
        if not tables.path_exists(spark, path):
            continue
        rows = spark.read.schema(_typed(schema)).option("recursiveFileLookup", "true").parquet(path)
        had = {f.name: f.dataType for f in schema}
        part = rows.select(*[(_widened(F.col(f"`{f.name}`"), had[f.name], f.dataType) if f.name in had
                              else F.lit(None).cast(_typed(f.dataType))).alias(f.name) for f in latest])
        parts = part if parts is None else parts.unionByName(part)
    return parts
