"""Incremental pipelines: streamed bronze and silver hops, gold tables replaced each batch, stream joins.

Every hop has its own checkpoint, so each can stop and resume independently
and the final tables equal the batch results over the same input whatever
the trigger, batch sizes or restart points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import tables
from tidewater.operators import quality
from tidewater.plans import recordings as heart
from tidewater.plans import retail
from tidewater.streaming import autoload, ingest, runner

READING_SCHEMA = T.StructType([
    T.StructField("device_id", T.IntegerType()),
    T.StructField("mrn", T.LongType()),
    T.StructField("time", T.DoubleType()),
    T.StructField("heartrate", T.DoubleType()),
])


def replace_each_batch(table: tables.VersionedTable):
    """A ``foreachBatch`` sink that publishes each batch's complete result as the table's new version."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch)
    return write


def fail_on_violation(spark: SparkSession, root: str, rules: dict):
    """A ``foreachBatch`` sink that appends each batch only if no row violates a rule.

    Each batch is staged in its own folder under ``root``, its violations
    counted, and published only when clean; a violating batch raises, so the
    stream stops with that batch uncommitted and the table unchanged. A batch
    replayed after a failure replaces its earlier attempt. Read the table with
    ``checked_batches``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        quality.write_or_fail(batch, rules, tables.VersionedTable(spark, f"{root}/batch={batch_id:012d}"))
    return write


def checked_batches(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all batches that ``fail_on_violation`` has published under ``root``."""
    batches = [tables.VersionedTable(spark, f"{root}/{name}").current_path()
               for name in tables.list_dirs(spark, root)]
    published = [path for path in batches if path]
    if not published:
        raise FileNotFoundError(f"no published batch under {root}")
    return spark.read.parquet(*published)


class HeartStreams:
    """Bronze, silver and gold hops of the heart-rate pipeline over landed JSON reading files."""

    def __init__(self, spark: SparkSession, landing_dir: str, root: str, patient_names: DataFrame):
        self.spark = spark
        self.landing = landing_dir
        self.root = root.rstrip("/")
        self.patients = patient_names
        self.gold = tables.VersionedTable(spark, f"{self.root}/gold")

    def bronze(self, max_files_per_trigger: int | None = None) -> list[dict]:
        raw = ingest.landed_json(self.spark, self.landing, READING_SCHEMA, max_files_per_trigger)
        stamped = raw.select(*READING_SCHEMA.fieldNames(), F.col("_metadata.file_path").alias("source_file"),
                             F.current_timestamp().alias("load_time"))
        writer = (stamped.writeStream.format("parquet").option("checkpointLocation", f"{self.root}/_ck/bronze")
                  .option("path", f"{self.root}/bronze"))
        return runner.batch_progress(runner.drain(writer))

    def silver(self) -> list[dict]:
        bronze_schema = T.StructType(list(READING_SCHEMA.fields) + [
            T.StructField("source_file", T.StringType()), T.StructField("load_time", T.TimestampType())])
        stream = self.spark.readStream.schema(bronze_schema).parquet(f"{self.root}/bronze")
        silver = heart.to_silver(stream, self.patients)
        writer = (silver.writeStream.format("parquet").option("checkpointLocation", f"{self.root}/_ck/silver")
                  .option("path", f"{self.root}/silver"))
        return runner.batch_progress(runner.drain(writer))

    def gold_update(self) -> list[dict]:
        """Daily means kept as streaming state; each batch replaces the gold table with the full result."""
        silver_schema = T.StructType([
            T.StructField("device_id", T.IntegerType()), T.StructField("mrn", T.LongType()),
            T.StructField("time", T.TimestampType()), T.StructField("heartrate", T.DoubleType()),
            T.StructField("name", T.StringType())])
        stream = self.spark.readStream.schema(silver_schema).parquet(f"{self.root}/silver")
        writer = (heart.to_gold(stream).writeStream.outputMode("complete")
                  .foreachBatch(replace_each_batch(self.gold))
                  .option("checkpointLocation", f"{self.root}/_ck/gold"))
        return runner.batch_progress(runner.drain(writer))

    def run(self, max_files_per_trigger: int | None = None) -> list[dict]:
        """Drain all three hops once; safe to call again after more files land."""
        return self.bronze(max_files_per_trigger) + self.silver() + self.gold_update()

    def gold_table(self) -> DataFrame:
        return self.gold.read()


class CustomerStreams:
    """Customer files to bronze (with lineage), silver (real postcode), gold (customers per state)."""

    def __init__(self, spark: SparkSession, landing_dir: str, root: str, load_time: Column | None = None):
        self.spark = spark
        self.landing = landing_dir
        self.root = root.rstrip("/")
        self.load_time = load_time
        self.gold = tables.VersionedTable(spark, f"{self.root}/gold")

    def bronze(self, max_files_per_trigger: int | None = None) -> list[dict]:
        return autoload.ingest(self.spark, self.landing, f"{self.root}/bronze", f"{self.root}/_ck/bronze",
                               hints=autoload.CUSTOMER_HINTS, max_files_per_trigger=max_files_per_trigger,
                               load_time=self.load_time)

    def _bronze_schema(self) -> T.StructType:
        base = autoload.table_schema(self.spark, f"{self.root}/_ck/bronze")
        return T.StructType(list(base.fields) + [T.StructField(autoload.RESCUE_COLUMN, T.StringType()),
                                                 T.StructField("load_time", T.TimestampType())])

    def silver(self) -> list[dict]:
        stream = (self.spark.readStream.schema(self._bronze_schema()).option("recursiveFileLookup", "true")
                  .parquet(f"{self.root}/bronze"))
        view = f"customer_bronze_{abs(hash(self.root)) % 10 ** 8}"
        stream.createOrReplaceTempView(view)
        real = self.spark.sql(f"SELECT * FROM {view} WHERE coalesce(postcode > 0, false)")
        writer = (real.writeStream.format("parquet").option("checkpointLocation", f"{self.root}/_ck/silver")
                  .option("path", f"{self.root}/silver"))
        return runner.batch_progress(runner.drain(writer))

    def gold_update(self) -> list[dict]:
        stream = self.spark.readStream.schema(self._bronze_schema()).parquet(f"{self.root}/silver")
        counts = stream.groupBy("state").agg(F.count("customer_id").alias("customer_count"))
        writer = (counts.writeStream.outputMode("complete").foreachBatch(replace_each_batch(self.gold))
                  .option("checkpointLocation", f"{self.root}/_ck/gold"))
        return runner.batch_progress(runner.drain(writer))

    def run(self, max_files_per_trigger: int | None = None) -> list[dict]:
        return self.bronze(max_files_per_trigger) + self.silver() + self.gold_update()

    def bronze_table(self) -> DataFrame:
        return autoload.read_table(self.spark, f"{self.root}/bronze")

    def gold_table(self) -> DataFrame:
        return self.gold.read()


def enrich_orders_stream(spark: SparkSession, orders: DataFrame, customers: DataFrame, out_dir: str,
                         checkpoint_dir: str) -> list[dict]:
    """Stream-static left join of orders to customer attributes, appended; earlier output is never revised."""
    enriched = retail.enrich(orders, customers).select(
        "order_number", "customer_id", "customer_name",
        retail.order_datetime(F.col("order_datetime")).alias("order_datetime"), "state", "city")
    writer = (enriched.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return runner.batch_progress(runner.drain(writer))


def join_streams(orders: DataFrame, customers: DataFrame, out_dir: str, checkpoint_dir: str) -> list[dict]:
    """Inner join of two streams on customer id text, with no time bound (state keeps every row)."""
    o = orders.select("order_number", "customer_id")
    c = customers.select(F.col("customer_id").cast("string").alias("c_id"), "valid_from", "state")
    joined = o.join(c, o.customer_id == c.c_id).select("order_number", "customer_id", "valid_from", "state")
    writer = (joined.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return runner.batch_progress(runner.drain(writer))


def ping_windows(pings: DataFrame, out_dir: str, checkpoint_dir: str, window: str = "5 minutes",
                 late_cutoff: str = "10 minutes", state_partitions: int | None = None) -> list[dict]:
    """Mean ping per user per window on a stream; rows later than the cutoff behind event time are dropped.

    Each batch writes the windows it changed to a folder of its own, so windows
    still open when the input ends are there too. Read them with ``latest_windows``.

    Every batch opens and saves each partition of the state, which holds few
    rows: the windows not yet past the cutoff. A new stream therefore gets at
    most one partition per core, unless ``state_partitions`` gives their number.
    """
    state_partitions = state_partitions or runner.one_per_core(pings.sparkSession)
    agg = (pings.withWatermark("time", late_cutoff)
           .groupBy("user_id", F.window("time", window).alias("w"))
           .agg(F.avg("ping").alias("avg_ping"), F.count(F.lit(1)).alias("pings"))
           .select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "avg_ping", "pings"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = (agg.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    return runner.batch_progress(runner.drain(writer, state_partitions=state_partitions))


def latest_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per user and window written by ``ping_windows``: its values after the last batch that changed it."""
    values = F.max_by(F.struct("avg_ping", "pings"), "batch")
    return (spark.read.parquet(out_dir).groupBy("user_id", "window_start", "window_end").agg(values.alias("v"))
            .select("user_id", "window_start", "window_end", "v.*"))
