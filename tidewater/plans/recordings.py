"""Heart-rate reading jobs: the bronze/silver/gold pipeline, quality rules, repairs and layout."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.functions import scalar
from tidewater.operators import layout, mutation, quality, sequences
from tidewater.session import work_dir

READING_COLUMNS = ["device_id", "mrn", "time", "heartrate"]
RECENT_TIME_START = 1769904000  # 2026-02-01 00:00:00 UTC in epoch seconds
CORRECTION_FIRST_DAY, CORRECTION_LAST_DAY = "2026-03-01", "2026-03-07"
HOUR_SECONDS = 3600


def positive_heartrate() -> Column:
    return F.col("heartrate") > 0


def rules() -> dict:
    return {"positive_heartrate": positive_heartrate()}


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "recordings").select(*READING_COLUMNS)


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "patients").select("mrn", "name")


def reading_time(seconds: Column) -> Column:
    """Epoch seconds (with milliseconds) as a UTC timestamp truncated to whole seconds."""
    return scalar.epoch_seconds_to_timestamp(seconds)


def add_lineage(df: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Stamp rows with the file they came from and the load time (a parameter, the clock by default)."""
    return df.select(*df.columns, F.col("_metadata.file_path").alias("source_file"),
                     (load_time if load_time is not None else F.current_timestamp()).alias("load_time"))


def to_silver(bronze: DataFrame, patient_names: DataFrame) -> DataFrame:
    """Readings with heartrate > 0 named by patient (unknown and NULL patients drop), time as timestamp."""
    kept = bronze.filter(quality.passes(positive_heartrate()))
    return kept.join(patient_names, "mrn").select(
        "device_id", "mrn", reading_time(F.col("time")).alias("time"), "heartrate", "name")


def to_gold(silver: DataFrame) -> DataFrame:
    """Daily mean heart rate per patient (UTC date of the reading)."""
    return (silver.groupBy("mrn", "name", F.to_date("time").alias("date"))
            .agg(F.avg("heartrate").alias("avg_heartrate")))


def medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze with lineage, silver positive readings by patient (dropped rows counted), gold daily means.

    Each layer is written under a fresh work folder; the gold table is returned.
    """
    root = work_dir(spark, "heart_medallion")
    update = uuid.uuid4().hex
    bronze = add_lineage(readings(spark, data_dir))
    bronze.write.parquet(f"{root}/bronze")
    checked = quality.expect_drop(spark.read.parquet(f"{root}/bronze"), rules())
    to_silver(checked.rows, patients(spark, data_dir)).write.parquet(f"{root}/silver")
    silver = spark.read.parquet(f"{root}/silver")
    to_gold(silver).write.parquet(f"{root}/gold")
    gold = spark.read.parquet(f"{root}/gold")
    log = f"{root}/_event_log"
    quality.log_flow_progress(spark, log, "heart_monitor", "heart_silver", update,
                              silver.select(F.count(F.lit(1))).first()[0], checked, dataset="heart_silver")
    quality.log_flow_progress(spark, log, "heart_monitor", "heart_gold", update,
                              gold.select(F.count(F.lit(1))).first()[0])
    return gold


def gold_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold table computed straight from the inputs, without writing layers."""
    return to_gold(to_silver(readings(spark, data_dir), patients(spark, data_dir)))


def quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine(readings(spark, data_dir), positive_heartrate())


def expect_drop(spark: SparkSession, data_dir: str) -> quality.Checked:
    return quality.expect_drop(readings(spark, data_dir), rules())


def expect_drop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings passing heartrate > 0; ``dropped_records`` is observed under ``positive_heartrate``."""
    return expect_drop(spark, data_dir).rows


def expect_warn(spark: SparkSession, data_dir: str) -> quality.Checked:
    return quality.expect_warn(readings(spark, data_dir), rules())


def expect_warn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings; ``failed_records`` is observed under ``positive_heartrate``."""
    return expect_warn(spark, data_dir).rows


def update_or_fail(spark: SparkSession, rows: DataFrame, table: tables.VersionedTable) -> str:
    """Replace the readings table with ``rows`` unless a reading violates heartrate > 0."""
    return quality.write_or_fail(rows, rules(), table)


def expect_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to update a readings table with all readings (refused on any violation), then with the passing ones.

    The refused update leaves the table as it was; the returned table holds
    exactly the passing readings.
    """
    table = tables.VersionedTable(spark, work_dir(spark, "readings_checked"))
    all_rows = readings(spark, data_dir)
    try:
        update_or_fail(spark, all_rows, table)
    except quality.ExpectationFailed:
        pass
    update_or_fail(spark, quality.expect_drop(all_rows, rules()).rows, table)
    return table.read()


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed readings per rule: positive heart rate, known patient, recent time."""
    known = patients(spark, data_dir).select("mrn", F.lit(True).alias("__known")).dropDuplicates(["mrn"])
    r = readings(spark, data_dir).join(known, "mrn", "left")
    return quality.rule_metrics(r, {
        "positive_heartrate": positive_heartrate(),
        "known_patient": F.col("__known"),
        "recent_time": F.col("time") >= RECENT_TIME_START,
    })


def repair_result(spark: SparkSession, data_dir: str) -> mutation.MergeResult:
    r = readings(spark, data_dir)
    names = patients(spark, data_dir)
    silver = to_silver(r, names)
    rejects = r.filter(F.col("heartrate") <= 0)
    repaired = rejects.join(names, "mrn").select(
        "device_id", "mrn", reading_time(F.col("time")).alias("time"),
        F.abs("heartrate").alias("heartrate"), "name")
    return mutation.insert_new(silver, repaired, ["mrn", "time"])


def repair_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected readings with their absolute value and insert those missing from silver on (mrn, time)."""
    result = repair_result(spark, data_dir)
    path = work_dir(spark, "heart_silver_repaired")
    result.write(path)
    return spark.read.parquet(path)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze row count against the repaired silver row count, in one row."""
    bronze_rows = readings(spark, data_dir).select(F.count(F.lit(1))).scalar()
    silver_rows = repair_result(spark, data_dir).table.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(bronze_rows.alias("bronze_rows"), silver_rows.alias("silver_rows")).select(
        "bronze_rows", "silver_rows", (F.col("bronze_rows") - F.col("silver_rows")).alias("difference"),
        (F.col("bronze_rows") == F.col("silver_rows")).alias("equal"))


def fix_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative readings updated in place to their absolute value; other rows unchanged."""
    return mutation.update_where(readings(spark, data_dir), F.col("heartrate") < 0, {"heartrate": -F.col("heartrate")})


def lag_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its device's previous heart rate and the time of its next reading.

    Devices are split into hourly slices of reading time, so a device with a
    large share of the readings is still spread over many tasks.
    """
    r = readings(spark, data_dir)
    out = sequences.with_neighbors(r, ["device_id"], ["time", "heartrate", "mrn"],
                                   sequences.number_bucket(F.col("time"), HOUR_SECONDS),
                                   prev={"prev_heartrate": "heartrate"}, nxt={"next_time": "time"})
    return out.select(*READING_COLUMNS, "prev_heartrate", F.coalesce("next_time", "time").alias("next_time"))


def percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of positive heart rates per device (mergeable sketches)."""
    r = readings(spark, data_dir).filter(positive_heartrate())
    q = F.percentile_approx("heartrate", [0.5, 0.9], accuracy)
    return r.groupBy("device_id").agg(q.alias("q")).select(
        "device_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


ARRIVAL_SLICE_ROWS = 100_000


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per UTC day that arrived after a later reading of the same device, and by how much.

    Arrival order is the table's storage order: file, then row position in the
    file (``_metadata.row_index``). A reading is late when an earlier-arrived
    reading of its device has a later time; its lateness is the gap in seconds.
    The daily maximum sizes the late-data cutoff of the heart-rate streams.
    """
    r = tables.load(spark, data_dir, "recordings").select(
        *READING_COLUMNS, F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__row"))
    slice_of = F.struct(F.col("__file"), F.floor(F.col("__row") / ARRIVAL_SLICE_ROWS).alias("__n"))
    seen = sequences.running_max_before(r, ["device_id"], ["__file", "__row"], "time", slice_of, "__latest")
    lateness = F.when(F.col("__latest") > F.col("time"), F.col("__latest") - F.col("time"))
    return (seen.withColumn("__late", lateness)
            .groupBy(reading_date().alias("date"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count("__late").alias("late_readings"),
                 F.max("__late").alias("max_lateness_seconds")))


def reading_date() -> Column:
    return F.to_date(F.timestamp_seconds(F.floor("time")))


def overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace only the daily partitions present in a corrected batch; other days keep their rows."""
    path = work_dir(spark, "readings_by_day")
    table = readings(spark, data_dir).withColumn("date", reading_date())
    # A date's rows meet in few tasks, which write few files.
    table.hint("rebalance", "date").write.partitionBy("date").parquet(path)
    batch = (readings(spark, data_dir).filter(positive_heartrate()).withColumn("date", reading_date())
             .filter(F.col("date").between(F.lit(CORRECTION_FIRST_DAY).cast("date"),
                                           F.lit(CORRECTION_LAST_DAY).cast("date"))))
    batch.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)
    return spark.read.parquet(path).select(*READING_COLUMNS, "date")


# Reference SQL (DuckDB) over the input tables registered as views by name.
READINGS_SQL = "SELECT device_id, mrn, time, heartrate FROM recordings"

QUARANTINED_SQL = READINGS_SQL + " WHERE NOT coalesce(heartrate > 0, false)"

PASSING_SQL = READINGS_SQL + " WHERE heartrate > 0"

FIX_NEGATIVE_SQL = ("SELECT device_id, mrn, time, CASE WHEN heartrate < 0 THEN -heartrate ELSE heartrate END "
                    "AS heartrate FROM recordings")

_SILVER_SQL = """
WITH s AS (
  SELECT r.device_id, r.mrn, make_timestamp(CAST(floor(r.time) AS BIGINT) * 1000000) AT TIME ZONE 'UTC' AS time,
         r.heartrate, p.name
  FROM recordings r JOIN patients p ON r.mrn = p.mrn WHERE r.heartrate > 0)
"""

GOLD_SQL = _SILVER_SQL + """
SELECT mrn, name, CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, avg(heartrate) AS avg_heartrate
FROM s GROUP BY mrn, name, CAST(time AT TIME ZONE 'UTC' AS DATE)
"""

QUALITY_METRICS_SQL = """
WITH r AS (SELECT r.*, p.mrn IS NOT NULL AS known FROM recordings r
           LEFT JOIN (SELECT DISTINCT mrn FROM patients) p ON r.mrn = p.mrn)
SELECT 'positive_heartrate' AS rule, CAST(count_if(heartrate > 0) AS BIGINT) AS passed,
       CAST(count_if(NOT coalesce(heartrate > 0, false)) AS BIGINT) AS failed FROM r
UNION ALL SELECT 'known_patient', CAST(count_if(known) AS BIGINT), CAST(count_if(NOT known) AS BIGINT) FROM r
UNION ALL SELECT 'recent_time', CAST(count_if(time >= 1769904000) AS BIGINT),
                 CAST(count_if(NOT coalesce(time >= 1769904000, false)) AS BIGINT) FROM r
"""

REPAIR_BACKFILL_SQL = _SILVER_SQL + """
, rep AS (
  SELECT r.device_id, r.mrn, make_timestamp(CAST(floor(r.time) AS BIGINT) * 1000000) AT TIME ZONE 'UTC' AS time,
         abs(r.heartrate) AS heartrate, p.name
  FROM recordings r JOIN patients p ON r.mrn = p.mrn WHERE r.heartrate <= 0)
SELECT * FROM s
UNION ALL
SELECT * FROM rep WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.mrn = rep.mrn AND s.time = rep.time)
"""

RECONCILE_COUNTS_SQL = f"""
WITH c AS (SELECT (SELECT count(*) FROM recordings) AS bronze_rows, (SELECT count(*) FROM ({REPAIR_BACKFILL_SQL})) AS silver_rows)
SELECT bronze_rows, silver_rows, bronze_rows - silver_rows AS difference, bronze_rows = silver_rows AS equal FROM c
"""

LAG_LEAD_SQL = """
SELECT device_id, mrn, time, heartrate,
       lag(heartrate) OVER w AS prev_heartrate, coalesce(lead(time) OVER w, time) AS next_time
FROM recordings
WINDOW w AS (PARTITION BY device_id ORDER BY time, heartrate NULLS FIRST, mrn NULLS FIRST)
"""

OVERWRITE_PARTITIONS_SQL = """
WITH r AS (SELECT device_id, mrn, time, heartrate,
                  CAST(make_timestamp(CAST(floor(time) AS BIGINT) * 1000000) AS DATE) AS date FROM recordings),
     b AS (SELECT * FROM r WHERE heartrate > 0 AND date BETWEEN DATE '2026-03-01' AND DATE '2026-03-07')
SELECT * FROM r WHERE date NOT IN (SELECT DISTINCT date FROM b)
UNION ALL SELECT * FROM b
"""
