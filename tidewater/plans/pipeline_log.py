"""Jobs over the pipelines' event log: rows written per flow and data-quality totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import tables
from tidewater.operators import sequences

# The parts of an event's JSON details these jobs read.
DETAILS_SCHEMA = T.StructType([
    T.StructField("update_progress", T.StructType([T.StructField("state", T.StringType())])),
    T.StructField("flow_progress", T.StructType([
        T.StructField("status", T.StringType()),
        T.StructField("metrics", T.StructType([T.StructField("num_output_rows", T.LongType())])),
        T.StructField("data_quality", T.StructType([
            T.StructField("dropped_records", T.LongType()),
            T.StructField("expectations", T.ArrayType(T.StructType([
                T.StructField("name", T.StringType()),
                T.StructField("dataset", T.StringType()),
                T.StructField("passed_records", T.LongType()),
                T.StructField("failed_records", T.LongType()),
            ]))),
        ])),
    ])),
])


def flow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow-progress events with their details parsed once by a declared schema."""
    events = tables.load(spark, data_dir, "pipeline_events").filter(F.col("event_type") == "flow_progress")
    return events.select("timestamp", "origin", F.from_json("details", DETAILS_SCHEMA).alias("d"))


def flow_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written and completed runs per pipeline flow per hour."""
    done = flow_events(spark, data_dir).filter(F.col("d.flow_progress.status") == "COMPLETED")
    return done.groupBy(
        F.col("origin.pipeline_name").alias("pipeline_name"), F.col("origin.flow_name").alias("flow_name"),
        F.date_trunc("hour", "timestamp").alias("hour"),
    ).agg(F.sum("d.flow_progress.metrics.num_output_rows").alias("output_rows"),
          F.count(F.lit(1)).alias("completions"))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pipeline run with its outcome, duration, failed flows, rows written and the failures in a row that it ends.

    A run is named by pipeline and update. Its outcome is the latest state
    logged. Details that are no JSON count as empty. Runs are numbered in slices
    of a month, so a pipeline may have any number.
    """
    run = ["pipeline_name", "update_id"]
    events = tables.load(spark, data_dir, "pipeline_events").select(
        "id", "timestamp", "event_type", *[F.col(f"origin.{c}").alias(c) for c in (*run, "flow_name")],
        F.from_json("details", DETAILS_SCHEMA).alias("d")).dropna(subset=run)
    flow, status = F.col("event_type") == "flow_progress", F.col("d.flow_progress.status")
    updates = F.when(F.col("event_type") == "update_progress", F.struct("timestamp", "id"))
    runs = events.groupBy(*run).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
        F.max_by("d.update_progress.state", updates).alias("state"),
        F.count_distinct(F.when(flow & (status == "FAILED"), F.col("flow_name"))).alias("failed_flows"),
        F.sum(F.when(flow & (status == "COMPLETED"), F.col("d.flow_progress.metrics.num_output_rows"))).alias("output_rows"))
    order, month = ["started_at", "update_id"], sequences.time_bucket(F.col("started_at"), 30 * 86400)
    placed = sequences.row_number(runs, ["pipeline_name"], order, month, "place")
    failed = F.coalesce(F.col("state") == "FAILED", F.lit(False))
    placed = sequences.running_max_before(placed, ["pipeline_name"], order, F.when(~failed, F.col("place")), month, "last_other")
    in_row = F.when(failed, F.col("place") - F.coalesce("last_other", F.lit(0))).otherwise(0).cast("long")
    return placed.select(*run, "started_at", "ended_at", "state", "failed_flows", "output_rows", in_row.alias("failures_in_row"))


def expectation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed record totals, and number of runs, per data-quality rule and dataset."""
    exp = flow_events(spark, data_dir).select(
        F.explode("d.flow_progress.data_quality.expectations").alias("e"))
    return exp.groupBy(F.col("e.dataset").alias("dataset"), F.col("e.name").alias("name")).agg(
        F.sum("e.passed_records").alias("passed"), F.sum("e.failed_records").alias("failed"),
        F.count(F.lit(1)).alias("runs"))


# Reference SQL (DuckDB) over the input tables registered as views by name.
RUN_REPORT_SQL = """
WITH e AS (
  SELECT id, "timestamp" AS ts, event_type, origin.pipeline_name AS p, origin.update_id AS u, origin.flow_name AS flow,
         CASE WHEN json_valid(details) THEN details END AS d
  FROM pipeline_events WHERE origin.pipeline_name IS NOT NULL AND origin.update_id IS NOT NULL
), r AS (
  SELECT p, u, min(ts) AS started_at, max(ts) AS ended_at,
         (list(d->>'$.update_progress.state' ORDER BY ts DESC, id DESC) FILTER (event_type = 'update_progress'))[1] AS state,
         count(DISTINCT flow) FILTER (event_type = 'flow_progress' AND d->>'$.flow_progress.status' = 'FAILED') AS failed_flows,
         CAST(sum(CAST(d->>'$.flow_progress.metrics.num_output_rows' AS BIGINT))
              FILTER (event_type = 'flow_progress' AND d->>'$.flow_progress.status' = 'COMPLETED') AS BIGINT) AS output_rows
  FROM e GROUP BY p, u
), s AS (SELECT *, coalesce(state = 'FAILED', false) AS failed, row_number() OVER (PARTITION BY p ORDER BY started_at, u) AS n FROM r),
m AS (SELECT *, max(CASE WHEN NOT failed THEN n END) OVER (PARTITION BY p ORDER BY n) AS other FROM s)
SELECT p AS pipeline_name, u AS update_id, started_at, ended_at, state, failed_flows, output_rows,
       CASE WHEN failed THEN n - coalesce(other, 0) ELSE 0 END AS failures_in_row
FROM m
"""

FLOW_METRICS_SQL = """
SELECT origin.pipeline_name AS pipeline_name, origin.flow_name AS flow_name, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       CAST(sum(CAST(details->>'$.flow_progress.metrics.num_output_rows' AS BIGINT)) AS BIGINT) AS output_rows, count(*) AS completions
FROM pipeline_events
WHERE event_type = 'flow_progress' AND details->>'$.flow_progress.status' = 'COMPLETED'
GROUP BY 1, 2, 3
"""

EXPECTATION_TOTALS_SQL = """
WITH e AS (
  SELECT unnest(from_json(details->'$.flow_progress.data_quality.expectations',
    '[{"name":"VARCHAR","dataset":"VARCHAR","passed_records":"BIGINT","failed_records":"BIGINT"}]')) AS x
  FROM pipeline_events WHERE event_type = 'flow_progress')
SELECT x.dataset AS dataset, x.name AS name, CAST(sum(x.passed_records) AS BIGINT) AS passed, CAST(sum(x.failed_records) AS BIGINT) AS failed,
       count(*) AS runs
FROM e GROUP BY 1, 2
"""
