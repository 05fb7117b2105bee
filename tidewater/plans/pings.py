"""Latency-probe dashboards: windowed means, per-user summaries and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import tables

WINDOW = "3 minutes"
ALERT_THRESHOLD_MS = 100


def pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "pings").select("user_id", "ping", "time")


def tumbling_average(df: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Mean ping and probe count per user per epoch-aligned window, labelled by the (exclusive) window end."""
    return (df.groupBy("user_id", F.window("time", duration).alias("w"))
            .agg(F.avg("ping").alias("avg_ping"), F.count(F.lit(1)).alias("pings"))
            .select("user_id", F.col("w.end").alias("window_end"), "avg_ping", "pings"))


def tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    return tumbling_average(pings(spark, data_dir))


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First seen, last seen, probe count and mean ping per user."""
    return pings(spark, data_dir).groupBy("user_id").agg(
        F.min("time").alias("first_seen"), F.max("time").alias("last_seen"),
        F.count(F.lit(1)).alias("total"), F.avg("ping").alias("avg_ping"))


def threshold_alert(spark: SparkSession, data_dir: str, threshold: int = ALERT_THRESHOLD_MS) -> DataFrame:
    """Users whose mean ping is above the threshold (a NULL mean never alerts)."""
    return (user_summary(spark, data_dir).filter(F.col("avg_ping") > threshold)
            .select("user_id", "avg_ping", F.lit(threshold).cast("int").alias("threshold")))


# Reference SQL (DuckDB) over the input tables registered as views by name.
TUMBLING_SQL = """
SELECT user_id,
       (time_bucket(INTERVAL '3 minutes', time AT TIME ZONE 'UTC') + INTERVAL '3 minutes') AT TIME ZONE 'UTC' AS window_end,
       avg(ping) AS avg_ping, count(*) AS pings
FROM pings GROUP BY user_id, time_bucket(INTERVAL '3 minutes', time AT TIME ZONE 'UTC')
"""

USER_SUMMARY_SQL = """
SELECT user_id, min(time) AS first_seen, max(time) AS last_seen, count(*) AS total, avg(ping) AS avg_ping
FROM pings GROUP BY user_id
"""

THRESHOLD_ALERT_SQL = f"""
SELECT user_id, avg_ping, CAST(100 AS INTEGER) AS threshold FROM ({USER_SUMMARY_SQL}) WHERE avg_ping > 100
"""
