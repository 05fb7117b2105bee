"""Visits of the shop's users: their events split by pauses, and how far each visit got."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import sequences
from tidewater.plans import clickstream

PAUSE_MINUTES = 30
#: The steps towards an order, first to last.
STEPS = ["add_to_cart", "checkout_start", "shipping_info", "payment_info", "purchase"]
_ORDER = ["event_timestamp", "topic", "partition", "offset"]
_DAY = 86_400_000_000


def clickstream_visits(spark: SparkSession, data_dir: str, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per visit, which ends when a user pauses for longer than ``pause_minutes``.

    ``abandoned_usd`` is what the last cart seen in the visit was worth; it is NULL
    after a purchase or without a cart. Events are numbered in slices of a day,
    so one user may hold any share of them.
    """
    columns = ["user_id", "event_name", "event_timestamp", "items"]
    events = clickstream.bronze(spark, data_dir, columns).where("user_id is not null and event_timestamp is not null")
    worth = F.aggregate("items", F.lit(0.0), lambda total, i: total + F.coalesce(i["item_revenue_in_usd"], F.lit(0.0)))
    step = F.array_position(F.array(*[F.lit(s) for s in STEPS]), F.col("event_name"))
    events = events.select("user_id", *_ORDER, F.nullif(step, F.lit(0)).alias("step"), F.when(F.size("items") > 0, worth).alias("cart"))
    day = F.floor(F.col("event_timestamp") / _DAY)
    events = sequences.with_neighbors(events, ["user_id"], _ORDER, day, prev={"earlier": "event_timestamp"}, keep_slice=True)
    begins = (F.col("event_timestamp") - F.col("earlier") > pause_minutes * 60_000_000).cast("long")
    visits = sequences.running_sum(events, ["user_id"], _ORDER, F.coalesce(begins, F.lit(0)), day, "visit")
    at = F.struct(*_ORDER)
    found = visits.groupBy("user_id", "visit").agg(
        F.timestamp_micros(F.min("event_timestamp")).alias("started_at"), F.timestamp_micros(F.max("event_timestamp")).alias("ended_at"),
        F.count(F.lit(1)).alias("events"), F.max("step").alias("step"),
        F.max_by("cart", F.when(F.col("cart").isNotNull(), at)).alias("cart"))
    reached = F.get(F.array(*[F.lit(s) for s in STEPS]), F.col("step").cast("int") - 1)
    return found.select("user_id", "started_at", "ended_at", "events", reached.alias("furthest_step"),
                        F.when(F.coalesce("step", F.lit(0)) < len(STEPS), F.col("cart")).alias("abandoned_usd"))


# Reference SQL (DuckDB) over the input tables registered as views by name.
CLICKSTREAM_VISITS_SQL = f"""
WITH e AS (
  SELECT *, (event_timestamp, topic, "partition", "offset") AS place, list_position({STEPS}, event_name) AS step
  FROM ({clickstream.BRONZE_EVENTS_SQL}) WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), g AS (
  SELECT *, coalesce(event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY place) > 1800000000, false) AS begins FROM e
), v AS (SELECT *, count_if(begins) OVER (PARTITION BY user_id ORDER BY place) AS visit FROM g)
SELECT user_id, make_timestamp(min(event_timestamp)) AT TIME ZONE 'UTC' AS started_at,
       make_timestamp(max(event_timestamp)) AT TIME ZONE 'UTC' AS ended_at, count(*) AS events, ({STEPS})[max(step)] AS furthest_step,
       CASE WHEN max(step) = {len(STEPS)} THEN NULL ELSE
         list_sum(list_transform(arg_max(items, place) FILTER (len(items) > 0), lambda i: coalesce(i.item_revenue_in_usd, 0))) END AS abandoned_usd
FROM v GROUP BY user_id, visit
"""
