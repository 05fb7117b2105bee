"""Jobs over the order warehouse tables: dashboards, pair totals, seat swaps, streaks, awards, zips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.operators import reshape, sequences

SEAT_OFFSET = 3
HOUR_SECONDS = 3600
# Order priorities that have a winner column, in column order.
AWARD_PRIORITIES = ["1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED"]


def price_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total order price and order count by order date and priority (NULLs form their own groups)."""
    orders = tables.load(spark, data_dir, "orders")
    return (orders.groupBy(F.to_date("o_orderdate").alias("order_date"), "o_orderpriority")
            .agg(F.sum("o_totalprice").alias("total_price"), F.count(F.lit(1)).alias("orders")))


def part_quantity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity and line count per part, aggregated before the name lookup join."""
    lines = tables.load(spark, data_dir, "lineitem")
    totals = lines.groupBy("l_partkey").agg(F.sum("l_quantity").alias("total_quantity"),
                                            F.count(F.lit(1)).alias("lines"))
    parts = tables.load(spark, data_dir, "part").select(F.col("p_partkey").alias("l_partkey"), "p_name")
    return totals.join(parts, "l_partkey", "left").select("l_partkey", "p_name", "total_quantity", "lines")


def unordered_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls (line items) and total duration (quantity) per unordered pair of customer and supplier nations."""
    li = tables.load(spark, data_dir, "lineitem").select("l_orderkey", "l_suppkey", "l_quantity")
    orders = tables.load(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    cust = tables.load(spark, data_dir, "customer").select("c_custkey", "c_nationkey")
    supp = tables.load(spark, data_dir, "supplier").select("s_suppkey", "s_nationkey")
    calls = (li.join(orders, li.l_orderkey == orders.o_orderkey)
             .join(cust, F.col("o_custkey") == cust.c_custkey)
             .join(supp, F.col("l_suppkey") == supp.s_suppkey))
    a = F.least("c_nationkey", "s_nationkey").alias("nation_a")
    b = F.greatest("c_nationkey", "s_nationkey").alias("nation_b")
    return calls.groupBy(a, b).agg(F.count(F.lit(1)).alias("num_calls"),
                                   F.sum("l_quantity").alias("total_duration"))


def seat_swap(spark: SparkSession, data_dir: str, k: int = SEAT_OFFSET) -> DataFrame:
    """Odd seats take the occupant k positions later, even seats the one k positions earlier.

    Positions come from a distributed numbering of the whole table, and the
    move is an equi-join on position, so no single task sees every seat.
    """
    seats = tables.load(spark, data_dir, "customer").select(F.col("c_custkey").alias("id"),
                                                            F.col("c_name").alias("name"))
    return sequences.swap_by_offset(seats, "id", "name", k)


def event_type_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive same-type events per user, with start and end times, newest first.

    Each user's events are split into hourly slices; the previous event type
    and the run number are carried across slice boundaries, so a very busy user
    does not land in one task.
    """
    order = ["ts", "event_id", "event_type", "value", "props"]
    ev = tables.load(spark, data_dir, "events").select("user_id", *order)
    bucket = sequences.time_bucket(F.col("ts").cast("timestamp"), HOUR_SECONDS)
    out = sequences.runs(ev, ["user_id"], order, "event_type", "ts", bucket)
    return out.select("user_id", "event_type", F.col("start").alias("start_ts"), F.col("end").alias("end_ts"),
                      F.col("n").alias("n_events")).orderBy(F.desc("start_ts"))


def award_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily winners per priority stacked into rows, counted per customer, with customer names.

    The winner of a date and priority is the customer of its highest-priced
    order (ties to the smallest customer key). Orders without a date belong to no day.
    """
    orders = tables.load(spark, data_dir, "orders").filter(
        F.col("o_orderpriority").isin(AWARD_PRIORITIES) & F.col("o_orderdate").isNotNull())
    rank = F.struct(F.col("o_totalprice"), -F.col("o_custkey"))
    winners = (orders.groupBy(F.to_date("o_orderdate").alias("order_date"))
               .pivot("o_orderpriority", AWARD_PRIORITIES).agg(F.max_by("o_custkey", rank)))
    stacked = reshape.unpivot(winners, ["order_date"], AWARD_PRIORITIES, "priority", "c_custkey")
    wins = (stacked.filter(F.col("c_custkey").isNotNull())
            .groupBy("c_custkey").agg(F.count(F.lit(1)).alias("wins")))
    cust = tables.load(spark, data_dir, "customer").select("c_custkey", "c_name")
    return wins.join(cust, "c_custkey").select("c_custkey", "c_name", "wins")


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The i-th part name next to the i-th supplier name, each side in its key order."""
    parts = sequences.global_position(
        tables.load(spark, data_dir, "part").select("p_partkey", "p_name"), ["p_partkey"], "position")
    supps = sequences.global_position(
        tables.load(spark, data_dir, "supplier").select("s_suppkey", "s_name"), ["s_suppkey"], "position")
    return parts.join(supps, "position").select("position", "p_name", "s_name")


# Reference SQL (DuckDB) over the input tables registered as views by name.
PRICE_BY_PRIORITY_SQL = """
SELECT CAST(o_orderdate AS DATE) AS order_date, o_orderpriority, sum(o_totalprice) AS total_price, count(*) AS orders
FROM orders GROUP BY 1, 2
"""

PART_QUANTITY_TOTALS_SQL = """
SELECT l.l_partkey, p.p_name, l.total_quantity, l.lines FROM (
  SELECT l_partkey, sum(l_quantity) AS total_quantity, count(*) AS lines FROM lineitem GROUP BY l_partkey) l
LEFT JOIN part p ON l.l_partkey = p.p_partkey
"""

UNORDERED_PAIR_TOTALS_SQL = """
SELECT least(c.c_nationkey, s.s_nationkey) AS nation_a, greatest(c.c_nationkey, s.s_nationkey) AS nation_b,
       count(*) AS num_calls, sum(l.l_quantity) AS total_duration
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN customer c ON o.o_custkey = c.c_custkey
JOIN supplier s ON l.l_suppkey = s.s_suppkey
GROUP BY 1, 2
"""

SEAT_SWAP_SQL = """
WITH s AS (SELECT c_custkey AS id, c_name AS name, row_number() OVER (ORDER BY c_custkey) AS pos FROM customer)
SELECT a.id, CASE WHEN b.pos IS NOT NULL THEN b.name ELSE a.name END AS name
FROM s a LEFT JOIN s b ON b.pos = CASE WHEN a.id % 2 = 1 THEN a.pos + 3 ELSE a.pos - 3 END
"""

EVENT_TYPE_STREAKS_SQL = """
WITH e AS (
  SELECT user_id, ts, event_type, row_number() OVER w AS rn,
         CASE WHEN row_number() OVER w > 1 AND (lag(event_type) OVER w IS NOT DISTINCT FROM event_type) THEN 0 ELSE 1 END
           AS chg
  FROM events
  WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST, event_type NULLS FIRST,
                                             value NULLS FIRST, props NULLS FIRST)),
g AS (SELECT *, sum(chg) OVER (PARTITION BY user_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run FROM e)
SELECT user_id, first(event_type ORDER BY rn) AS event_type, first(ts ORDER BY rn) AS start_ts,
       last(ts ORDER BY rn) AS end_ts, count(*) AS n_events
FROM g GROUP BY user_id, run
"""

AWARD_COUNTS_SQL = """
WITH w AS (
  SELECT o_custkey, row_number() OVER (PARTITION BY CAST(o_orderdate AS DATE), o_orderpriority
                                      ORDER BY o_totalprice DESC NULLS LAST, o_custkey ASC NULLS LAST) AS rn
  FROM orders WHERE o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED') AND o_orderdate IS NOT NULL)
SELECT c.c_custkey, c.c_name, count(*) AS wins FROM w JOIN customer c ON w.o_custkey = c.c_custkey
WHERE rn = 1 GROUP BY 1, 2
"""

ZIP_BY_POSITION_SQL = """
SELECT p.position, p.p_name, s.s_name FROM
  (SELECT p_name, row_number() OVER (ORDER BY p_partkey) AS position FROM part) p
JOIN (SELECT s_name, row_number() OVER (ORDER BY s_suppkey) AS position FROM supplier) s USING (position)
"""
