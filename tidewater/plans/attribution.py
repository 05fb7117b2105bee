"""Which visits lead to orders: revenue credited to the traffic source of the customer's last visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.operators import sequences
from tidewater.plans import clickstream, customers, sales

DAY_MICROS = 86_400_000_000


def last_touches(orders: DataFrame, touches: DataFrame, key: str, order_time: str, touch_time: str,
                 tie_break: list[str], value: str, out: str, slice_width: int = DAY_MICROS) -> DataFrame:
    """Add to each order the ``value`` of the latest touch of its ``key`` that is not after it, as column ``out``.

    An as-of join without a range condition: orders and touches of a key are
    laid on one time line, where a running maximum carries the latest touch
    forward. Time lines are cut into slices of ``slice_width``, so a key with a
    large share of the touches is spread over many tasks. Touches at one time
    are ordered by ``tie_break``. Orders without a key, a time or an earlier
    touch get NULL; touches without a key or time are never the latest.
    """
    usable = F.col(key).isNotNull() & F.col(order_time).isNotNull()
    order = F.struct(*[F.col(f"`{c}`") for c in orders.columns])
    touch = F.struct(F.col(touch_time).alias("at"), *tie_break, F.col(value).alias("value"))
    none = F.lit(None)
    line = orders.where(usable).select(F.col(key).alias("key"), F.col(order_time).cast("long").alias("at"),
                                       F.lit(1).alias("kind"), order.alias("order"), none.alias("touch"))
    known = touches.where(F.col(key).isNotNull() & F.col(touch_time).isNotNull())
    line = line.unionByName(known.select(F.col(key).alias("key"), F.col(touch_time).cast("long").alias("at"),
                                         F.lit(0).alias("kind"), none.alias("order"), touch.alias("touch")))
    # At the same time touches come first: they are not after the order.
    placed = sequences.running_max_before(line, ["key"], ["at", "kind"], "touch", F.floor(F.col("at") / slice_width), "last")
    found = placed.where("kind = 1").select("order.*", F.col("last.value").alias(out))
    kind = touches.schema[value].dataType
    return found.unionByName(orders.where(~usable).withColumn(out, none.cast(kind)))


def revenue_by_traffic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per UTC day and traffic source of the customer's last event before the order.

    A customer's events are those of all users that share the order's email.
    Orders without such an event count under NULL; an order time of NULL or 0 is
    unknown, and with it date and source.
    """
    orders = sales.orders(spark, data_dir, ["order_id", "email", "transaction_timestamp", "purchase_revenue_in_usd"])
    orders = orders.withColumn("ordered_at", F.expr("nullif(transaction_timestamp, 0)"))
    users = (tables.load(spark, data_dir, "app_users").where("email is not null and user_id is not null")
             .select("email", "user_id").distinct()
             .join(orders.select("email").distinct(), "email", "left_semi"))
    events = clickstream.bronze(spark, data_dir, ["user_id", "event_timestamp", "traffic_source"])
    credited = last_touches(orders, events.join(users, "user_id"), "email", "ordered_at", "event_timestamp",
                            ["topic", "partition", "offset"], "traffic_source", "traffic_source")
    day = F.to_date(F.timestamp_micros("ordered_at")).alias("order_date")
    return credited.groupBy(day, "traffic_source").agg(F.count(F.lit(1)).alias("orders"),
                                                       F.sum("purchase_revenue_in_usd").alias("revenue_usd"))


def segment_changes(versions: DataFrame) -> DataFrame:
    """When which loyalty segment begins to hold for each ``customer``: ``since`` seconds and ``loyalty_segment``.

    Of several versions valid at a time the one that began last counts, ties the
    later file and line; where none is valid the segment is NULL. One customer's
    versions are compared in one task.
    """
    version = F.struct("valid_from", "file_name", "line_number", "valid_to", "loyalty_segment")
    by_customer = versions.where("valid_from is not null").groupBy("customer").agg(F.collect_list(version).alias("versions"))
    times = F.array_distinct(F.array_compact(F.concat("versions.valid_from", "versions.valid_to")))
    moments = by_customer.select("customer", "versions", F.explode(times).alias("since"))
    valid = F.filter("versions", lambda v: (v["valid_from"] <= F.col("since")) & F.coalesce(v["valid_to"] > F.col("since"), F.lit(True)))
    return moments.select("customer", "since", F.array_max(valid)["loyalty_segment"].alias("loyalty_segment"))


def sales_by_loyalty_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, quantity and sales per UTC day, the segment the customer had when ordering, and currency.

    Sales sum prices without multiplying by quantity, as the retail dashboard does.
    """
    customer = F.struct(F.col("customer_id").cast("string").alias("id"), F.col("customer_name").alias("name")).alias("customer")
    changes = segment_changes(customers.typed_load(spark, data_dir).select("*", customer))
    seconds = F.when(F.col("order_datetime").rlike("^[0-9]+$"), F.col("order_datetime").try_cast("long"))
    orders = tables.load(spark, data_dir, "sales_orders").where("order_number is not null").select(
        customer, seconds.alias("ordered_at"), "ordered_products")
    placed = last_touches(orders, changes, "customer", "ordered_at", "since", [], "loyalty_segment", "loyalty_segment", DAY_MICROS // 10**6)

    def total(curr: Column, field: str) -> Column:
        values = F.transform(F.filter("ordered_products", lambda p: p["curr"].eqNullSafe(curr) & p[field].isNotNull()), lambda p: p[field])
        return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0).cast("long"), lambda x, y: x + y)).alias(field)

    # One row per order and currency, so that orders are counted once.
    sums = F.transform(F.array_distinct("ordered_products.curr"), lambda c: F.struct(c.alias("curr"), total(c, "qty"), total(c, "price")))
    day = F.to_date(F.timestamp_seconds("ordered_at")).alias("order_date")
    return placed.select(day, "loyalty_segment", F.inline(sums)).groupBy("order_date", "loyalty_segment", "curr").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("qty").alias("quantity"), F.sum("price").alias("sales"))


# Reference SQL (DuckDB) over the input tables registered as views by name.
REVENUE_BY_TRAFFIC_SOURCE_SQL = f"""
WITH events AS ({clickstream.BRONZE_EVENTS_SQL}),
o AS (SELECT DISTINCT order_id, email, nullif(transaction_timestamp, 0) AS ordered_at, purchase_revenue_in_usd AS usd FROM purchases),
users AS (SELECT DISTINCT email, user_id FROM app_users WHERE user_id IS NOT NULL),
touch AS (
  SELECT order_id, ordered_at, usd, traffic_source
  FROM o LEFT JOIN (SELECT email, e.* FROM users JOIN events e USING (user_id)) t
    ON o.email = t.email AND t.event_timestamp <= o.ordered_at
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY t.event_timestamp DESC NULLS LAST, t.topic DESC, t."partition" DESC,
                                                            t."offset" DESC) = 1
)
SELECT CAST(make_timestamp(ordered_at) AS DATE) AS order_date, traffic_source, count(*) AS orders, sum(usd) AS revenue_usd
FROM touch GROUP BY ALL
"""
