"""Order jobs over the purchases table: item lookups, pivots, array flags and folds, joins to users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.operators import reshape
from tidewater.plans import clickstream

# The shop's catalogue item ids in their published order (pivot column order).
CATALOGUE_ITEM_IDS = ["MAT-PLUSH-K", "MAT-PLUSH-Q", "MAT-FIRM-K", "MAT-FIRM-Q", "MAT-FIRM-T", "PIL-DOWN-S",
                      "PIL-DOWN-K", "PIL-FOAM-S", "TOP-GEL-Q", "TOP-GEL-K", "SHT-LINEN-Q", "BLK-WOOL-K"]
ORDER_COLUMNS = ["order_id", "transaction_timestamp", "total_item_quantity",
                 "purchase_revenue_in_usd", "unique_items"]


def orders(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct orders, whole or with only some ``columns``, ``order_id`` among them.

    Repeated rows are dropped by comparing all columns read, which plans as a
    hash aggregation and keeps different orders apart that share an id or lack one.
    """
    purchases = tables.load(spark, data_dir, "purchases")
    return (purchases.select(*columns) if columns else purchases).distinct()


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "products")


def catalogue_item_ids(spark: SparkSession, data_dir: str) -> list[str]:
    """Catalogue item ids, which name the pivot columns.

    Known ids keep the catalogue's published order; any other id follows, sorted.
    """
    rows = catalogue(spark, data_dir).select("item_id").distinct().collect()
    ids = {r[0] for r in rows if r[0] is not None}
    known = [i for i in CATALOGUE_ITEM_IDS if i in ids]
    return known + sorted(ids - set(known))


def items_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchased item that matches the catalogue, with its name, category and price."""
    items = orders(spark, data_dir, ["order_id", "email", "items"]).select("order_id", "email", F.explode("items").alias("item")).select(
        "order_id", "email", "item.item_id", "item.quantity", "item.item_revenue_in_usd")
    return items.join(catalogue(spark, data_dir), "item_id").select(
        "order_id", "email", "item_id", "quantity", "item_revenue_in_usd", "name", "category", "price")


def _item_pivot(spark: SparkSession, data_dir: str, keep: list[str], condition: str = "true") -> DataFrame:
    """Distinct orders with one column per catalogue item: the sum of its quantities, NULL without any.

    Each order sums its own array, so items are not exploded and grouped again.
    """
    def quantity(item_id: str) -> Column:
        own = F.filter("items", lambda i: (i["item_id"] == item_id) & i["quantity"].isNotNull())
        total = F.aggregate(own, F.lit(0).cast("long"), lambda acc, i: acc + i["quantity"])
        return F.when(F.size(own) > 0, total).alias(item_id)

    purchases = tables.load(spark, data_dir, "purchases").where(condition)
    return purchases.select(*keep, *[quantity(i) for i in catalogue_item_ids(spark, data_dir)]).distinct()


def item_quantity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per order, one column per catalogue item (NULL when the order has none)."""
    return _item_pivot(spark, data_dir, ["order_id"])


def clickpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order joined to its user's event counts, with item quantities pivoted.

    Order users come from exact email matches in the user export (an email of
    two users gives two rows); users without events are dropped.
    """
    pivot = _item_pivot(spark, data_dir, ORDER_COLUMNS + ["email"], "email is not null")
    emails = (tables.load(spark, data_dir, "app_users")
              .filter(F.col("email").isNotNull() & F.col("user_id").isNotNull())
              .select("email", "user_id").distinct())
    with_users = pivot.join(emails, "email").drop("email")
    counts = clickstream.event_counts_by_user(spark, data_dir)
    item_cols = [c for c in pivot.columns if c not in ORDER_COLUMNS + ["email"]]
    out = with_users.join(counts, "user_id")
    return out.select("user_id", *ORDER_COLUMNS, *item_cols,
                      *[c for c in counts.columns if c != "user_id"])


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue, units and orders per UTC day and catalogue category (unknown items under NULL)."""
    items = orders(spark, data_dir, ["order_id", "transaction_timestamp", "items"]).select(
        "order_id", F.to_date(F.timestamp_micros("transaction_timestamp")).alias("order_date"),
        F.explode("items").alias("i"))
    cats = catalogue(spark, data_dir).select("item_id", "category")
    joined = items.join(cats, items["i.item_id"] == cats["item_id"], "left")
    return joined.groupBy("order_date", "category").agg(
        F.sum("i.item_revenue_in_usd").alias("revenue"), F.sum("i.quantity").alias("units"),
        F.count_distinct("order_id").alias("orders"))


def _any_item(suffix_col: str, suffix: str):
    return F.exists("items", lambda x: F.coalesce(x[suffix_col].endswith(suffix), F.lit(False)))


def flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders holding a mattress or a pillow (by item name suffix)."""
    return orders(spark, data_dir, ["order_id", "items"]).select(
        "order_id",
        _any_item("item_name", "Mattress").alias("mattress"),
        _any_item("item_name", "Pillow").alias("pillow"),
    )


def flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders hold a mattress and how many a pillow."""
    return flags(spark, data_dir).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("mattress").alias("mattress_orders"),
        F.count_if("pillow").alias("pillow_orders"),
    )


def king_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with king-size items (item id ending in upper-case K), keeping only those items."""
    kept = orders(spark, data_dir, ["order_id", "items"]).select(
        "order_id",
        F.filter("items", lambda x: F.coalesce(x["item_id"].endswith("K"), F.lit(False))).alias("king_items"))
    return kept.filter(F.size("king_items") > 0)


def king_item_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each king-size item in whole cents, truncated toward zero."""
    return king_items(spark, data_dir).select(
        "order_id",
        F.transform("king_items", lambda x: (x["item_revenue_in_usd"] * 100).cast("int")).alias("item_revenues"))


def items_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each order's item revenues into one total and compare with the stated revenue."""
    total = F.aggregate("items", F.lit(0.0),
                        lambda acc, x: acc + F.coalesce(x["item_revenue_in_usd"], F.lit(0.0)))
    return orders(spark, data_dir, ["order_id", "items", "purchase_revenue_in_usd"]).select(
        "order_id", total.alias("items_revenue"),
        F.col("purchase_revenue_in_usd").alias("stated_revenue"),
    ).withColumn("matches", F.abs(F.col("items_revenue") - F.col("stated_revenue")) < 0.005)


def user_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order flagged by whether its email belongs to some user (exact match).

    The true rows are the semi-join and the false rows the anti-join; known
    emails are deduplicated first so an order appears once.
    """
    known = (tables.load(spark, data_dir, "app_users").filter(F.col("email").isNotNull())
             .select("email").distinct().withColumn("has_user", F.lit(True)))
    return (orders(spark, data_dir, ["order_id", "email"])
            .join(known, "email", "left")
            .select("order_id", "email", F.coalesce("has_user", F.lit(False)).alias("has_user")))


def email_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-NULL email in orders or users: number of orders and of user rows (0 when absent)."""
    o = (orders(spark, data_dir, ["order_id", "email"]).filter(F.col("email").isNotNull())
         .groupBy("email").agg(F.count(F.lit(1)).alias("orders")))
    u = (tables.load(spark, data_dir, "app_users").filter(F.col("email").isNotNull())
         .groupBy("email").agg(F.count(F.lit(1)).alias("user_rows")))
    return o.join(u, "email", "full").select(
        "email", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("user_rows", F.lit(0)).alias("user_rows"))


def email_set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union, intersection and difference of order emails (A) and user emails (B).

    One grouped pass tags each email with the sides it occurs on, instead of
    three separate set operations each shuffling both inputs.
    """
    a = orders(spark, data_dir, ["order_id", "email"]).select("email", F.lit(1).alias("in_a"), F.lit(0).alias("in_b"))
    b = tables.load(spark, data_dir, "app_users").select("email", F.lit(0).alias("in_a"), F.lit(1).alias("in_b"))
    sides = (a.unionByName(b).filter(F.col("email").isNotNull())
             .groupBy("email").agg(F.max("in_a").alias("a"), F.max("in_b").alias("b")))
    names = F.array_compact(F.array(
        F.lit("union"),
        F.when((F.col("a") == 1) & (F.col("b") == 1), F.lit("intersect")),
        F.when((F.col("a") == 1) & (F.col("b") == 0), F.lit("except")),
    ))
    return sides.select(F.explode(names).alias("set_name"), "email")



# Reference SQL (DuckDB) over the input tables registered as views by name.
_DISTINCT_ORDERS_SQL = """
WITH o AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_id) = 1)
"""


ITEMS_LOOKUP_SQL = _DISTINCT_ORDERS_SQL + """
, i AS (SELECT order_id, email, unnest(items) AS it FROM o)
SELECT order_id, email, it.item_id, it.quantity, it.item_revenue_in_usd, p.name, p.category, p.price
FROM i JOIN products p ON it.item_id = p.item_id
"""

ITEM_QUANTITY_PIVOT_SQL = _DISTINCT_ORDERS_SQL + """
, i AS (SELECT order_id, unnest(items) AS it FROM o)
SELECT o.order_id, """ + ", ".join(
    f"CAST(sum(i.it.quantity) FILTER (WHERE i.it.item_id = '{v}') AS BIGINT) AS {reshape.column_name_for(v)}"
    for v in CATALOGUE_ITEM_IDS) + """
FROM o LEFT JOIN i USING (order_id) GROUP BY o.order_id
"""

FLAGS_SQL = _DISTINCT_ORDERS_SQL + """
SELECT order_id,
  coalesce(list_bool_or(list_transform(items, lambda x: coalesce(ends_with(x.item_name, 'Mattress'), false))), false) AS mattress,
  coalesce(list_bool_or(list_transform(items, lambda x: coalesce(ends_with(x.item_name, 'Pillow'), false))), false) AS pillow
FROM o
"""

FLAG_TOTALS_SQL = f"""
SELECT count(*) AS orders, CAST(count_if(mattress) AS BIGINT) AS mattress_orders,
       CAST(count_if(pillow) AS BIGINT) AS pillow_orders
FROM ({FLAGS_SQL})
"""

KING_ITEMS_SQL = _DISTINCT_ORDERS_SQL + """
SELECT order_id, king_items FROM (
  SELECT order_id, list_filter(items, lambda x: coalesce(ends_with(x.item_id, 'K'), false)) AS king_items FROM o)
WHERE len(king_items) > 0
"""

KING_ITEM_CENTS_SQL = f"""
SELECT order_id, list_transform(king_items, lambda x: CAST(trunc(x.item_revenue_in_usd * 100) AS INTEGER)) AS item_revenues
FROM ({KING_ITEMS_SQL})
"""

ITEMS_REVENUE_SQL = _DISTINCT_ORDERS_SQL + """
SELECT order_id, coalesce(list_sum(list_transform(items, lambda x: x.item_revenue_in_usd)), 0.0) AS items_revenue,
       purchase_revenue_in_usd AS stated_revenue,
       abs(coalesce(list_sum(list_transform(items, lambda x: x.item_revenue_in_usd)), 0.0) - purchase_revenue_in_usd) < 0.005
         AS matches
FROM o
"""

USER_MATCH_SQL = _DISTINCT_ORDERS_SQL + """
SELECT order_id, email, EXISTS (SELECT 1 FROM app_users u WHERE u.email = o.email) AS has_user FROM o
"""

EMAIL_FULL_OUTER_SQL = _DISTINCT_ORDERS_SQL + """
, a AS (SELECT email, count(*) AS n FROM o WHERE email IS NOT NULL GROUP BY email),
  b AS (SELECT email, count(*) AS n FROM app_users WHERE email IS NOT NULL GROUP BY email)
SELECT coalesce(a.email, b.email) AS email, coalesce(a.n, 0) AS orders, coalesce(b.n, 0) AS user_rows
FROM a FULL OUTER JOIN b ON a.email = b.email
"""

EMAIL_SET_OPERATIONS_SQL = """
WITH a AS (SELECT DISTINCT email FROM purchases WHERE email IS NOT NULL),
     b AS (SELECT DISTINCT email FROM app_users WHERE email IS NOT NULL)
SELECT 'union' AS set_name, email FROM (SELECT email FROM a UNION SELECT email FROM b)
UNION ALL SELECT 'intersect', email FROM (SELECT email FROM a INTERSECT SELECT email FROM b)
UNION ALL SELECT 'except', email FROM (SELECT email FROM a EXCEPT SELECT email FROM b)
"""


CLICKPATHS_SQL = clickstream._DISTINCT_VALID_EVENTS_SQL + """
, counts AS (SELECT user_id, """ + ", ".join(
    f"CAST(NULLIF(count_if(event_name = '{n}'), 0) AS BIGINT) AS {n}" for n in clickstream.env.EVENT_NAMES) + """
  FROM ev WHERE user_id IS NOT NULL GROUP BY user_id),
o AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_id) = 1),
i AS (SELECT order_id, unnest(items) AS it FROM o),
piv AS (SELECT o.order_id, """ + ", ".join(
    f"CAST(sum(i.it.quantity) FILTER (WHERE i.it.item_id = '{v}') AS BIGINT) AS {reshape.column_name_for(v)}"
    for v in CATALOGUE_ITEM_IDS) + """
  FROM o LEFT JOIN i USING (order_id) GROUP BY o.order_id),
u AS (SELECT DISTINCT email, user_id FROM app_users WHERE email IS NOT NULL AND user_id IS NOT NULL)
SELECT u.user_id, o.order_id, o.transaction_timestamp, o.total_item_quantity, o.purchase_revenue_in_usd,
       o.unique_items, """ + ", ".join(f"piv.{reshape.column_name_for(v)}" for v in CATALOGUE_ITEM_IDS) + ", " + \
    ", ".join(f"counts.{n}" for n in clickstream.env.EVENT_NAMES) + """
FROM o JOIN u ON o.email = u.email JOIN piv ON piv.order_id = o.order_id JOIN counts ON counts.user_id = u.user_id
"""

DAILY_CATEGORY_REVENUE_SQL = _DISTINCT_ORDERS_SQL + """
, i AS (SELECT order_id, CAST(make_timestamp(transaction_timestamp) AS DATE) AS order_date, unnest(items) AS it FROM o)
SELECT order_date, p.category, sum(it.item_revenue_in_usd) AS revenue, CAST(sum(it.quantity) AS BIGINT) AS units,
       count(DISTINCT order_id) AS orders
FROM i LEFT JOIN products p ON i.it.item_id = p.item_id GROUP BY 1, 2
"""
