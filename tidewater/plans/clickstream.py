"""Click-event jobs over message-bus envelopes: bronze ingest, flattening, pivots and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.operators import reshape
from tidewater.session import work_dir
from tidewater.sources import envelopes as env

TOP_K = 10


def bronze(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct valid events of the envelopes table (not persisted), optionally only some columns."""
    return env.events(tables.load(spark, data_dir, "envelopes"), columns)


def ingest_bronze(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode and parse envelopes into a bronze events table plus a quarantine table, in one pass.

    Valid messages keep their parsed columns and invalid ones their raw value;
    one deduplicated write partitioned by validity produces both tables as the
    folders ``is_valid=true`` (bronze) and ``is_valid=false`` (quarantine) under
    ``out_dir`` (a fresh work folder by default). The bronze table is returned.
    """
    out_dir = out_dir or work_dir(spark, "clickstream_bronze")
    raw = tables.load(spark, data_dir, "envelopes").select(*env.ENVELOPE_SCHEMA.fieldNames())
    decoded = env.decode(raw)
    parsed = decoded.select(
        "topic", "partition", "offset", "key", "arrival_time", "is_valid",
        F.when(~F.col("is_valid"), F.col("value")).alias("value"),
        F.from_json(F.when(F.col("is_valid"), F.col("value_text")), env.EVENT_SCHEMA).alias("e"))
    fields = [F.col(f"e.{p[0]}") if len(p) == 1 else F.col(f"e.{p[0]}.{p[1]}")
              for p in (env.event_path(c) for c in env.BRONZE_COLUMNS[5:])]
    rows = parsed.select("topic", "partition", "offset", "key", "arrival_time",
                         *[f.alias(c) for f, c in zip(fields, env.BRONZE_COLUMNS[5:])], "value", "is_valid")
    env.distinct_messages(rows).write.mode("errorifexists").partitionBy("is_valid").parquet(out_dir)
    return spark.read.parquet(f"{out_dir}/is_valid=true").select(*env.BRONZE_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Invalid messages written by ``ingest_bronze``: coordinates, arrival time and raw value."""
    path = f"{out_dir}/is_valid=false"
    if not tables.path_exists(spark, path):
        return spark.createDataFrame([], "topic string, partition int, offset bigint, arrival_time timestamp, "
                                         "value binary")
    return spark.read.parquet(path).select("topic", "partition", "offset", "arrival_time", "value")


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events flattened: one row per (message, item), or one row for a message without items.

    ``ecommerce``, ``geo`` and ``items`` start as the nested objects of the message.
    """
    flat = [c for c in env.BRONZE_COLUMNS if len(env.event_path(c)) == 1 and c != "items"]
    return reshape.flatten(bronze(spark, data_dir, [*flat, "ecommerce", "geo", "items"]))


def purchases_by_json_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase messages picked from the raw JSON text by path, without a full parse."""
    decoded = env.decode(tables.load(spark, data_dir, "envelopes"))
    picked = F.json_tuple("value_text", "event_name", "user_id", "geo", "ecommerce")
    fields = decoded.filter("is_valid").select(
        "topic", "partition", "offset", picked.alias("event_name", "user_id", "geo", "ecommerce"))
    purchases = fields.filter(F.col("event_name") == "purchase").select(
        "topic", "partition", "offset", "user_id",
        F.get_json_object("geo", "$.state").alias("state"),
        F.get_json_object("ecommerce", "$.purchase_revenue_in_usd").try_cast("double").alias("revenue"),
    )
    return env.distinct_messages(purchases)


def parse_with_sample_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid event with a schema inferred from one sample message.

    The sample is the first valid purchase message carrying items (falling back
    to the first valid message), so the inferred schema covers nested items.
    Inferred struct fields come out sorted by name.
    """
    decoded = env.decode(tables.load(spark, data_dir, "envelopes")).filter("is_valid")
    rich = F.col("value_text").contains('"items":[{')
    sample_row = (decoded.select("value_text", "topic", "partition", "offset")
                  .orderBy(F.when(rich, 0).otherwise(1), "topic", "partition", "offset")
                  .limit(1).collect())
    if not sample_row:
        return decoded.select("topic", "partition", "offset")
    schema = F.schema_of_json(F.lit(sample_row[0][0]))
    parsed = decoded.select("topic", "partition", "offset",
                            F.from_json("value_text", schema).alias("event")).select(
        "topic", "partition", "offset", "event.*")
    return env.distinct_messages(parsed)


def event_counts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the number of events of each of the 23 event names (NULL when none)."""
    events = bronze(spark, data_dir, ["user_id", "event_name"]).filter(F.col("user_id").isNotNull())
    return reshape.pivot_count(events, ["user_id"], "event_name", env.EVENT_NAMES)


def top_revenue_events(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k purchase events with the highest revenue, ranked 1..k.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by a merge of
    k rows per partition; only the final k rows are ranked.
    """
    top = (bronze(spark, data_dir, ["user_id", "purchase_revenue_in_usd"])
           .filter(F.col("purchase_revenue_in_usd").isNotNull())
           .select("topic", "partition", "offset", "user_id", "purchase_revenue_in_usd")
           .orderBy(F.desc("purchase_revenue_in_usd"), "topic", "partition", "offset")
           .limit(k))
    from pyspark.sql.window import Window
    order = Window.orderBy(F.desc("purchase_revenue_in_usd"), "topic", "partition", "offset")
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "topic", "partition", "offset", "user_id", "purchase_revenue_in_usd")


def user_event_cart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the sorted sets of event names seen and of item ids ever in their cart.

    Events and cart items become (user, kind, value) rows first so one grouped
    aggregate builds both sets; ``collect_set`` combines map-side, so a busy
    user's rows are reduced before the shuffle.
    """
    events = bronze(spark, data_dir, ["user_id", "event_name", "items"]).filter(F.col("user_id").isNotNull())
    name = F.struct(F.lit("event").alias("kind"), F.col("event_name").alias("value"))
    items = F.transform("items.item_id", lambda i: F.struct(F.lit("item").alias("kind"), i.alias("value")))
    both = events.select("user_id", F.inline(F.concat(F.array(name), F.coalesce(items, F.array()))))
    return both.groupBy("user_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("kind") == "event", F.col("value")))).alias("event_history"),
        F.array_sort(F.collect_set(F.when(F.col("kind") == "item", F.col("value")))).alias("cart_history"),
    )


def daily_active_users_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per UTC day of event time.

    Uses mergeable HLL sketches (relative error about 0.8% at lg_config_k=14;
    exact list mode for small days), so partial sketches combine map-side and
    could be stored per day and re-merged for longer ranges.
    """
    events = bronze(spark, data_dir, ["user_id", "event_timestamp"]).filter(F.col("user_id").isNotNull())
    day = F.to_date(F.timestamp_micros("event_timestamp")).alias("event_date")
    return (events.groupBy(day)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("approx_users")))


def geo_json_tuple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's geo object as JSON text (NULL members omitted), with its keys read back."""
    b = bronze(spark, data_dir, ["city", "state"])
    geo_json = F.when(F.col("city").isNull() & F.col("state").isNull(), F.lit(None).cast("string")) \
        .otherwise(F.to_json(F.struct("city", "state")))
    with_json = b.select("topic", "partition", "offset", geo_json.alias("geo_json"))
    return with_json.select("topic", "partition", "offset", "geo_json",
                            F.json_tuple("geo_json", "city", "state").alias("city", "state"))


def preview_with_count(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any n envelope rows, each carrying the table's total row count."""
    raw = tables.load(spark, data_dir, "envelopes")
    total = raw.select(F.count(F.lit(1))).scalar()
    return raw.limit(n).withColumn("total_rows", total)


# Reference SQL (DuckDB) over the input tables registered as views by name.
_DISTINCT_VALID_EVENTS_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", any_value(value) AS value
  FROM envelopes GROUP BY topic, "partition", "offset"
), d AS (SELECT topic, "partition", "offset", TRY(decode(value)) AS raw FROM m),
t AS (SELECT topic, "partition", "offset", CASE WHEN TRY(json_type(raw)) = 'OBJECT' THEN raw END AS txt FROM d),
ev AS (
  SELECT topic, "partition", "offset", txt,
         txt->>'$.user_id' AS user_id, txt->>'$.event_name' AS event_name,
         TRY_CAST(txt->>'$.ecommerce.purchase_revenue_in_usd' AS DOUBLE) AS revenue,
         TRY_CAST(txt->>'$.event_timestamp' AS BIGINT) AS event_timestamp
  FROM t WHERE txt IS NOT NULL
)
"""

EVENT_COUNTS_BY_USER_SQL = _DISTINCT_VALID_EVENTS_SQL + "SELECT user_id, " + ", ".join(
    f"CAST(NULLIF(count_if(event_name = '{n}'), 0) AS BIGINT) AS {n}" for n in env.EVENT_NAMES
) + " FROM ev WHERE user_id IS NOT NULL GROUP BY user_id"

TOP_REVENUE_EVENTS_SQL = _DISTINCT_VALID_EVENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, topic, "partition", "offset") AS INTEGER) AS rank,
       topic, "partition", "offset", user_id, revenue AS purchase_revenue_in_usd
FROM ev WHERE revenue IS NOT NULL
QUALIFY rank <= 10
"""

PURCHASES_BY_JSON_PATH_SQL = _DISTINCT_VALID_EVENTS_SQL + """
SELECT topic, "partition", "offset", user_id, txt->>'$.geo.state' AS state, revenue
FROM ev WHERE event_name = 'purchase'
"""

USER_EVENT_CART_HISTORY_SQL = _DISTINCT_VALID_EVENTS_SQL + """
, it AS (
  SELECT user_id, unnest(from_json(txt->'$.items', '["JSON"]'))->>'$.item_id' AS item_id
  FROM ev WHERE user_id IS NOT NULL
), names AS (
  SELECT user_id, list_sort(list_distinct(list(event_name))) AS h FROM ev
  WHERE user_id IS NOT NULL AND event_name IS NOT NULL GROUP BY user_id
), carts AS (
  SELECT user_id, list_sort(list_distinct(list(item_id))) AS h FROM it WHERE item_id IS NOT NULL GROUP BY user_id
)
SELECT u.user_id, coalesce(names.h, []) AS event_history, coalesce(carts.h, []) AS cart_history
FROM (SELECT DISTINCT user_id FROM ev WHERE user_id IS NOT NULL) u
LEFT JOIN names USING (user_id) LEFT JOIN carts USING (user_id)
"""

EXACT_DAILY_USERS_SQL = _DISTINCT_VALID_EVENTS_SQL + """
SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS event_date, count(DISTINCT user_id) AS approx_users
FROM ev WHERE user_id IS NOT NULL GROUP BY 1
"""

_ITEMS_TYPE = ('[{"coupon":"VARCHAR","item_id":"VARCHAR","item_name":"VARCHAR","item_revenue_in_usd":"DOUBLE",'
               '"price_in_usd":"DOUBLE","quantity":"BIGINT"}]')

_BRONZE_SELECT = f"""
  SELECT topic, "partition", "offset", TRY(decode(key)) AS key, make_timestamp(ts_ms * 1000) AT TIME ZONE 'UTC' AS arrival_time,
         txt->>'$.user_id' AS user_id, txt->>'$.device' AS device, txt->>'$.event_name' AS event_name,
         TRY_CAST(txt->>'$.event_timestamp' AS BIGINT) AS event_timestamp,
         TRY_CAST(txt->>'$.event_previous_timestamp' AS BIGINT) AS event_previous_timestamp,
         TRY_CAST(txt->>'$.user_first_touch_timestamp' AS BIGINT) AS user_first_touch_timestamp,
         txt->>'$.traffic_source' AS traffic_source, txt->>'$.geo.city' AS city, txt->>'$.geo.state' AS state,
         TRY_CAST(txt->>'$.ecommerce.purchase_revenue_in_usd' AS DOUBLE) AS purchase_revenue_in_usd,
         TRY_CAST(txt->>'$.ecommerce.total_item_quantity' AS BIGINT) AS total_item_quantity,
         TRY_CAST(txt->>'$.ecommerce.unique_items' AS BIGINT) AS unique_items,
         from_json(txt->'$.items', '{_ITEMS_TYPE}') AS items
"""

BRONZE_EVENTS_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", any_value(key) AS key, any_value("timestamp") AS ts_ms,
         any_value(value) AS value
  FROM envelopes GROUP BY topic, "partition", "offset"
), d AS (SELECT *, TRY(decode(value)) AS raw FROM m),
t AS (SELECT *, CASE WHEN TRY(json_type(raw)) = 'OBJECT' THEN raw END AS txt FROM d)
""" + _BRONZE_SELECT + " FROM t WHERE txt IS NOT NULL"

FLATTENED_EVENTS_SQL = f"""
WITH b AS (
  SELECT * EXCLUDE (city, state, purchase_revenue_in_usd, total_item_quantity, unique_items, items),
         purchase_revenue_in_usd AS ecommerce_purchase_revenue_in_usd, total_item_quantity AS ecommerce_total_item_quantity,
         unique_items AS ecommerce_unique_items, city AS geo_city, state AS geo_state, items
  FROM ({BRONZE_EVENTS_SQL})
),
x AS (SELECT b.* EXCLUDE (items), unnest(items) AS it FROM b WHERE len(items) > 0)
SELECT x.* EXCLUDE (it), it.coupon AS items_coupon, it.item_id AS items_item_id, it.item_name AS items_item_name,
       it.item_revenue_in_usd AS items_item_revenue_in_usd, it.price_in_usd AS items_price_in_usd,
       it.quantity AS items_quantity FROM x
UNION ALL
SELECT b.* EXCLUDE (items), NULL, NULL, NULL, NULL, NULL, NULL FROM b WHERE items IS NULL OR len(items) = 0
"""

GEO_JSON_SQL = f"""
WITH b AS ({BRONZE_EVENTS_SQL}),
g AS (SELECT topic, "partition", "offset", city, state,
        CASE WHEN city IS NULL AND state IS NULL THEN NULL ELSE
          '{{' || concat_ws(',', CASE WHEN city IS NOT NULL THEN '"city":' || to_json(city) END,
                                 CASE WHEN state IS NOT NULL THEN '"state":' || to_json(state) END) || '}}' END
        AS geo_json FROM b)
SELECT topic, "partition", "offset", geo_json, city, state FROM g
"""
