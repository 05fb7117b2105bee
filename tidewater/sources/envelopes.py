"""Message-bus envelopes of website click events.

An envelope carries a binary key (user id bytes) and a binary JSON value with
its coordinates (topic, partition, offset) and arrival time in milliseconds.
``(topic, partition, offset)`` identifies a message; repeated deliveries are
identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_KEY = ["topic", "partition", "offset"]

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

ITEM_SCHEMA = T.StructType([
    T.StructField("coupon", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_revenue_in_usd", T.DoubleType()),
    T.StructField("price_in_usd", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
])

# Declared schema of one click event; event times are epoch microseconds.
EVENT_SCHEMA = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("ecommerce", T.StructType([
        T.StructField("purchase_revenue_in_usd", T.DoubleType()),
        T.StructField("total_item_quantity", T.LongType()),
        T.StructField("unique_items", T.LongType()),
    ])),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_previous_timestamp", T.LongType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("geo", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
    ])),
    T.StructField("items", T.ArrayType(ITEM_SCHEMA)),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("user_first_touch_timestamp", T.LongType()),
    T.StructField("user_id", T.StringType()),
])

# The 23 event names of the shop's site, in the order dashboards list them.
EVENT_NAMES = [
    "home", "search", "browse", "product_view", "add_to_cart", "remove_from_cart", "cart_view",
    "checkout_start", "shipping_info", "payment_info", "purchase", "review", "wishlist_add", "login",
    "logout", "signup", "promo_view", "store_locator", "faq", "contact", "newsletter", "share",
    "return_request",
]

BRONZE_COLUMNS = [
    "topic", "partition", "offset", "key", "arrival_time", "user_id", "device", "event_name",
    "event_timestamp", "event_previous_timestamp", "user_first_touch_timestamp", "traffic_source",
    "city", "state", "purchase_revenue_in_usd", "total_item_quantity", "unique_items", "items",
]


def value_text(value: Column) -> Column:
    """Binary JSON value as text."""
    return value.cast("string")


def is_valid_message(text: Column) -> Column:
    """True when the text is valid UTF-8 holding exactly one JSON object.

    Spark's JSON functions ignore whatever follows the first value. The text is
    therefore also read inside an array and inside an object: anything after
    the value breaks one of the two or adds an element.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"m":'), text, F.lit("}")))) == 1
    return F.coalesce(
        F.is_valid_utf8(text) & text.rlike(r"^[ \t\r\n]*+\{") & in_array & in_object,
        F.lit(False),
    )


def decode(envelopes: DataFrame) -> DataFrame:
    """Decode key and value to text and flag valid messages."""
    return envelopes.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.timestamp_millis("timestamp").alias("arrival_time"),
        "timestamp",
        "value",
        value_text(F.col("value")).alias("value_text"),
    ).withColumn("is_valid", is_valid_message(F.col("value_text")))


def parse_events(decoded: DataFrame) -> DataFrame:
    """Parse valid decoded messages with the declared event schema into bronze columns."""
    ev = F.from_json("value_text", EVENT_SCHEMA)
    return decoded.filter("is_valid").select(
        "topic", "partition", "offset", "key", "arrival_time",
        ev.alias("e"),
    ).select(
        "topic", "partition", "offset", "key", "arrival_time",
        "e.user_id", "e.device", "e.event_name", "e.event_timestamp", "e.event_previous_timestamp",
        "e.user_first_touch_timestamp", "e.traffic_source",
        F.col("e.geo.city").alias("city"), F.col("e.geo.state").alias("state"),
        F.col("e.ecommerce.purchase_revenue_in_usd").alias("purchase_revenue_in_usd"),
        F.col("e.ecommerce.total_item_quantity").alias("total_item_quantity"),
        F.col("e.ecommerce.unique_items").alias("unique_items"),
        F.col("e.items").alias("items"),
    )


# Where each event column lives in the parsed message.
_EVENT_PATHS = {
    "user_id": ("user_id",), "device": ("device",), "event_name": ("event_name",),
    "event_timestamp": ("event_timestamp",), "event_previous_timestamp": ("event_previous_timestamp",),
    "user_first_touch_timestamp": ("user_first_touch_timestamp",), "traffic_source": ("traffic_source",),
    "city": ("geo", "city"), "state": ("geo", "state"),
    "purchase_revenue_in_usd": ("ecommerce", "purchase_revenue_in_usd"),
    "total_item_quantity": ("ecommerce", "total_item_quantity"),
    "unique_items": ("ecommerce", "unique_items"), "items": ("items",),
    "geo": ("geo",), "ecommerce": ("ecommerce",),
}
_ENVELOPE_COLUMNS = ["topic", "partition", "offset", "key", "arrival_time"]


def event_path(column: str) -> tuple[str, ...]:
    """Path of an event column inside the parsed message; envelope columns stand for themselves."""
    return _EVENT_PATHS.get(column, (column,))


def events(envelopes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct valid messages with only the requested bronze columns, parsing only the fields they need.

    The message coordinates are always included. Parsing happens before the
    deduplicating shuffle (copies of a message are identical), so only the
    requested fields travel, never the raw JSON payload.
    """
    columns = list(columns or BRONZE_COLUMNS)
    wanted = [c for c in columns if c not in MESSAGE_KEY]
    tops = {(_EVENT_PATHS[c][0]) for c in wanted if c in _EVENT_PATHS}
    schema = T.StructType([f for f in EVENT_SCHEMA.fields if f.name in tops])
    decoded = decode(envelopes).filter("is_valid")
    parsed = decoded.select(*MESSAGE_KEY, *[c for c in wanted if c in _ENVELOPE_COLUMNS],
                            F.from_json("value_text", schema).alias("__e"))
    out = []
    for c in wanted:
        if c in _ENVELOPE_COLUMNS:
            out.append(F.col(c))
        else:
            path = _EVENT_PATHS[c]
            expr = F.col("__e")
            for part in path:
                expr = expr[part]
            out.append(expr.alias(c))
    return distinct_messages(parsed.select(*MESSAGE_KEY, *out))


def distinct_messages(envelopes: DataFrame) -> DataFrame:
    """One row per message: repeated deliveries are identical rows, so whole rows are compared.

    That plans as a hash aggregation, where keeping the first row of each key would sort.
    """
    return envelopes.distinct()


def bronze_events(envelopes: DataFrame) -> DataFrame:
    """Distinct valid messages parsed into the bronze event columns.

    Copies of a message are identical, so parsing before deduplicating gives
    the same rows; deduplicating last lets column pruning keep the raw JSON
    payload out of the shuffle when a job reads only a few fields.
    """
    return events(envelopes, BRONZE_COLUMNS)


def quarantine(envelopes: DataFrame) -> DataFrame:
    """Distinct messages whose value is NULL or not one valid JSON object, with coordinates and raw value."""
    return distinct_messages(decode(envelopes).filter(~F.col("is_valid"))
                             .select("topic", "partition", "offset", "arrival_time", "value"))
