"""Rules of single jobs on hand-worked rows, all made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tidewater.operators import sequences
from tidewater.plans import catalog, clickstream, sales

ENVELOPE = "key binary, offset long, partition int, timestamp long, topic string, value binary"
ORDER = "order_id long, email string, transaction_timestamp long, purchase_revenue_in_usd double, items array<struct<item_id:string,quantity:long>>"


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_flattened_events_name_parent_and_child(spark, tmp_path):
    event = {"user_id": "u", "geo": {"city": "Oslo"}, "ecommerce": {"unique_items": 2}, "items": [{"item_id": "a"}, {"item_id": "a"}]}
    write(spark, tmp_path, "envelopes", [(None, 1, 0, 0, "t", json.dumps(event).encode()), (None, 2, 0, 0, "t", b"{}")], ENVELOPE)
    flat = clickstream.flatten_events(spark, str(tmp_path))
    assert flat.columns == (
        "topic partition offset key arrival_time user_id device event_name event_timestamp event_previous_timestamp "
        "user_first_touch_timestamp traffic_source ecommerce_purchase_revenue_in_usd ecommerce_total_item_quantity "
        "ecommerce_unique_items geo_city geo_state items_coupon items_item_id items_item_name items_item_revenue_in_usd "
        "items_price_in_usd items_quantity").split()
    rows = flat.select("offset", "geo_city", "geo_state", "ecommerce_unique_items", "items_item_id").collect()
    assert sorted(map(tuple, rows)) == [(1, "Oslo", None, 2, "a"), (1, "Oslo", None, 2, "a"), (2, None, None, None, None)]


def test_events_are_parsed_by_the_fields_of_a_sample(spark, tmp_path):
    write(spark, tmp_path, "envelopes", [(None, 1, 0, 0, "t", b'{"a":1}'), (None, 2, 0, 0, "t", b'{"b":"x","items":[{"q":3}]}'),
                                         (None, 3, 0, 0, "t", b'{"b":')], ENVELOPE)
    parsed = clickstream.parse_with_sample_schema(spark, str(tmp_path))
    assert sorted((r.offset, r.b, r["items"] and r["items"][0].q) for r in parsed.collect()) == [(1, None, None), (2, "x", 3)]


def test_preview_shows_some_rows_and_counts_all(spark, tmp_path):
    write(spark, tmp_path, "envelopes", [(None, i, 0, 0, "t", None) for i in range(9)], ENVELOPE)
    rows = clickstream.preview_with_count(spark, str(tmp_path), 4).collect()
    assert len({r.offset for r in rows}) == 4 and {r.total_rows for r in rows} == {9}


def test_orders_that_share_an_id_stay_apart(spark, tmp_path):
    items = [("a", 2), ("a", 3), ("b", None)]
    write(spark, tmp_path, "purchases", [(1, "x", 5, 1.0, items), (1, "x", 5, 1.0, items), (1, "y", 5, 1.0, []), (None, "x", 5, 1.0, items),
                                         (None, "z", 5, 1.0, None)], ORDER)
    write(spark, tmp_path, "products", [("a",), ("b",)], "item_id string")
    assert sales.orders(spark, str(tmp_path)).count() == 4
    pivot = sales._item_pivot(spark, str(tmp_path), ["order_id", "email"])
    assert {tuple(r) for r in pivot.collect()} == {(1, "x", 5, None), (1, "y", None, None), (None, "x", 5, None), (None, "z", None, None)}


def test_catalogue_objects_hold_what_they_name(spark, tmp_path):
    write(spark, tmp_path, "purchases", [(1, "x", 5, 1500.0, []), (2, None, 5, 1.0, []), (3, "x", 5, 1000.0, [])], ORDER)
    found = {(r.object_name.split(".")[-1].split("_shop")[0], r.object_type): r.num_rows
             for r in catalog.lifecycle_views(spark, str(tmp_path)).collect()}
    # The managed table was replaced by the two large orders; the external one keeps all three.
    assert found == {("order_emails", "managed table"): 3, ("orders_managed", "managed table"): 2, ("orders_external", "external table"): 3,
                     ("big_orders", "view"): 2, ("orders_by_email", "temp view"): 2, ("orders_with_email", "global temp view"): 2}


def test_ranges_split_one_key_whose_values_all_tie(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [("hot", None if i % 2 else 5.0, i) for i in range(4000)] + [(f"k{i}", 1.0, i) for i in range(50)]
    random.Random(2).shuffle(rows)
    order = [F.desc("v"), F.asc("id")]
    split = sequences.in_ranges(spark.createDataFrame(rows, "k string, v double, id long"), ["k", *order])
    numbered = sequences.row_number(split, ["k"], order, F.col("range"), "n")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    hot = sorted(((r.n, r.v, r.id) for r in numbered.collect() if r.k == "hot"))
    assert [i for _, _, i in hot] == [*range(0, 4000, 2), *range(1, 4000, 2)] and [n for n, *_ in hot] == list(range(1, 4001))
    largest = split.where("k = 'hot'").groupBy("range").count().agg(F.max("count")).first()[0]
    assert largest < 1500
