"""Retail order pipeline: sales orders enriched with customers, then per-city product totals."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.operators import quality
from tidewater.plans import customers
from tidewater.session import work_dir

GOLD_CITY = "Los Angeles"


def rules() -> dict:
    return {"valid_order_number": F.col("order_number").isNotNull()}


def sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "sales_orders")


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every customer, keyed by the decimal text of its id."""
    latest = customers.latest_customers(customers.typed_load(spark, data_dir))
    return latest.select(F.col("customer_id").cast("string").alias("customer_id"), "customer_name",
                         "state", "city")


def order_datetime(seconds_text) -> F.Column:
    return F.timestamp_seconds(seconds_text.try_cast("bigint"))


def enrich(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Orders left-joined to customers on id and exact name; unmatched orders keep NULL attributes."""
    return orders.join(lookup, ["customer_id", "customer_name"], "left")


def to_silver(orders: DataFrame, lookup: DataFrame) -> quality.Checked:
    """Enriched orders without NULL order numbers (dropped rows counted), with an order date."""
    dated = orders.withColumn("order_date", F.to_date(order_datetime(F.col("order_datetime"))))
    checked = quality.expect_drop(dated, rules())
    return replace(checked, rows=enrich(checked.rows, lookup))


def to_gold(silver: DataFrame, city: str) -> DataFrame:
    """For one city: one row per product element, totalled by date, customer and currency.

    ``sales`` sums price without multiplying by quantity, as the retail
    dashboard defines it.
    """
    products = (silver.filter(F.col("city") == city)
                .select("city", "order_date", "customer_id", "customer_name",
                        F.explode("ordered_products").alias("p")))
    return products.groupBy("order_date", "city", "customer_id", "customer_name", F.col("p.curr").alias("curr")).agg(
        F.sum("p.price").alias("sales"), F.sum("p.qty").alias("quantity"),
        F.count("p.id").alias("product_count"),
    ).select("city", "order_date", "customer_id", "customer_name", "curr", "sales", "quantity", "product_count")


def medallion(spark: SparkSession, data_dir: str, city: str = GOLD_CITY) -> DataFrame:
    """Bronze orders, silver enriched orders (NULL order numbers dropped and counted), gold city totals."""
    root = work_dir(spark, "retail_orders")
    sales_orders(spark, data_dir).write.parquet(f"{root}/bronze")
    checked = to_silver(spark.read.parquet(f"{root}/bronze"), customer_lookup(spark, data_dir))
    checked.rows.write.parquet(f"{root}/silver")
    silver = spark.read.parquet(f"{root}/silver")
    quality.log_flow_progress(spark, f"{root}/_event_log", "retail_orders", "sales_orders_cleaned", root,
                              silver.select(F.count(F.lit(1))).first()[0], checked)
    to_gold(silver, city).write.parquet(f"{root}/gold")
    return spark.read.parquet(f"{root}/gold")
