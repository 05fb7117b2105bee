"""Streaming jobs that read the input tables directly as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import retail
from tidewater.session import work_dir
from tidewater.streaming import pipelines, runner


def sales_orders_left_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales orders streamed from their table, enriched with customers loaded before the stream starts."""
    root = work_dir(spark, "orders_enriched")
    customers = retail.customer_lookup(spark, data_dir).select("customer_id", "customer_name", "state", "city")
    orders = runner.table_stream(spark, data_dir, "sales_orders", retail.sales_orders(spark, data_dir).schema)
    pipelines.enrich_orders_stream(spark, orders, customers, f"{root}/out", f"{root}/_ck")
    return spark.read.parquet(f"{root}/out")
