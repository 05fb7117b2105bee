"""Catalog jobs: databases, managed and external tables, views at three scopes, schema listings, SQL functions."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.functions import sql_functions
from tidewater.plans import sales
from tidewater.session import work_dir

SHOP_TABLES = ["envelopes", "purchases", "app_users", "user_updates", "products", "recordings", "patients",
               "customer_files", "sales_orders", "pings", "pipeline_events"]


def schema_listing(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Every top-level column of each table with its 1-based position and Spark type string."""
    rows = []
    for name in names or SHOP_TABLES:
        for pos, field in enumerate(tables.load(spark, data_dir, name).schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, col_name string, data_type string")


def lifecycle_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a database, managed and external tables, replace one, and publish views at three scopes.

    Returns one row per created object with its kind and row count, read
    through the catalog.
    """
    root = work_dir(spark, "lifecycle")
    db = f"shop_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/{db}.db'")
    orders = sales.orders(spark, data_dir, ["order_id", "email", "transaction_timestamp", "purchase_revenue_in_usd"])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.order_emails (order_id BIGINT, email STRING) USING parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.order_emails (order_id BIGINT, email STRING) USING parquet")
    spark.sql(f"INSERT OVERWRITE {db}.order_emails SELECT order_id, email FROM {{o}}", o=orders)
    orders.write.saveAsTable(f"{db}.orders_managed")
    orders.write.option("path", f"{root}/external_orders").saveAsTable(f"{db}.orders_external")
    big = orders.filter(F.col("purchase_revenue_in_usd") >= 1000)
    big.write.mode("overwrite").saveAsTable(f"{db}.orders_managed")
    spark.sql(f"CREATE OR REPLACE VIEW {db}.big_orders AS "
              f"SELECT order_id, email, purchase_revenue_in_usd FROM {db}.orders_managed")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW orders_by_email_{db} AS "
              f"SELECT email, count(*) AS orders FROM {db}.orders_external GROUP BY email")
    spark.sql(f"CREATE OR REPLACE GLOBAL TEMP VIEW orders_with_email_{db} AS "
              f"SELECT * FROM {db}.orders_external WHERE email IS NOT NULL")
    objects = [
        (f"{db}.order_emails", "managed table"),
        (f"{db}.orders_managed", "managed table"),
        (f"{db}.orders_external", "external table"),
        (f"{db}.big_orders", "view"),
        (f"orders_by_email_{db}", "temp view"),
        (f"global_temp.orders_with_email_{db}", "global temp view"),
    ]
    parts = [spark.table(n).select(F.lit(n).alias("object_name"), F.lit(kind).alias("object_type"))
             .groupBy("object_name", "object_type").agg(F.count(F.lit(1)).alias("num_rows"))
             for n, kind in objects]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def database_name(owner: str) -> str:
    """The name of a user's own database: characters other than ASCII letters and digits become underscores."""
    return "shop_" + re.sub(r"[^A-Za-z0-9]", "_", owner)


def describe_database(spark: SparkSession, db: str) -> DataFrame:
    """What the catalogue lists for a database: each relation with its kind and its columns with their types."""
    relations = [t for t in spark.catalog.listTables(db) if not t.isTemporary]
    rows = [(db, t.name, t.tableType, [f"{f.name} {f.dataType.simpleString()}" for f in spark.table(f"{db}.{t.name}").schema])
            for t in relations]
    return spark.createDataFrame(rows, "database_name string, relation_name string, kind string, columns array<string>")


def drop_database(spark: SparkSession, db: str) -> None:
    """Drop a database with everything in it: files of managed tables go, those of external tables stay."""
    managed = [row["location"] for row in _locations(spark, db) if row["kind"] == "MANAGED"]
    external = [row["location"] for row in _locations(spark, db) if row["kind"] == "EXTERNAL"]
    spark.sql(f"DROP DATABASE {db} CASCADE")
    left = [p for p in managed if tables.path_exists(spark, p)]
    lost = [p for p in external if not tables.path_exists(spark, p)]
    if spark.catalog.databaseExists(db) or left or lost:
        raise RuntimeError(f"{db} was not dropped cleanly: managed files left {left}, external files lost {lost}")


def _locations(spark: SparkSession, db: str) -> list[dict[str, str]]:
    """Kind and folder of each table of a database; views have no folder."""
    found = []
    for t in spark.catalog.listTables(db):
        if not t.isTemporary and t.tableType != "VIEW":
            detail = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {db}.{t.name}").collect()}
            found.append({"kind": t.tableType, "location": detail["Location"]})
    return found


def audit_and_drop(spark: SparkSession, data_dir: str, owner: str = "mira.v+lab@post.test") -> DataFrame:
    """Set up a user's database with a managed table, an external table and a view, list it, then drop it.

    The listing is returned. A database of that name which exists already is left alone and raises.
    """
    db, root = database_name(owner), work_dir(spark, "user_database")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/{db}.db'")
    try:
        tables.load(spark, data_dir, "products").write.saveAsTable(f"{db}.products")
        tables.load(spark, data_dir, "patients").write.option("path", f"{root}/patients").saveAsTable(f"{db}.patients")
        spark.sql(f"CREATE VIEW {db}.known_users AS SELECT * FROM parquet.`{data_dir.rstrip('/')}/app_users.parquet` "
                  "WHERE user_id IS NOT NULL")
        return describe_database(spark, db)
    finally:
        drop_database(spark, db)


def product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows with the persistent ``shout`` and ``size_label`` SQL functions applied."""
    sql_functions.register_product_functions(spark)
    for name in ("shout", "size_label"):
        if not sql_functions.describe(spark, name).filter(F.col("function_desc").contains("Usage")).count():
            raise RuntimeError(f"SQL function {name} is not registered")
    return spark.sql("SELECT item_id, shout(name) AS shouted, size_label(item_id) AS size FROM {p}",
                     p=tables.load(spark, data_dir, "products"))


# Reference SQL (DuckDB) over the input tables registered as views by name.
PRODUCT_LABELS_SQL = """
SELECT item_id, upper(name) || '!!!' AS shouted,
       CASE WHEN item_id IS NULL THEN NULL WHEN right(item_id, 1) = 'K' THEN 'king' WHEN right(item_id, 1) = 'Q' THEN 'queen'
            WHEN right(item_id, 1) = 'T' THEN 'twin' WHEN right(item_id, 1) = 'S' THEN 'standard' ELSE 'other' END AS size
FROM products
"""
