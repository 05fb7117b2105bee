"""Items to recommend to each customer, from what customers with shared purchases bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater import tables
from tidewater.plans import sales
from tidewater.session import work_dir


def recommend(bought: DataFrame, customer: str, item: str, k: int) -> DataFrame:
    """Up to ``k`` items per customer that they lack, by how many customers bought them with the customer's own.

    An item's score sums over the customer's items the number of customers who
    bought both; items with score 0 are left out, ties go to the smaller item.
    Many customers hold the same items, so pairs and scores are worked out once
    per distinct basket and given to its customers at the end.
    """
    baskets = (bought.where(F.col(customer).isNotNull() & F.col(item).isNotNull()).groupBy(F.col(customer).alias("customer"))
               .agg(F.array_sort(F.collect_set(item)).alias("basket")))
    distinct = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("customers"))
    own = distinct.select("basket", "customers", F.explode("basket").alias("own"))
    together = (own.select("own", "customers", F.explode("basket").alias("other")).where("own <> other")
                .groupBy("own", "other").agg(F.sum("customers").alias("together")))
    scores = (own.join(together, "own").where(~F.array_contains("basket", F.col("other")))
              .groupBy("basket", "other").agg(F.sum("together").alias("score")))
    order = Window.partitionBy("basket").orderBy(F.desc("score"), "other")
    ranked = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return baskets.join(ranked, "basket").select(F.col("customer").alias(customer), "rank", F.col("other").alias(item), "score")


def product_recommendations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Write and return up to ``k`` catalogue items per email that it has not bought yet."""
    items = (tables.load(spark, data_dir, "purchases").where("email is not null")
             .select("email", F.explode("items.item_id").alias("item_id")))
    known = items.join(sales.catalogue(spark, data_dir).select("item_id"), "item_id", "left_semi")
    path = work_dir(spark, "recommendations")
    recommend(known, "email", "item_id", k).write.parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) over the input tables registered as views by name.
PRODUCT_RECOMMENDATIONS_SQL = """
WITH b AS (
  SELECT DISTINCT email, i.item_id AS item_id FROM (SELECT email, unnest(items) AS i FROM purchases WHERE email IS NOT NULL)
  WHERE i.item_id IN (SELECT item_id FROM products)
), t AS (SELECT a.item_id AS own, o.item_id AS other, count(*) AS n FROM b a JOIN b o USING (email) GROUP BY ALL),
s AS (
  SELECT b.email, t.other AS item_id, CAST(sum(n) AS BIGINT) AS score FROM b JOIN t ON b.item_id = t.own
  WHERE NOT EXISTS (SELECT 1 FROM b h WHERE h.email = b.email AND h.item_id = t.other) GROUP BY ALL
)
SELECT email, CAST(row_number() OVER (PARTITION BY email ORDER BY score DESC, item_id) AS INTEGER) AS rank, item_id, score
FROM s QUALIFY rank <= 3
"""
