"""A/B tests of the shop: assigning users to an experiment once and for all, and judging its outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.functions import sql_functions
from tidewater.plans import clickstream
from tidewater.session import checkpoint_root

#: Two-sided test at the 5% level.
CRITICAL_Z = 1.96


def assign(users: DataFrame, store: tables.VersionedTable) -> DataFrame:
    """Draw for the ``user_id`` values that ``store`` does not know yet, store the draws and return those of all ``users``.

    Stored draws are never changed, so a rerun keeps them. NULL ids are left out.
    """
    spark = users.sparkSession
    sql_functions.register_sampling_functions(spark)
    ids = users.where("user_id is not null").select("user_id").distinct()
    new = ids.join(store.read_all(), "user_id", "left_anti") if store.exists() else ids
    # A draw counts once it is stored: until then a task that is run again may draw anew.
    store.commit(new.select("user_id", F.expr("in_experiment()").alias("in_experiment")))
    return store.read_all().join(ids, "user_id", "left_semi")


def experiment_assignment(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every user of the export with whether they take part in the experiment.

    The draws lie in ``store_dir``, by default one folder below the session's
    checkpoint folder, so that all runs share them.
    """
    store = tables.VersionedTable(spark, store_dir or f"{checkpoint_root(spark)}/tidewater/experiment-assignment")
    return assign(tables.load(spark, data_dir, "app_users"), store)


def conversion_test(users: DataFrame, arm: str, converted: str) -> DataFrame:
    """Conversion per arm ``A`` and ``B``, and whether the rates differ, from one row per user.

    A pooled test of two proportions. ``z_score`` and ``significant`` are NULL if an
    arm has no users or the pooled rate is 0 or 1. Arms without users have no row.
    """
    arms = users.groupBy(F.col(arm).alias("arm")).agg(F.count(F.lit(1)).alias("users"), F.count_if(converted).alias("buyers"))
    of = lambda name, column: F.sum(F.when(F.col("arm") == name, F.col(column)))
    both = arms.agg(of("A", "users").alias("n_a"), of("A", "buyers").alias("x_a"), of("B", "users").alias("n_b"),
                    of("B", "buyers").alias("x_b"))
    pooled = (F.col("x_a") + F.col("x_b")) / (F.col("n_a") + F.col("n_b"))
    spread = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n_a") + 1 / F.col("n_b")))
    z = F.when((pooled > 0) & (pooled < 1), (F.col("x_b") / F.col("n_b") - F.col("x_a") / F.col("n_a")) / spread)
    z_score = both.select(z.alias("z")).scalar()
    return arms.select("arm", "users", "buyers", (F.col("buyers") / F.col("users")).alias("conversion_rate"),
                       z_score.alias("z_score"), (F.abs(z_score) > CRITICAL_Z).alias("significant"))


def clickstream_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of the shop's users by arm; users whose id ends in an odd digit see experience B."""
    events = clickstream.bronze(spark, data_dir, ["user_id", "event_name"]).where("user_id is not null")
    buyer = F.coalesce(F.max(F.col("event_name") == "purchase"), F.lit(False)).alias("buyer")
    arm = F.when(F.right("user_id", F.lit(1)).isin("1", "3", "5", "7", "9"), "B").otherwise("A").alias("arm")
    return conversion_test(events.groupBy("user_id").agg(buyer).select(arm, "buyer"), "arm", "buyer")


# Reference SQL (DuckDB) over the input tables registered as views by name.
CLICKSTREAM_AB_TEST_SQL = f"""
WITH u AS (
  SELECT user_id, right(user_id, 1) IN ('1', '3', '5', '7', '9') AS b, coalesce(bool_or(event_name = 'purchase'), false) AS buyer
  FROM ({clickstream.BRONZE_EVENTS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id
), t AS (
  SELECT count_if(NOT b) AS na, count_if(b) AS nb, count_if(buyer AND NOT b) AS xa, count_if(buyer AND b) AS xb,
         count_if(buyer) / count(*) AS p FROM u
), z AS (
  SELECT CASE WHEN na > 0 AND nb > 0 AND p > 0 AND p < 1
              THEN (xb / nb - xa / na) / sqrt(p * (1 - p) * (1 / na + 1 / nb)) END AS z_score FROM t
)
SELECT CASE WHEN b THEN 'B' ELSE 'A' END AS arm, count(*) AS users, CAST(count_if(buyer) AS BIGINT) AS buyers,
       count_if(buyer) / count(*) AS conversion_rate, any_value(z_score) AS z_score, abs(any_value(z_score)) > 1.96 AS significant
FROM u, z GROUP BY b
"""
