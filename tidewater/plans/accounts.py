"""Accounts seen as a whole: which are active, and which belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.plans import clickstream, erasure, sales, users
from tidewater.session import work_dir

STATUS_AS_OF = "2026-03-15 00:00:00"
ACTIVE_DAYS = 14


def activity(events: DataFrame, orders: DataFrame) -> DataFrame:
    """When users clicked and emails ordered: ``user_id`` or ``email``, the other NULL, and the microseconds ``at``."""
    none = F.lit(None).cast("string")
    clicks = events.select("user_id", none.alias("email"), F.col("event_timestamp").alias("at")).where("user_id is not null")
    bought = orders.select(none.alias("user_id"), "email", F.col("transaction_timestamp").alias("at")).where("email is not null")
    return clicks.union(bought).where("at <> 0")


class ActivityStore:
    """The latest activity of every user and email, brought up to date with what is new.

    Activity after the time of a refresh is kept apart until a later refresh
    reaches it, so the result depends on all data seen and on that time, not on
    how the data came in. Times of refreshes must not go back.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = tables.VersionedTable(spark, root)

    def refresh(self, new: DataFrame, as_of: str) -> DataFrame:
        """Store new :func:`activity`, late or not; return the latest one of each user and email up to ``as_of``."""
        rows = new.unionByName(self.table.read()) if self.table.exists() else new
        ahead = F.col("at") > F.unix_micros(F.to_timestamp(F.lit(as_of)))
        # One row for all that has passed, one for each time ahead.
        kept = rows.groupBy("user_id", "email", F.when(ahead, F.col("at")).alias("ahead")).agg(F.max("at").alias("at"))
        self.table.commit(kept.drop("ahead"))
        return self.table.read().where(~ahead)


def status(accounts: DataFrame, latest: DataFrame, as_of: str, days: int = ACTIVE_DAYS) -> DataFrame:
    """``last_active`` and ``status`` of every account: active, inactive for more than ``days``, or unused.

    ``accounts`` pairs user ids with emails; orders count for every account with their email.
    """
    pairs = accounts.where("user_id is not null").select("user_id", "email").distinct()
    by_user = latest.where("user_id is not null").select("user_id", "at")
    by_email = pairs.join(latest.where("email is not null").select("email", "at"), "email").select("user_id", "at")
    seen = pairs.select("user_id", F.lit(None).cast("long").alias("at")).union(
        by_user.join(pairs.select("user_id").distinct(), "user_id", "left_semi")).union(by_email)
    last = seen.groupBy("user_id").agg(F.timestamp_micros(F.max("at")).alias("last_active"))
    recent = F.col("last_active") >= F.to_timestamp(F.lit(as_of)) - F.make_dt_interval(F.lit(days))
    return last.withColumn("status", F.when(recent, "active").when(~recent, "inactive").otherwise("unused"))


def people(profiles: DataFrame) -> DataFrame:
    """``person_id`` of every ``user_id``: the smallest id reachable through shared emails.

    Every round each account takes the smallest id known for any of its emails,
    then the one that this id has taken itself, so even long chains need few
    rounds. Each round is a written table. ``profiles`` pairs ids with emails as
    they are compared.
    """
    spark, root = profiles.sparkSession, work_dir(profiles.sparkSession, "people")
    profiles.where("user_id is not null and email is not null").distinct().write.parquet(f"{root}/pairs")
    pairs = spark.read.parquet(f"{root}/pairs")
    profiles.where("user_id is not null").select("user_id", F.col("user_id").alias("person_id")).distinct().write.parquet(f"{root}/0")
    turn, changed = 0, True
    while changed:
        known = spark.read.parquet(f"{root}/{turn}")
        shared = pairs.join(known, "user_id").groupBy("email").agg(F.min("person_id").alias("shared"))
        least = pairs.join(shared, "email").groupBy("user_id").agg(F.min("shared").alias("least"))
        jump = known.select(F.col("user_id").alias("least"), F.col("person_id").alias("further"))
        turn += 1
        (known.join(least, "user_id", "left").withColumn("least", F.coalesce("least", "person_id")).join(jump, "least")
         .select("user_id", F.least("least", "further").alias("person_id"), (F.least("least", "further") < F.col("person_id")).alias("moved"))
         .write.parquet(f"{root}/{turn}"))
        changed = not spark.read.parquet(f"{root}/{turn}").where("moved").isEmpty()
    return spark.read.parquet(f"{root}/{turn}").select("user_id", "person_id")


def customer_identity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per person: all user ids and emails, and the orders placed with any of the emails."""
    email = F.nullif(erasure.same_email("email"), F.lit("")).alias("email")
    profiles = (users.export(spark, data_dir).select("user_id", email)
                .union(tables.load(spark, data_dir, "user_updates").select("user_id", email)).where("user_id is not null").distinct())
    owners = people(profiles)
    ids = owners.groupBy("person_id").agg(F.array_sort(F.collect_set("user_id")).alias("user_ids"))
    # An email belongs to one person, whichever of its accounts is asked.
    emails = profiles.where("email is not null").join(owners, "user_id").groupBy("email").agg(F.min("person_id").alias("person_id"))
    orders = (sales.orders(spark, data_dir, ["order_id", "email", "purchase_revenue_in_usd"]).select(email, "purchase_revenue_in_usd")
              .groupBy("email").agg(F.count(F.lit(1)).alias("orders"), F.sum("purchase_revenue_in_usd").alias("revenue")))
    held = emails.join(orders, "email", "left").groupBy("person_id").agg(
        F.array_sort(F.collect_set("email")).alias("emails"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    return ids.join(held, "person_id", "left").select(
        "person_id", "user_ids", F.coalesce("emails", F.array().cast("array<string>")).alias("emails"),
        F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("revenue", F.lit(0.0)).alias("revenue_usd"))


# Reference SQL (DuckDB) over the input tables registered as views by name.
CUSTOMER_IDENTITY_MERGE_SQL = """
WITH RECURSIVE p AS (
  SELECT DISTINCT user_id, nullif(lower(trim(email)), '') AS email
  FROM (SELECT user_id, email FROM app_users UNION SELECT user_id, email FROM user_updates) WHERE user_id IS NOT NULL
), link AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM p a JOIN p b USING (email)),
reach AS (SELECT DISTINCT user_id AS a, user_id AS b FROM p UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a),
person AS (SELECT a AS user_id, min(b) AS person_id FROM reach GROUP BY a),
o AS (SELECT nullif(lower(trim(email)), '') AS email, count(*) AS n, sum(usd) AS usd
      FROM (SELECT DISTINCT order_id, email, purchase_revenue_in_usd AS usd FROM purchases) GROUP BY 1),
e AS (SELECT person_id, email, any_value(n) AS n, any_value(usd) AS usd FROM (SELECT DISTINCT person_id, email FROM p JOIN person USING (user_id) WHERE email IS NOT NULL)
      LEFT JOIN o USING (email) GROUP BY ALL)
SELECT person_id, list_sort(list(DISTINCT user_id)) AS user_ids,
       coalesce((SELECT list_sort(list(email)) FROM e WHERE e.person_id = person.person_id), []) AS emails,
       coalesce((SELECT CAST(sum(n) AS BIGINT) FROM e WHERE e.person_id = person.person_id), 0) AS orders,
       coalesce((SELECT sum(usd) FROM e WHERE e.person_id = person.person_id), 0) AS revenue_usd
FROM person GROUP BY person_id
"""

ACCOUNT_STATUS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, email FROM app_users WHERE user_id IS NOT NULL),
t AS (
  SELECT user_id, event_timestamp AS "at" FROM ({clickstream.BRONZE_EVENTS_SQL})
  UNION ALL SELECT a.user_id, transaction_timestamp FROM a JOIN purchases USING (email)
), l AS (SELECT user_id, max("at") AS "at" FROM t WHERE "at" <> 0 AND "at" <= 1773532800000000 GROUP BY user_id)
SELECT user_id, make_timestamp("at") AT TIME ZONE 'UTC' AS last_active,
       CASE WHEN "at" IS NULL THEN 'unused' WHEN "at" >= 1773532800000000 - 14 * 86400000000 THEN 'active' ELSE 'inactive' END AS status
FROM (SELECT DISTINCT user_id FROM a) LEFT JOIN l USING (user_id)
"""
