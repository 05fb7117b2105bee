"""Deletion requests: remove what belongs to deleted users from every table that holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.session import work_dir
from tidewater.sources import envelopes as env

HOLDERS = ["app_users", "user_updates", "purchases", "envelopes", "pings"]


def same_email(email: str) -> Column:
    """An email as it is compared: without surrounding spaces and without regard to case."""
    return F.lower(F.trim(email))


def erased_users(updates: DataFrame) -> DataFrame:
    """``user_id`` of the users whose latest change is a delete."""
    latest = updates.where("user_id is not null").groupBy("user_id").agg(F.max_by("type", "version").alias("type"))
    return latest.where("type = 'delete'").select("user_id")


def erased_emails(profiles: DataFrame, erased: DataFrame) -> DataFrame:
    """``email`` values, as compared, that belong to erased users and to nobody else.

    ``profiles`` holds every known pair of ``user_id`` and ``email``.
    """
    pairs = profiles.where("user_id is not null and email is not null").select("user_id", same_email("email").alias("email")).distinct()
    owned = pairs.join(erased.withColumn("gone", F.lit(True)), "user_id", "left")
    return owned.groupBy("email").agg(F.bool_and(F.coalesce("gone", F.lit(False))).alias("gone")).where("gone").select("email")


def _matching(df: DataFrame, keys: DataFrame, of: Column, flag: str) -> DataFrame:
    """Add ``flag``: whether ``of`` is among the values of the one-column table ``keys``."""
    found = keys.toDF("__key").withColumn(flag, F.lit(True))
    return df.join(found, of == F.col("__key"), "left").drop("__key").withColumn(flag, F.coalesce(flag, F.lit(False)))


def erase(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the five tables to ``out_dir`` without the rows of erased users; return the counts per table.

    An erased user's delete record stays as evidence, which is also why a rerun
    on the written tables finds the same users and removes nothing. Profiles
    without an id go by their email, purchases too; messages go by their key or
    the user they name, invalid ones by the key alone. A marker file is written
    once all five tables are complete.
    """
    load = lambda name: tables.load(spark, data_dir, name)
    root = work_dir(spark, "erasure")
    erased_users(load("user_updates")).write.parquet(f"{root}/users")
    users = spark.read.parquet(f"{root}/users")
    profiles = load("app_users").select("user_id", "email").union(load("user_updates").select("user_id", "email"))
    erased_emails(profiles, users).write.parquet(f"{root}/emails")
    emails = spark.read.parquet(f"{root}/emails")

    text = env.value_text(F.col("value"))
    named = F.when(env.is_valid_message(text), F.from_json(text, "user_id string")["user_id"])
    user, mail = F.col("user_id"), same_email("email")
    conditions = {
        "app_users": ([(users, user, "u"), (emails, mail, "e")], "__u or (user_id is null and __e)"),
        "user_updates": ([(users, user, "u")], "__u and type <> 'delete'"),
        "purchases": ([(emails, mail, "e")], "__e"),
        "envelopes": ([(users, F.col("key").cast("string"), "k"), (users, named, "u")], "__k or __u"),
        "pings": ([(users, user, "u")], "__u"),
    }
    counts = []
    for name in HOLDERS:
        lookups, condition = conditions[name]
        rows = load(name)
        flagged = rows
        for keys, of, flag in lookups:
            flagged = _matching(flagged, keys, of, f"__{flag}")
        seen = Observation(name)
        marked = flagged.withColumn("__gone", F.expr(condition)).observe(
            seen, F.count(F.lit(1)).alias("rows_before"), F.count_if("__gone").alias("rows_removed"))
        marked.where("not __gone").select(*rows.columns).write.parquet(f"{out_dir}/{name}.parquet")
        counts.append((name, seen.get["rows_before"], seen.get["rows_removed"]))
    tables.write_text_file(spark, f"{out_dir}/{tables.VersionedTable.MARKER}", "")
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_removed bigint")


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry out all deletion requests on copies of the tables and report what was removed."""
    return erase(spark, data_dir, work_dir(spark, "erased"))


# Reference SQL (DuckDB) over the input tables registered as views by name.
USER_ERASURE_SQL = """
WITH u AS MATERIALIZED (SELECT user_id FROM user_updates GROUP BY user_id HAVING arg_max(type, version) = 'delete'),
p AS (SELECT user_id, lower(trim(email)) AS email FROM app_users UNION SELECT user_id, lower(trim(email)) FROM user_updates),
e AS MATERIALIZED (SELECT email FROM p WHERE user_id IS NOT NULL AND email IS NOT NULL
                   GROUP BY email HAVING bool_and(user_id IN (SELECT user_id FROM u))),
t AS (SELECT TRY(decode(key)) AS key, TRY(decode(value)) AS raw FROM envelopes),
m AS (SELECT key, CASE WHEN TRY(json_type(raw)) = 'OBJECT' THEN raw->>'$.user_id' END AS user_id FROM t),
gone AS (
  SELECT 'app_users' AS name, user_id IN (SELECT user_id FROM u) OR (user_id IS NULL AND lower(trim(email)) IN (FROM e)) AS gone
  FROM app_users
  UNION ALL SELECT 'user_updates', type <> 'delete' AND user_id IN (SELECT user_id FROM u) FROM user_updates
  UNION ALL SELECT 'purchases', lower(trim(email)) IN (FROM e) FROM purchases
  UNION ALL SELECT 'envelopes', coalesce(key IN (FROM u), false) OR coalesce(user_id IN (FROM u), false) FROM m
  UNION ALL SELECT 'pings', user_id IN (FROM u) FROM pings
)
SELECT name AS table_name, count(*) AS rows_before, CAST(count_if(gone) AS BIGINT) AS rows_removed FROM gone GROUP BY name
"""
