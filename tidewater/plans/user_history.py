"""Point-in-time jobs over the user change history, plus restore, retention and clones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater import tables
from tidewater.functions import scalar
from tidewater.operators import history as h
from tidewater.plans import users
from tidewater.session import work_dir

SPEC = h.HistorySpec(key="user_id", values=["email", "updated"])
HISTORY_COLUMNS = ["user_id", "email", "updated", "type", "version", "commit_time"]
AS_OF_VERSION = 30
AS_OF_TIME = "2026-02-20 12:00:00"
DIFF_FROM, DIFF_TO = 20, 40
RESTORE_TO = 20
PURGE_NOW = "2026-03-15 00:00:00"
BRANCH_VERSION = 30
DEFAULT_SALT = "night-shift:"


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user history: each row is a user's image after a commit; identical repeats once."""
    return (tables.load(spark, data_dir, "user_updates").select(*HISTORY_COLUMNS)
            .dropDuplicates(["user_id", "version"]))


def as_of_version(spark: SparkSession, data_dir: str, n: int = AS_OF_VERSION) -> DataFrame:
    return h.as_of_version(user_history(spark, data_dir), SPEC, n)


def as_of_timestamp(spark: SparkSession, data_dir: str, t: str = AS_OF_TIME) -> DataFrame:
    return h.as_of_timestamp(user_history(spark, data_dir), SPEC, F.to_timestamp(F.lit(t)))


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per version with rows inserted, updated and deleted, newest first."""
    return h.change_history(user_history(spark, data_dir), SPEC).orderBy(F.desc("version"))


def snapshot_diff(spark: SparkSession, data_dir: str, a: int = DIFF_FROM, b: int = DIFF_TO) -> DataFrame:
    hist = user_history(spark, data_dir)
    old = h.as_of_version(hist, SPEC, a).drop("version")
    new = h.as_of_version(hist, SPEC, b).drop("version")
    return h.diff_states(old, new, "user_id", SPEC.values)


def restore_version(spark: SparkSession, data_dir: str, n: int = RESTORE_TO) -> DataFrame:
    """Commit a new version that returns the users to version ``n``; returns the appended rows.

    Only the restore rows are written. The history continues as its old rows
    plus these, so earlier versions read as before. There are no rows when the
    users already equal version ``n``.
    """
    restore = h.restore_rows(user_history(spark, data_dir), SPEC, n, F.current_timestamp())
    appended = tables.VersionedTable(spark, work_dir(spark, "user_history_restored"))
    appended.commit(restore)
    return appended.read().select("user_id", "email", "updated", "type", "version")


def deidentified(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Write and return the user history for analysts: when each state held, without ids or emails.

    Users go by a salted digest of their id and show the domain of their email only.
    States before a delete end with it; the delete itself has no row.
    """
    changes = user_history(spark, data_dir)
    # A user changes at most once per version, which bounds the rows of a window.
    following = Window.partitionBy("user_id").orderBy("version")
    states = changes.withColumns({"to_version": F.lead("version").over(following), "valid_to": F.lead("commit_time").over(following)})
    path = work_dir(spark, "users_deidentified")
    states.where("type <> 'delete'").select(
        F.sha2(F.concat(F.lit(salt), "user_id"), 256).alias("user_key"), scalar.email_domain(F.col("email")).alias("email_domain"),
        F.col("version").alias("from_version"), F.col("commit_time").alias("valid_from"), "to_version", "valid_to").write.parquet(path)
    return spark.read.parquet(path)


def retention_purge(spark: SparkSession, data_dir: str, now: str = PURGE_NOW,
                    retain_hours: float = h.MIN_RETENTION_HOURS, override: bool = False,
                    dry_run: bool = False) -> DataFrame:
    """Purge history rows superseded before ``now - retain``; returns the remaining rows (or, dry, the purged)."""
    table = h.HistoryTable(spark, work_dir(spark, "user_history"), SPEC)
    table.write(user_history(spark, data_dir))
    return table.purge(now, retain_hours, override=override, dry_run=dry_run).select(*HISTORY_COLUMNS)


class SyncedClone:
    """An independent copy of a table that is brought up to date by writing only the rows that differ.

    The clone is kept as additions and removals: each sync appends one row per
    distinct differing row, with the change in its number of copies. Rows are
    compared whole, as bags (NULL equals NULL), so repeated rows sync exactly.
    The first sync writes the full copy.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.changes = tables.VersionedTable(spark, root)

    def sync(self, source: DataFrame) -> dict[str, int]:
        """Make the clone equal ``source``; returns the rows removed and added."""
        signed = source.withColumn("__copies", F.lit(1).cast("long"))
        if self.changes.exists():
            signed = signed.unionByName(self.changes.read_all().withColumn("__copies", -F.col("__copies")))
        differing = (signed.groupBy(*source.columns).agg(F.sum("__copies").alias("__copies"))
                     .filter(F.col("__copies") != 0))
        written = source.sparkSession.read.parquet(self.changes.commit(differing))
        added = F.sum(F.greatest("__copies", F.lit(0)))
        removed = F.sum(F.greatest(-F.col("__copies"), F.lit(0)))
        row = written.agg(F.coalesce(removed, F.lit(0)), F.coalesce(added, F.lit(0))).first()
        return {"removed": row[0], "added": row[1]}

    def read(self) -> DataFrame:
        changes = self.changes.read_all()
        columns = [c for c in changes.columns if c != "__copies"]
        kept = changes.groupBy(*columns).agg(F.sum("__copies").alias("__copies")).filter(F.col("__copies") > 0)
        return kept.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), "__copies"))).select(*columns)


def deep_clone_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the cleaned users, change the source with the change feed, then rerun the clone to sync it.

    The clone is an independent copy: later source edits do not reach it until
    the rerun, which writes only the differing rows.
    """
    clone = SyncedClone(spark, work_dir(spark, "users_clone"))
    clone.sync(users.clean(spark, data_dir).select("user_id", "email", "updated"))
    changed_source, _ = users.cdc_apply_result(spark, data_dir)
    clone.sync(changed_source.select("user_id", "email", "updated"))
    return clone.read()


class UserBranch:
    """A branch of the user history pinned at one version that stores only its own changes.

    Reads combine the pinned source state with the branch's own rows; edits
    append to the branch's own rows and never touch the source history.
    """

    def __init__(self, spark: SparkSession, source_history: DataFrame, pinned_version: int, root: str):
        self.spark = spark
        self.pinned = source_history.filter(F.col("version") <= pinned_version)
        self.own = tables.VersionedTable(spark, root)
        self.pinned_version = pinned_version

    def _own_rows(self) -> DataFrame | None:
        return self.own.read() if self.own.exists() else None

    def state(self) -> DataFrame:
        base = h.as_of_version(self.pinned, SPEC, self.pinned_version).drop("version")
        own = self._own_rows()
        if own is None:
            return base
        latest_own = own.groupBy("user_id").agg(F.max_by(F.struct("email", "updated", "type"), "seq").alias("o"))
        merged = base.join(latest_own, "user_id", "full")
        return (merged.filter(F.coalesce(F.col("o.type") != "delete", F.lit(True)))
                .select("user_id",
                        F.when(F.col("o").isNotNull(), F.col("o.email")).otherwise(F.col("email")).alias("email"),
                        F.when(F.col("o").isNotNull(), F.col("o.updated")).otherwise(F.col("updated")).alias("updated")))

    def delete_where(self, condition) -> None:
        """Record deletes of every branch row matching ``condition`` in the branch's own rows."""
        doomed = self.state().filter(F.coalesce(condition, F.lit(False)))
        own = self._own_rows()
        seq = 1 if own is None else (own.select(F.max("seq")).first()[0] or 0) + 1
        rows = doomed.select("user_id", F.lit(None).cast("string").alias("email"),
                             F.lit(None).cast("timestamp").alias("updated"),
                             F.lit("delete").alias("type"), F.lit(seq).alias("seq"))
        self.own.commit(rows if own is None else own.unionByName(rows))


def shallow_clone_branch(spark: SparkSession, data_dir: str, n: int = BRANCH_VERSION) -> DataFrame:
    """Branch the user history at version ``n``, delete branch rows without an email, return the branch."""
    branch = UserBranch(spark, user_history(spark, data_dir), n, work_dir(spark, "users_branch"))
    branch.delete_where(F.col("email").isNull())
    return branch.state()


# Reference SQL (DuckDB) over the input tables registered as views by name.
DEIDENTIFIED_SQL = """
WITH h AS (SELECT DISTINCT user_id, email, type, version, commit_time FROM user_updates),
n AS (SELECT *, lead(version) OVER w AS to_version, lead(commit_time) OVER w AS valid_to FROM h WINDOW w AS (PARTITION BY user_id ORDER BY version))
SELECT sha256('night-shift:' || user_id) AS user_key,
       CASE WHEN email IS NULL THEN NULL WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) ELSE '' END AS email_domain,
       version AS from_version, commit_time AS valid_from, to_version, valid_to
FROM n WHERE type <> 'delete'
"""

def _state_sql(name: str, version_filter: str) -> str:
    return f"""{name} AS (
  SELECT user_id, email, updated, version FROM (
    SELECT * FROM h WHERE {version_filter}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY version DESC) = 1) WHERE type <> 'delete')"""


_HISTORY_SQL = "WITH h AS (SELECT DISTINCT * FROM user_updates)"

AS_OF_VERSION_SQL = f"{_HISTORY_SQL}, {_state_sql('s', 'version <= 30')} SELECT * FROM s"

AS_OF_TIMESTAMP_SQL = (f"{_HISTORY_SQL}, "
                       + _state_sql("s", "version <= (SELECT max(version) FROM h "
                                         "WHERE commit_time <= TIMESTAMPTZ '2026-02-20 12:00:00+00')")
                       + " SELECT * FROM s")

CHANGE_HISTORY_SQL = _HISTORY_SQL + """
, p AS (SELECT version, commit_time, type, lag(type) OVER (PARTITION BY user_id ORDER BY version) AS pt FROM h)
SELECT version, max(commit_time) AS commit_time,
       CAST(count_if((pt IS NULL OR pt = 'delete') AND type <> 'delete') AS BIGINT) AS num_inserted,
       CAST(count_if(pt IS NOT NULL AND pt <> 'delete' AND type <> 'delete') AS BIGINT) AS num_updated,
       CAST(count_if(pt IS NOT NULL AND pt <> 'delete' AND type = 'delete') AS BIGINT) AS num_deleted
FROM p GROUP BY version
"""

SNAPSHOT_DIFF_SQL = (f"{_HISTORY_SQL}, {_state_sql('a', 'version <= 20')}, {_state_sql('b', 'version <= 40')}"
                     """
SELECT 'added' AS change, * FROM (SELECT user_id, email, updated FROM b EXCEPT SELECT user_id, email, updated FROM a)
UNION ALL
SELECT 'removed' AS change, * FROM (SELECT user_id, email, updated FROM a EXCEPT SELECT user_id, email, updated FROM b)
""")

RESTORE_VERSION_SQL = (f"{_HISTORY_SQL}, {_state_sql('cur', 'true')}, {_state_sql('old', 'version <= 20')}"
                       """
, top AS (SELECT max(version) + 1 AS v FROM h)
SELECT user_id, email, updated, 'update' AS type, (SELECT v FROM top) AS version
FROM (SELECT user_id, email, updated FROM old EXCEPT SELECT user_id, email, updated FROM cur)
UNION ALL
SELECT user_id, NULL, NULL, 'delete', (SELECT v FROM top)
FROM cur WHERE user_id NOT IN (SELECT user_id FROM old)
""")

RETENTION_PURGE_SQL = _HISTORY_SQL + """
SELECT user_id, email, updated, type, version, commit_time FROM (
  SELECT *, lead(commit_time) OVER (PARTITION BY user_id ORDER BY version) AS nt FROM h)
WHERE NOT coalesce(nt <= TIMESTAMPTZ '2026-03-08 00:00:00+00', false)
"""

SHALLOW_CLONE_BRANCH_SQL = (f"{_HISTORY_SQL}, {_state_sql('s', 'version <= 30')} "
                            "SELECT user_id, email, updated FROM s WHERE email IS NOT NULL")
