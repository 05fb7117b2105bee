"""Hand-worked cases at the edges of the jobs' rules. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.operators import history
from tidewater.plans import recordings, sales, user_history, warehouse
from tidewater.sources import envelopes
from tidewater.streaming import autoload, pipelines, runner


def write_table(df, folder, name) -> None:
    df.write.parquet(os.path.join(str(folder), f"{name}.parquet"))


def test_item_pivot_has_no_catalogue_ceiling(spark, tmp_path):
    write_table(spark.range(1001).select(F.format_string("I%04d", "id").alias("item_id")), tmp_path, "products")
    assert len(sales.catalogue_item_ids(spark, str(tmp_path))) == 1001


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' {"a":{"b":[1,2]}} \n', True), ("{}", True),
    ('{"a":1} xyz', False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1},"b":2', False),
    ('{"a":1}] [', False), ('{"a":1}} {', False), ("[1]", False), ("1", False), ("", False), (None, False),
])
def test_message_is_one_json_object(spark, text, valid):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(envelopes.is_valid_message(F.col("t"))).first()[0] is valid


def test_orders_without_a_date_win_no_award(spark, tmp_path):
    day = dt.datetime(2026, 5, 1)
    orders = [(1, day, "1-URGENT", 10.0), (2, day, "1-URGENT", 30.0), (1, day, "2-HIGH", 5.0),
              (2, None, "1-URGENT", 99.0)]
    write_table(spark.createDataFrame(
        orders, "o_custkey long, o_orderdate timestamp, o_orderpriority string, o_totalprice double"),
        tmp_path, "orders")
    write_table(spark.createDataFrame([(1, "north"), (2, "south")], "c_custkey long, c_name string"),
                tmp_path, "customer")
    rows = warehouse.award_counts(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in rows) == [(1, "north", 1), (2, "south", 1)]


def test_expectations_report_their_metrics(spark, tmp_path):
    readings = [(1, 1, 0.0, 60.0), (1, 1, 1.0, -2.0), (1, 1, 2.0, None)]
    write_table(spark.createDataFrame(readings, "device_id int, mrn long, time double, heartrate double"),
                tmp_path, "recordings")
    dropping = recordings.expect_drop(spark, str(tmp_path))
    assert dropping.rows.count() == 1 and dropping.metrics.get["dropped_records"] == 2
    warning = recordings.expect_warn(spark, str(tmp_path))
    assert warning.rows.count() == 3 and warning.metrics.get["failed_records"] == 2


HISTORY = "user_id string, email string, updated timestamp, type string, version long, commit_time timestamp"


def change(user, email, version, day, kind="update"):
    return user, email, None, kind, version, dt.datetime(2026, 1, day)


def test_purged_versions_keep_raising_after_later_writes(spark, tmp_path):
    rows = [change("u", "a", 1, 1), change("u", "b", 2, 2), change("v", "c", 3, 3)]
    table = history.HistoryTable(spark, str(tmp_path), user_history.SPEC)
    table.write(spark.createDataFrame(rows, HISTORY))
    table.purge("2026-01-20 00:00:00", 168)
    table.write(table.rows().unionByName(spark.createDataFrame([change("v", "d", 4, 30)], HISTORY)))
    with pytest.raises(ValueError, match="retention cutoff"):
        table.as_of_version(1)
    assert {(r.user_id, r.email) for r in table.as_of_version(4).collect()} == {("u", "b"), ("v", "d")}


def test_current_state_stays_readable_when_every_commit_is_old(spark, tmp_path):
    table = history.HistoryTable(spark, str(tmp_path), user_history.SPEC)
    table.write(spark.createDataFrame([change("u", "a", 1, 1), change("u", "b", 2, 2)], HISTORY))
    table.purge("2026-03-01 00:00:00", 168)
    assert [(r.user_id, r.email) for r in table.current().collect()] == [("u", "b")]


def test_restoring_the_latest_version_appends_nothing(spark, tmp_path):
    write_table(spark.createDataFrame([change("u", "a", 1, 1), change("u", "b", 2, 2)], HISTORY),
                tmp_path, "user_updates")
    assert user_history.restore_version(spark, str(tmp_path), 2).count() == 0
    assert [tuple(r) for r in user_history.restore_version(spark, str(tmp_path), 1).collect()] == [
        ("u", "a", None, "update", 3)]


def test_clone_sync_writes_only_differing_rows(spark, tmp_path):
    def source(*rows):
        return spark.createDataFrame(rows, "k int, v string")

    clone = user_history.SyncedClone(spark, str(tmp_path))
    assert clone.sync(source((1, "a"), (1, "a"), (2, None), (3, "c"))) == {"removed": 0, "added": 4}
    assert clone.sync(source((1, "a"), (2, None), (3, "d"))) == {"removed": 2, "added": 1}
    assert spark.read.parquet(clone.changes.current_path()).count() == 3
    assert sorted(map(tuple, clone.read().collect())) == [(1, "a"), (2, None), (3, "d")]
    assert clone.sync(source((1, "a"), (2, None), (3, "d"))) == {"removed": 0, "added": 0}


def test_windows_open_at_the_end_are_kept_and_late_pings_dropped(spark, tmp_path):
    schema = "user_id string, ping int, time timestamp"
    landing = str(tmp_path / "landing")
    t = dt.datetime(2026, 1, 1, 12)
    batches = [[("u", 10, t), ("u", 30, t + dt.timedelta(minutes=1))],
               [("u", 50, t + dt.timedelta(minutes=40))],
               [("u", 70, t), ("u", 90, t + dt.timedelta(minutes=41))]]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        pipelines.ping_windows(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    rows = pipelines.latest_windows(spark, str(tmp_path / "out")).orderBy("window_start").collect()
    assert [(r.avg_ping, r.pings) for r in rows] == [(20.0, 2), (70.0, 2)]


def test_ping_windows_keep_their_state_in_one_partition_per_core(spark, tmp_path):
    schema = "user_id string, ping int, time timestamp"
    pings = [(f"u{i}", i, dt.datetime(2026, 1, 1, 12)) for i in range(50)]
    spark.createDataFrame(pings, schema).write.parquet(str(tmp_path / "landing"))
    cores, key = spark.sparkContext.defaultParallelism, "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(5 * cores))
    try:
        pipelines.ping_windows(spark.readStream.schema(schema).parquet(str(tmp_path / "landing")),
                               str(tmp_path / "out"), str(tmp_path / "ck"))
    finally:
        spark.conf.set(key, before)
    assert len([d for d in os.listdir(tmp_path / "ck" / "state" / "0") if d.isdigit()]) == cores
    assert pipelines.latest_windows(spark, str(tmp_path / "out")).count() == 50


def test_schema_evolution_follows_six_changes(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    args = (spark, str(landing), str(tmp_path / "table"), str(tmp_path / "ck"))
    for n in range(7):
        names = ["id"] + [f"c{i}" for i in range(1, n + 1)]
        (landing / f"{n}.csv").write_text(",".join(names) + "\n" + ",".join(str(n) for _ in names) + "\n")
        os.utime(landing / f"{n}.csv", (1_700_000_000 + n, 1_700_000_000 + n))
    autoload.ingest_evolving(*args, max_files_per_trigger=1)
    rows = autoload.read_table(spark, str(tmp_path / "table"))
    assert rows.count() == 7 and rows.filter("c6 = '6'").count() == 1


def test_written_versions_are_read_together(spark, tmp_path):
    table = tables.VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(2))
    table.commit(spark.range(5, 6))
    assert sorted(r[0] for r in table.read_all().collect()) == [0, 1, 5]


@pytest.mark.parametrize("files", [1, 3])
def test_tables_of_one_or_several_files_are_streamed_whole(spark, tmp_path, files):
    rows = spark.range(30)
    rows.repartition(files).write.parquet(str(tmp_path / "numbers.parquet"))
    stream = runner.table_stream(spark, str(tmp_path), "numbers", rows.schema)
    runner.drain(stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "_ck")), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 30
