"""Laws and failure paths of the jobs on the real tables: round trips, guards, rejections, brute-force checks."""

from __future__ import annotations

import csv
import math
import os

import pytest
from pyspark.sql import functions as F

from rowbags import assert_same_bag, spark_rows
from testpaths import sf_dir
from tidewater import tables
from tidewater.operators import history, layout, quality
from tidewater.plans import (catalog, recordings, sales, user_history)


@pytest.fixture(scope="module")
def small():
    return sf_dir("sf0.01")


@pytest.fixture(scope="module")
def big():
    return sf_dir("sf0.1")


def test_retention_guard_and_purged_versions_raise(spark, small):
    with pytest.raises(ValueError):
        user_history.retention_purge(spark, small, retain_hours=24)
    table = history.HistoryTable(spark, os.path.join(spark.conf.get("spark.checkpoint.dir"), "hist-guard"),
                                 user_history.SPEC)
    table.write(user_history.user_history(spark, small))
    dry = table.purge(user_history.PURGE_NOW, 168, dry_run=True)
    kept = table.purge(user_history.PURGE_NOW, 168)
    assert dry.count() + kept.count() == user_history.user_history(spark, small).count()
    with pytest.raises(ValueError):
        table.as_of_version(5)
    latest = table.rows().agg(F.max("version")).first()[0]
    assert_same_bag(spark_rows(table.as_of_version(latest)),
                    spark_rows(user_history.as_of_version(spark, small, latest)))


def test_expect_fail_refuses_and_keeps_table(spark, small):
    table = tables.VersionedTable(spark, os.path.join(spark.conf.get("spark.checkpoint.dir"), "readings-fail"))
    good = recordings.readings(spark, small).filter("heartrate > 0")
    recordings.update_or_fail(spark, good, table)
    before = table.current_path()
    with pytest.raises(quality.ExpectationFailed, match="positive_heartrate"):
        recordings.update_or_fail(spark, recordings.readings(spark, small), table)
    assert table.current_path() == before
    assert table.read().count() == good.count()


def test_expect_drop_counts(spark, small):
    checked = recordings.expect_drop(spark, small)
    kept = checked.rows.count()
    assert kept + checked.failed()["positive_heartrate"] == recordings.readings(spark, small).count()


def test_percentiles_are_rank_accurate(spark, small):
    approx = {r[0]: (r[1], r[2]) for r in recordings.percentiles(spark, small).collect()}
    values: dict[int, list] = {}
    for r in recordings.readings(spark, small).filter("heartrate > 0").collect():
        values.setdefault(r.device_id, []).append(r.heartrate)
    for device, vals in values.items():
        vals.sort()
        n = len(vals)
        slack = max(1, math.ceil(0.01 * n))
        for q, got in zip((0.5, 0.9), approx[device]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_zorder_reads_fewer_files(spark, small):
    readings = recordings.readings(spark, small)
    plain = tables.VersionedTable(spark, os.path.join(spark.conf.get("spark.checkpoint.dir"), "plain-readings"))
    plain.commit(readings.repartition(16))
    table = tables.VersionedTable(spark, os.path.join(spark.conf.get("spark.checkpoint.dir"), "clustered-readings"))
    table.commit(readings.repartition(16))
    layout.zorder(table, ["device_id", "time"])
    clustered = table.read()
    lo, hi = 10, 12
    pred = (F.col("lo_device_id") <= hi) & (F.col("hi_device_id") >= lo)
    assert layout.files_touched(clustered, pred, ["device_id"]) < layout.files_touched(plain.read(), pred, ["device_id"])
    t0 = readings.agg(F.min("time")).first()[0]
    in_day = (F.col("lo_time") <= t0 + 86400) & (F.col("hi_time") >= t0)
    assert layout.files_touched(clustered, in_day, ["time"]) < layout.files_touched(plain.read(), in_day, ["time"])
    assert_same_bag(spark_rows(clustered), spark_rows(readings))


def test_schema_listing_types(spark, small):
    rows = {(r[0], r[2]): r[3] for r in spark_rows(catalog.schema_listing(spark, small))}
    assert rows[("app_users", "updated")] == "timestamp"
    assert rows[("purchases", "items")].startswith("array<struct<coupon:string")


def test_clickpaths_rows_follow_their_parts(spark, small):
    paths = sales.clickpaths(spark, small)
    assert paths.columns[:6] == ["user_id", "order_id", "transaction_timestamp", "total_item_quantity",
                                 "purchase_revenue_in_usd", "unique_items"]
    assert len(paths.columns) == 6 + 12 + 23
    assert paths.groupBy("user_id", "order_id").count().filter("count > 1").count() == 0


def test_bronze_and_quarantine_from_one_pass(spark, small):
    from tidewater.plans import clickstream
    from tidewater.sources import envelopes as env
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "bronze-one-pass")
    bronze = clickstream.ingest_bronze(spark, small, out)
    assert bronze.columns == env.BRONZE_COLUMNS
    raw = tables.load(spark, small, "envelopes")
    assert_same_bag(spark_rows(bronze), spark_rows(env.bronze_events(raw)))
    assert_same_bag(spark_rows(clickstream.read_quarantine(spark, out)), spark_rows(env.quarantine(raw)))


def _python_fields_by_name(spark, data_dir):
    rows = tables.load(spark, data_dir, "customer_files").collect()
    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append((r.line_number, r.line))
    out = []
    for name, lines in by_file.items():
        lines.sort()
        header = next(csv.reader([lines[0][1]]))
        for number, line in lines[1:]:
            if line == "" or line.count('"') % 2:
                continue
            fields = next(csv.reader([line]))
            if len(fields) == len(header):
                out.append((name, number, dict(zip(header, fields))))
    return out


def _exact_int(text, bits):
    import re
    return bool(re.fullmatch(r"[+-]?[0-9]+", text)) and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)


def test_streamed_left_enrich_equals_batch(spark, small):
    from tidewater.plans import retail
    from tidewater.streaming import jobs
    streamed = jobs.sales_orders_left_enrich(spark, small)
    batch = retail.enrich(retail.sales_orders(spark, small), retail.customer_lookup(spark, small)).select(
        "order_number", "customer_id", "customer_name",
        retail.order_datetime(F.col("order_datetime")).alias("order_datetime"), "state", "city")
    assert_same_bag(spark_rows(streamed), spark_rows(batch))


def test_restore_makes_new_version_equal_old_state(spark, small):
    from tidewater.operators import history as h
    hist = user_history.user_history(spark, small)
    restore = h.restore_rows(hist, user_history.SPEC, 20, F.current_timestamp())
    new_version = restore.select(F.max("version")).first()[0]
    after = hist.unionByName(restore.select(*hist.columns))
    restored = h.as_of_version(after, user_history.SPEC, new_version).drop("version")
    assert_same_bag(spark_rows(restored), spark_rows(h.as_of_version(hist, user_history.SPEC, 20).drop("version")))
    for v in (10, 20, 40):
        assert_same_bag(spark_rows(h.as_of_version(after, user_history.SPEC, v)),
                        spark_rows(h.as_of_version(hist, user_history.SPEC, v)))


def test_late_arrivals_match_python(spark, small):
    import datetime as dt
    import pyarrow.parquet as pq
    table = pq.read_table(os.path.join(small, "recordings.parquet")).to_pylist()
    latest: dict = {}
    per_day: dict = {}
    for row in table:
        device, t = row["device_id"], row["time"]
        prev = latest.get(device)
        day = dt.datetime.fromtimestamp(math.floor(t), dt.timezone.utc).date()
        stats = per_day.setdefault(day, [0, 0, None])
        stats[0] += 1
        if prev is not None and prev > t:
            stats[1] += 1
            stats[2] = max(stats[2] or 0.0, prev - t)
        latest[device] = t if prev is None else max(prev, t)
    expected = [(d, n, late, None if gap is None else round(gap, 6)) for d, (n, late, gap) in per_day.items()]
    assert_same_bag(spark_rows(recordings.late_arrivals(spark, small)), expected)


def test_running_max_before_equals_window(spark):
    import random
    from pyspark.sql.window import Window
    from tidewater.operators import sequences
    rnd = random.Random(5)
    rows = [("hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 5)}", i, rnd.choice([None, float(rnd.randint(0, 99))]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, pos int, v double")
    got = sequences.running_max_before(df, ["k"], ["pos"], "v", F.floor(F.col("pos") / 100), "m")
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert_same_bag(spark_rows(got), spark_rows(want))


def test_stream_expectation_appends_clean_batches_only(spark, tmp_path):
    from tidewater.streaming import pipelines
    root = str(tmp_path / "checked")
    write = pipelines.fail_on_violation(spark, root, recordings.rules())

    def batch(*rates):
        return spark.createDataFrame([(r,) for r in rates], "heartrate double")

    write(batch(61.0, 62.0), 0)
    write(batch(63.0), 1)
    with pytest.raises(quality.ExpectationFailed, match="positive_heartrate"):
        write(batch(64.0, -1.0), 2)
    assert sorted(r[0] for r in pipelines.checked_batches(spark, root).collect()) == [61.0, 62.0, 63.0]
    write(batch(63.0), 1)  # replayed after a failure
    write(batch(64.0), 2)  # repaired at the source
    assert sorted(r[0] for r in pipelines.checked_batches(spark, root).collect()) == [61.0, 62.0, 63.0, 64.0]


def test_stream_with_a_violation_stops_and_publishes_nothing(spark, small, tmp_path):
    from tidewater.streaming import pipelines, runner
    root = str(tmp_path / "checked")
    readings = runner.table_stream(spark, small, "recordings", recordings.readings(spark, small).schema)
    with pytest.raises(Exception, match="positive_heartrate"):
        runner.drain(readings.writeStream.foreachBatch(pipelines.fail_on_violation(spark, root, recordings.rules()))
                     .option("checkpointLocation", str(tmp_path / "ck")))
    with pytest.raises(FileNotFoundError):
        pipelines.checked_batches(spark, root)


def test_own_event_log_feeds_the_log_reports(spark, small, tmp_path):
    from tidewater.plans import pipeline_log
    checked = recordings.expect_drop(spark, small)
    kept = checked.rows.count()
    report = checked.report()["positive_heartrate"]
    assert report["dropped_records"] + kept == report["input_rows"]
    log = str(tmp_path / "log")
    quality.log_flow_progress(spark, log, "heart_monitor", "heart_silver", "u1", kept, checked)
    quality.log_flow_progress(spark, log, "heart_monitor", "heart_silver", "u2", kept, checked)
    folder = str(tmp_path / "events")
    spark.read.parquet(log).write.parquet(os.path.join(folder, "pipeline_events.parquet"))
    totals = spark_rows(pipeline_log.expectation_totals(spark, folder))
    assert totals == [("heart_silver", "positive_heartrate", 2 * kept, 2 * report["dropped_records"], 2)]
    flows = spark_rows(pipeline_log.flow_metrics(spark, folder).select("flow_name", "output_rows", "completions"))
    assert sum(r[2] for r in flows) == 2 and sum(r[1] for r in flows) == 2 * kept
