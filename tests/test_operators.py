"""Operators on small rows built here, including NULLs, ties, repeats and one very large key."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowbags import assert_same_bag, spark_rows
from tidewater.operators import constraints, history, mutation, sequences


PARCELS = "code string, depot string, kg double"


@pytest.fixture(scope="module")
def parcels(spark):
    return spark.createDataFrame([("p-1", "north", 4.0), ("p-2", None, 12.5), ("p-3", "south", None)], PARCELS)


def test_unknown_conditions_leave_rows_alone(spark, parcels):
    heavier = mutation.update_where(parcels, F.col("kg") > 4, {"depot": F.lit("freight")})
    assert sorted(r.depot or "" for r in heavier.collect()) == ["freight", "north", "south"]
    assert sorted(r.code for r in mutation.delete_where(parcels, F.col("kg") < 10).collect()) == ["p-2", "p-3"]


def test_merge_applies_the_clause_of_each_row(spark, parcels):
    scans = spark.createDataFrame([("p-1", "lost", None), ("p-3", "weighed", 2.25), ("p-8", "weighed", 1.0), ("p-9", "lost", None)],
                                  "code string, event string, kg double")
    merged = mutation.merge(parcels, scans, ["code"], [
        mutation.WhenMatchedDelete(condition="s.event = 'lost'"),
        mutation.WhenMatchedUpdate(set={"kg": "s.kg"}, condition="s.event = 'weighed'"),
        mutation.WhenNotMatchedInsert(condition="s.event = 'weighed'"),
    ])
    assert sorted((r.code, r.kg) for r in merged.table.collect()) == [("p-2", 12.5), ("p-3", 2.25), ("p-8", 1.0)]
    assert merged.counts() == {"num_inserted": 1, "num_updated": 1, "num_deleted": 1}


def test_merge_rejects_ambiguous_source(spark, parcels):
    twice = parcels.where("code = 'p-1'").union(parcels.where("code = 'p-1'"))
    with pytest.raises(ValueError):
        mutation.merge(parcels, twice, ["code"], [mutation.WhenMatchedUpdate()])


def test_merge_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, 1), (1, 2)], "k int, v int")
    source = spark.createDataFrame([(None, 10), (1, 20)], "k int, v int")
    out = mutation.merge(target, source, ["k"], [mutation.WhenMatchedUpdate(), mutation.WhenNotMatchedInsert()])
    assert sorted(spark_rows(out.table), key=repr) == sorted([(None, 1), (1, 20), (None, 10)], key=repr)


def test_restore_undoes_every_kind_of_later_change(spark):
    spec = history.HistorySpec(key="code", values=["depot"])
    when = lambda version: dt.datetime(2026, 2, version)
    log = [("kept", "a", "insert", 1), ("moved", "a", "insert", 1), ("gone", "a", "insert", 1), ("moved", "b", "update", 2),
           ("gone", None, "delete", 2), ("new", "c", "insert", 3)]
    rows = spark.createDataFrame([(*r, when(r[3])) for r in log],
                                 "code string, depot string, type string, version int, commit_time timestamp")
    undo = history.restore_rows(rows, spec, 1, F.lit(when(20)))
    assert {r.code for r in undo.collect()} == {"moved", "gone", "new"}
    after = history.as_of_version(rows.unionByName(undo.select(*rows.columns)), spec, 4)
    assert sorted((r.code, r.depot) for r in after.collect()) == [("gone", "a"), ("kept", "a"), ("moved", "a")]


@pytest.mark.parametrize("offset", [1, 2, 5])
def test_odd_rows_take_later_values_and_even_rows_earlier_ones(spark, offset):
    n = 11
    df = spark.createDataFrame([(i, f"bay {i * i}") for i in range(1, n + 1)], "id int, load string")
    partner = {i: i + offset if i % 2 else i - offset for i in range(1, n + 1)}
    want = {i: f"bay {(j if 1 <= j <= n else i) ** 2}" for i, j in partner.items()}
    assert dict(spark_rows(sequences.swap_by_offset(df, "id", "load", offset))) == want


def test_append_alignment_needs_leave_to_add_columns(spark):
    stored = spark.createDataFrame([("p-1", 4.0)], "code string, kg double")
    extra = spark.createDataFrame([("cold", "p-2")], "zone string, code string")
    with pytest.raises(constraints.ConstraintViolation):
        constraints.align_for_append(stored.schema, extra)
    schema, aligned = constraints.align_for_append(stored.schema, extra, evolve=True)
    assert schema.fieldNames() == ["code", "kg", "zone"] and spark_rows(aligned) == [("p-2", None, "cold")]


def test_generated_and_check_constraints(spark):
    df = spark.createDataFrame([(1, 0), (2, 1772323200000000), (3, None)], "id int, ts long")
    gen = constraints.with_generated(df, "date", F.to_date(F.timestamp_micros("ts")), "date")
    assert spark_rows(gen.select("date").orderBy("id")) == [(dt.date(1970, 1, 1),), (dt.date(2026, 3, 1),), (None,)]
    with pytest.raises(constraints.ConstraintViolation):
        constraints.with_generated(gen.withColumn("date", F.lit(dt.date(2000, 1, 1))), "date",
                                   F.to_date(F.timestamp_micros("ts")), "date")
    counts = constraints.check_counts(gen, {"valid_date": F.col("date") > F.lit("2020-01-01").cast("date")})
    assert spark_rows(counts) == [("valid_date", 3, 2)]
    with pytest.raises(constraints.ConstraintViolation):
        constraints.enforce_checks(gen, {"valid_date": F.col("date") > F.lit("2020-01-01").cast("date")})


def _random_sequence_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else (None if rnd.random() < 0.05 else f"k{rnd.randint(0, 30)}")
        t = rnd.randint(0, 40) * 900 if rnd.random() > 0.03 else None
        v = None if rnd.random() < 0.1 else float(rnd.randint(-5, 50))
        rows.append((key, t, i % 7, v))
    return rows


def test_bucketed_running_sum_equals_window(spark):
    df = spark.createDataFrame(_random_sequence_rows(), "k string, t long, tie int, v double")
    got = sequences.running_sum(df, ["k"], "t", "v", sequences.number_bucket(F.col("t"), 3600), "s")
    w = Window.partitionBy("k").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("s", F.sum("v").over(w))
    assert_same_bag(spark_rows(got.select("k", "t", "tie", "v", "s")),
                    spark_rows(want.select("k", "t", "tie", "v", "s")))


def test_bucketed_row_number_equals_window(spark):
    df = spark.createDataFrame([(k, t, i, v) for i, (k, t, _, v) in enumerate(_random_sequence_rows())],
                               "k string, t long, id int, v double")
    order = [F.desc("v"), F.asc("id")]
    got = sequences.row_number(df, ["k"], order, -sequences.number_bucket(F.col("v"), 10.0), "rn")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert_same_bag(spark_rows(got.select("k", "id", "rn")), spark_rows(want.select("k", "id", "rn")))


def test_bucketed_neighbors_equal_lag_lead(spark):
    df = spark.createDataFrame([(k, t, i, v) for i, (k, t, _, v) in enumerate(_random_sequence_rows())],
                               "k string, t long, id int, v double")
    got = sequences.with_neighbors(df, ["k"], ["t", "id"], sequences.number_bucket(F.col("t"), 3600),
                                   prev={"pv": "v"}, nxt={"nt": "t"}, has_prev="hp")
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), "id")
    want = df.select("k", "t", "id", "v", F.lag("v").over(w).alias("pv"), F.lead("t").over(w).alias("nt"),
                     F.lag(F.lit(1)).over(w).isNotNull().alias("hp"))
    assert_same_bag(spark_rows(got.select("k", "t", "id", "v", "pv", "nt", "hp")), spark_rows(want))


def test_global_position_is_dense(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("x"))
    out = sequences.global_position(df, ["x"], "pos")
    rows = spark_rows(out.orderBy("pos"))
    assert [r[1] for r in rows] == list(range(1, 5001))
    assert [r[0] for r in rows] == list(range(5000))


def test_apply_changes_equals_sequential_merges(spark):
    rnd = random.Random(3)
    target = spark.createDataFrame([(f"u{i}", f"e{i}") for i in range(0, 20, 2)], "user_id string, email string")
    changes = []
    for version in range(1, 9):
        for key in rnd.sample(range(25), 8):
            changes.append((f"u{key}", f"v{version}-{key}", rnd.choice(["insert", "update", "delete"]), version))
    feed = spark.createDataFrame(changes, "user_id string, email string, type string, version int")
    fast, per_version = mutation.apply_changes(target, feed, "user_id", "version", "type", ["email"])
    state = {r[0]: r[1] for r in target.collect()}
    for version in range(1, 9):
        for key, email, kind, v in changes:
            if v != version:
                continue
            if kind == "update" and key in state:
                state[key] = email
            elif kind == "delete" and key in state:
                del state[key]
            elif kind == "insert" and key not in state:
                state[key] = email
    assert sorted(spark_rows(fast)) == sorted(state.items())
    assert per_version.count() == 8


def test_runs_match_python_with_hot_key(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(4000):
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 9)}"
        rows.append((key, rnd.randint(0, 200) * 60, i, rnd.choice(["a", "a", "b", None])))
    df = spark.createDataFrame(rows, "k string, t long, id int, s string")
    got = sequences.runs(df, ["k"], ["t", "id"], "s", "t", sequences.number_bucket(F.col("t"), 600))
    expected = []
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        start = 0
        for i in range(1, len(seq) + 1):
            if i == len(seq) or seq[i][3] != seq[start][3]:
                expected.append((key, seq[start][3], seq[start][1], seq[i - 1][1], i - start))
                start = i
    assert_same_bag(spark_rows(got.select("k", "s", "start", "end", "n")), expected)


def test_version_by_version_merges_equal_one_pass(spark, tmp_path):
    from tidewater import tables
    # made-up users and change feed with every kind of change, including no-op ones
    target = spark.createDataFrame([("u1", "a"), ("u2", "b"), ("u3", None)], "user_id string, email string")
    feed = spark.createDataFrame([
        ("u1", "a2", "update", 1), ("u4", "d", "insert", 1), ("u9", "x", "update", 1),
        ("u2", None, "delete", 2), ("u1", "dup", "insert", 2), ("u4", "d2", "update", 3),
        ("u2", "b3", "insert", 3), ("u3", None, "delete", 3), ("u3", "c4", "insert", 4), ("u3", "c5", "insert", 5),
    ], "user_id string, email string, type string, version int")
    table = tables.VersionedTable(spark, str(tmp_path / "users"))
    table.commit(target)
    report = mutation.apply_versions(table, feed, "user_id", "version", "type")
    fast, per_version = mutation.apply_changes(target, feed, "user_id", "version", "type", ["email"])
    assert sorted(spark_rows(table.read())) == sorted(spark_rows(fast))
    assert [r["version"] for r in report] == [1, 2, 3, 4, 5]
    slow = {r["version"]: (r["num_inserted"], r["num_updated"], r["num_deleted"]) for r in report}
    quick = {r[0]: (r[1], r[2], r[3]) for r in spark_rows(per_version)}
    assert slow == quick
