"""JSON files without a declared schema, damaged messages and file checksums, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import catalog, salvage
from tidewater.sources import files
from tidewater.streaming import json_ingest


def land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write("".join(line + "\n" for line in lines))


def test_columns_of_json_files_are_found_and_kept(spark, tmp_path):
    landing, *rest = args = [str(tmp_path / p) for p in ("landing", "table", "checkpoint")]
    land(landing, "1.json", ['{"id":"7","n":1,"tags":[],"items":[]}', '{"id":"07","n":2,"gone":null}', '{"id":"7","n":1,"tags":[],"items":[]}'])
    json_ingest.ingest(spark, *args)
    assert dict(json_ingest.read_table(spark, *rest).dtypes)["n"] == "bigint"
    land(landing, "2.json", ['{"id":"8","items":[{"b":2},{"a":"x","b":3}],"odd name":{"x, y":1.5}}', '{"n":2.5,"tags":[null]}', "broken {"])
    json_ingest.ingest(spark, *args)
    json_ingest.ingest(spark, *args)
    table = json_ingest.read_table(spark, *rest)
    assert dict(table.dtypes) == {"gone": "string", "id": "string", "items": "array<struct<a:string,b:bigint>>", "n": "double",
                                  "odd name": "struct<x, y:double>", "tags": "array<string>"}
    rows = sorted((r.id or "", r.n or 0, r.tags, r["items"] and [tuple(i) for i in r["items"]]) for r in table.collect())
    assert rows == [("", 0, None, None), ("", 2.5, [None], None), ("07", 2, None, None), ("7", 1, [], []), ("7", 1, [], []),
                    ("8", 0, None, [(None, 2), ("x", 3)])]


def test_columns_without_a_value_get_their_type_later(spark, tmp_path):
    landing, *rest = args = [str(tmp_path / p) for p in ("landing", "table", "checkpoint")]
    land(landing, "1.json", ["no object", "[1]"])
    json_ingest.ingest(spark, *args)
    land(landing, "2.json", ['{"a":[],"b":null,"c":1,"d":{"e":[]}}'])
    json_ingest.ingest(spark, *args)
    land(landing, "3.json", ['{"a":[[1]],"b":2,"c":"x","d":{"e":[{"f":true}]}}'])
    json_ingest.ingest(spark, *args)
    found = sorted(json_ingest.read_table(spark, *rest).collect(), key=lambda r: r.c)
    assert [tuple(r) for r in found] == [([], None, "1", ([],)), ([[1]], 2, "x", ([(True,)],))]


@pytest.mark.parametrize("text, want", [
    ('{"device":"Linux","user_id":"U1', {"device": "Linux"}),
    ('{"device" :\n "say \\"hi\\" \\\\","event_timestamp": 12 ,', {"device": 'say \\"hi\\" \\\\', "event_timestamp": 12}),
    ('{"event_timestamp":12', {}), ('"event_timestamp":12}', {"event_timestamp": 12}), ('{"event_timestamp":1.5,', {}),
    ('{"device":"cut\\"', {}), ('{"device":null,"device":"Linux"', {}), ('{"device":"","user_id":7,', {"device": "", "user_id": "7"}),
    ('{"event_previous_timestamp":5,"x":"device"', {}), ("", {}), ('{"device":"' + "x" * 50_000 + '"', {"device": "x" * 50_000}),
])
def test_whole_fields_of_broken_messages(spark, text, want):
    names = ["device", "user_id", "event_timestamp"]
    row = spark.createDataFrame([(text,)], "t string").select(*[salvage.whole_value(F.col("t"), n).alias(n) for n in names]).first()
    assert {n: v for n, v in row.asDict().items() if v is not None} == {n: str(v) for n, v in want.items()}


def test_damaged_messages_are_read_from_text_files(spark, tmp_path):
    lines = ['t\t1\t5\t{"device":"a\tb","event_timestamp":9,\n"user_id":"u"', "t\t1\t6\t"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.option("lineSep", "\x1e").text(str(tmp_path / "landed"))
    found = salvage.salvage(spark, str(tmp_path / "landed")).orderBy("offset").collect()
    assert [tuple(r) for r in found] == [("t", 1, 5, "a\tb", None, 9, None, "u"), ("t", 1, 6, None, None, None, None, None)]


def test_copies_of_files_name_the_first(spark, tmp_path):
    for folder, name, lines in (("b", "1", ["x"]), ("a", "2", ["x"]), ("a", "1", ["y"]), ("", "z", ["x"]), ("c", "1", [])):
        land(str(tmp_path / "landing" / folder), name, lines)
    found = files.checksums(spark, str(tmp_path / "landing")).collect()
    assert {(r.path, r.length, r.copy_of) for r in found} == {
        ("b/1", 2, "a/2"), ("a/2", 2, None), ("a/1", 2, None), ("z", 2, "a/2")}
    assert {r.sha256 for r in found if r.path == "a/1"} == {hashlib.sha256(b"y\n").hexdigest()}


def test_a_dropped_database_keeps_external_files(spark, tmp_path):
    for name, schema in (("products", "item_id string, price double"), ("patients", "mrn long"), ("app_users", "user_id string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    want = {("shop_a_b__c", "products", "MANAGED", ("item_id string", "price double")), ("shop_a_b__c", "patients", "EXTERNAL", ("mrn bigint",)),
            ("shop_a_b__c", "known_users", "VIEW", ("user_id string",))}
    for _ in range(2):
        rows = catalog.audit_and_drop(spark, str(tmp_path), "a b+-c").collect()
        assert {(*r[:3], tuple(r.columns)) for r in rows} == want
    assert not spark.catalog.databaseExists("shop_a_b__c")
    spark.sql("CREATE DATABASE kept")
    spark.sql("CREATE TABLE kept.inside USING parquet AS SELECT 1 AS x")
    spark.sql(f"CREATE TABLE kept.outside USING parquet LOCATION '{tmp_path}/outside' AS SELECT 1 AS x")
    catalog.drop_database(spark, "kept")
    assert os.listdir(tmp_path / "outside")
