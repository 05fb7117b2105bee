"""Deletion requests on hand-worked rows, all made up for the test."""

from __future__ import annotations

import json

from tidewater.plans import erasure

SCHEMAS = {
    "app_users": "user_id string, email string, updated string",
    "user_updates": "user_id string, email string, type string, version long",
    "purchases": "order_id long, email string",
    "envelopes": "key binary, offset long, partition int, timestamp long, topic string, value binary",
    "pings": "user_id string, ping int",
}


def message(offset, key, text):
    return (key, offset, 0, 1, "t", text if text is None else text.encode())


def test_everything_of_deleted_users_goes(spark, tmp_path):
    user = lambda u: json.dumps({"user_id": u})
    rows = {
        # gone: deleted last; back: inserted again after a delete. They share one email, so that one stays.
        "app_users": [("gone", "Own@x ", "1"), ("gone", "Own@x ", "1"), ("gone", "shared@x", "1"), ("back", "shared@x", "1"),
                      (None, " own@X", "1"), (None, "shared@x", "1"), (None, None, "1"), ("GONE", "other@x", "1")],
        "user_updates": [("gone", "new@x", "insert", 1), ("gone", None, "delete", 5), ("gone", None, "delete", 5),
                         ("back", None, "delete", 2), ("back", "back@x", "insert", 3)],
        "purchases": [(1, "own@x"), (2, "NEW@x"), (3, "shared@x"), (4, None), (5, "back@x")],
        "envelopes": [message(1, b"gone", user("back")), message(2, None, user("gone")), message(3, b"back", user("back")),
                      message(4, None, user("gone") + "}"), message(5, b"gone", None), message(6, None, "{}")],
        "pings": [("gone", 1), ("gone", 1), ("back", 2), (None, 3)],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{tmp_path}/in/{name}.parquet")
    counts = {tuple(r) for r in erasure.erase(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert counts == {("app_users", 8, 4), ("user_updates", 5, 1), ("purchases", 5, 2), ("envelopes", 6, 3), ("pings", 4, 2)}
    left = lambda name: {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/{name}.parquet").collect()}
    assert {r[0] for r in left("purchases")} == {3, 4, 5} and {r[1] for r in left("envelopes")} == {3, 4, 6}
    assert left("user_updates") == set(rows["user_updates"][1:]) and left("app_users") == set(rows["app_users"][3:4] + rows["app_users"][5:])
    again = erasure.erase(spark, f"{tmp_path}/out", f"{tmp_path}/again").collect()
    assert [r.rows_removed for r in again] == [0] * 5
