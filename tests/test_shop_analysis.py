"""Attribution, recommendations and experiments on hand-worked rows, all made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from tidewater import tables
from tidewater.plans import accounts, attribution, experiments, pipeline_log, recommendations, user_history, visits

HOUR = 3_600_000_000
DAY = 24 * HOUR


def write_table(rows, schema, spark, folder, name):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def write_events(events, spark, folder):
    """Messages of (offset, user, event name, event time, traffic source)."""
    keys = ("user_id", "event_name", "event_timestamp", "traffic_source")
    rows = [(b"k", offset, 0, 1, "t", json.dumps({k: v for k, v in zip(keys, event) if v is not None}).encode())
            for offset, *event in events]
    write_table(rows, "key binary, offset long, partition int, timestamp long, topic string, value binary", spark, folder, "envelopes")


def test_orders_go_to_the_last_visit_before_them(spark, tmp_path):
    write_table([("u1", "a@x"), ("u2", "a@x"), ("u2", "a@x"), ("u3", "b@x"), (None, "c@x"), ("u4", None)],
                "user_id string, email string", spark, tmp_path, "app_users")
    write_events([(1, "u1", "home", HOUR, "search"), (2, "u2", "home", 3 * DAY, "social"), (3, "u2", "home", 3 * DAY, None),
                  (4, "u1", "home", 9 * DAY, "late"), (5, "u3", "home", 5 * DAY, "direct"), (6, "u3", "home", None, "timeless")],
                 spark, tmp_path)
    orders = [(1, "a@x", 2 * DAY, 10.0), (1, "a@x", 2 * DAY, 10.0), (2, "a@x", 3 * DAY - 1, 20.0),
              (3, "a@x", 3 * DAY, 40.0),       # at the same instant as two events; the later offset has no source
              (4, "b@x", 5 * DAY - 1, 1.0),    # before the customer's first event
              (5, "b@x", 5 * DAY + HOUR, 2.0), (6, "c@x", DAY, 3.0), (7, None, DAY, 4.0), (8, "a@x", 0, 5.0), (9, "a@x", None, 6.0)]
    write_table(orders, "order_id long, email string, transaction_timestamp long, purchase_revenue_in_usd double", spark, tmp_path,
                "purchases")
    day = lambda n: dt.date(1970, 1, 1 + n)
    found = {tuple(r) for r in attribution.revenue_by_traffic_source(spark, str(tmp_path)).collect()}
    assert found == {(day(2), "search", 2, 30.0), (day(3), None, 1, 40.0), (day(4), None, 1, 1.0), (day(5), "direct", 1, 2.0),
                     (day(1), None, 2, 7.0), (None, None, 2, 11.0)}


def test_sales_count_under_the_segment_of_their_time(spark, tmp_path):
    names = ("customer_id tax_id tax_code customer_name state city postcode street number unit region district lon lat ship_to_address "
             "valid_from valid_to units_purchased loyalty_segment").split()

    def line(**cells):
        return ",".join(str(cells.get(n, "")) for n in names)

    # Segment 2 holds within segment 1's time, and segment 3 has an end.
    versions = [line(customer_id=7, customer_name="Ann", valid_from=100, loyalty_segment=1),
                line(customer_id=7, customer_name="Ann", valid_from=200, valid_to=300, loyalty_segment=2),
                line(customer_id=8, customer_name="Bo", valid_from=100, valid_to=200, loyalty_segment=3),
                line(customer_id=7, customer_name="Ann Lee", valid_from=150, loyalty_segment=9)]
    write_table([("f", i, text) for i, text in enumerate([",".join(names), *versions], 1)], "file_name string, line_number int, line string",
                spark, tmp_path, "customer_files")
    usd, eur = ("USD", 5, 2), ("EUR", 7, None)
    orders = [("7", "Ann", "99", 1, [usd]), ("7", "Ann", "100", 2, [usd, usd, eur]), ("7", "Ann", "100", 2, [usd, usd, eur]), ("7", "Ann", "250", 3, [usd]),
              ("7", "Ann", "300", 4, [usd]), ("8", "Bo", "200", 5, [usd]), ("8", "Bo", "1.5", 6, [usd]), ("8", "Bo", "150", None, [usd]), ("8", "Bo", "150", 7, [])]
    write_table(orders, "customer_id string, customer_name string, order_datetime string, order_number long, "
                        "ordered_products array<struct<curr:string,price:long,qty:long>>", spark, tmp_path, "sales_orders")
    day = dt.date(1970, 1, 1)
    assert {tuple(r) for r in attribution.sales_by_loyalty_segment(spark, str(tmp_path)).collect()} == {
        (day, None, "USD", 2, 4, 10), (day, 1, "USD", 3, 10, 25), (day, 1, "EUR", 2, None, 14), (day, 2, "USD", 1, 2, 5), (None, None, "USD", 1, 2, 5)}


def test_recommendations_equal_counting_by_hand(spark):
    draw = random.Random(5)
    bought = {f"c{i}": set(draw.sample("abcdefg", draw.randrange(5))) for i in range(40)}
    rows = [(c, i) for c, items in bought.items() for i in items] * 2 + [(None, "a"), ("c1", None)]
    found = recommendations.recommend(spark.createDataFrame(rows, "email string, item string"), "email", "item", 2).collect()
    together = lambda a, b: sum({a, b} <= items for items in bought.values())
    want = set()
    for c, items in bought.items():
        scores = sorted((-sum(together(i, b) for i in items), b) for b in "abcdefg" if b not in items)
        want |= {(c, rank, b, -s) for rank, (s, b) in enumerate([x for x in scores if x[0]][:2], 1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_assignments_stay_when_users_are_added(spark, tmp_path):
    store = tables.VersionedTable(spark, str(tmp_path / "draws"))
    users = lambda n: spark.range(n).selectExpr("cast(id as string) as user_id").union(spark.sql("select null union all select '1'"))
    first = {r.user_id: r.in_experiment for r in experiments.assign(users(4000), store).collect()}
    second = {r.user_id: r.in_experiment for r in experiments.assign(users(5000), store).collect()}
    assert len(first) == 4000 and len(second) == 5000 and first.items() <= second.items()
    assert abs(sum(second.values()) / 5000 - 0.75) < 5 * (0.75 * 0.25 / 5000) ** 0.5
    assert len(experiments.assign(users(10), store).collect()) == 10


@pytest.mark.parametrize("users, want", [
    # 30 of 100 against 50 of 100: 0.2 / sqrt(0.4 * 0.6 * 0.02).
    ([("A", i < 30) for i in range(100)] + [("B", i < 50) for i in range(100)],
     {("A", 100, 30, 0.3, 2.886751, True), ("B", 100, 50, 0.5, 2.886751, True)}),
    ([("A", False), ("B", False)], {("A", 1, 0, 0.0, None, None), ("B", 1, 0, 0.0, None, None)}),
    ([("A", True), ("B", True)], {("A", 1, 1, 1.0, None, None), ("B", 1, 1, 1.0, None, None)}),
    ([("B", True), ("B", False)], {("B", 2, 1, 0.5, None, None)}),
    ([], set()),
])
def test_significance_of_two_rates(spark, users, want):
    found = experiments.conversion_test(spark.createDataFrame(users, "arm string, buyer boolean"), "arm", "buyer").collect()
    assert {(*r[:4], r[4] if r[4] is None else round(r[4], 6), r[5]) for r in found} == want


def test_a_user_buys_once_in_the_arm_of_its_id(spark, tmp_path):
    write_events([(1, "u1", "purchase", 1, None), (2, "u1", "purchase", 2, None), (2, "u1", "purchase", 2, None), (3, "u2", "Purchase", 1, None),
                  (4, "ux", None, 1, None), (5, None, "purchase", 1, None)], spark, tmp_path)
    assert {tuple(r)[:3] for r in experiments.clickstream_ab_test(spark, str(tmp_path)).collect()} == {("A", 2, 0), ("B", 1, 1)}


def test_visits_end_with_a_pause(spark, tmp_path):
    minute, cart = 60_000_000, lambda *usd: [{"item_revenue_in_usd": u} for u in usd]
    events = [(1, 0, "add_to_cart", cart(5.0, None)), (2, 30 * minute, "home", None),      # exactly 30 minutes: the same visit
              (3, 60 * minute + 1, "checkout_start", cart(7.0)), (4, 61 * minute, "add_to_cart", cart(8.0, 1.0)), (4, 61 * minute, "add_to_cart", cart(8.0, 1.0)),
              (5, 61 * minute, "Purchase", []),
              (6, 200 * minute, "purchase", cart(9.0)), (7, 201 * minute, "add_to_cart", cart(2.0)), (8, None, "home", None)]
    rows = [(None, o, 0, 1, "t", json.dumps({"user_id": "u", "event_name": n, "event_timestamp": t, "items": i}).encode()) for o, t, n, i in events]
    write_table(rows, "key binary, offset long, partition int, timestamp long, topic string, value binary", spark, tmp_path, "envelopes")
    at = lambda micros: dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    assert sorted(map(tuple, visits.clickstream_visits(spark, str(tmp_path)).collect())) == [
        ("u", at(0), at(30 * minute), 2, "add_to_cart", 5.0), ("u", at(60 * minute + 1), at(61 * minute), 3, "checkout_start", 9.0),
        ("u", at(200 * minute), at(201 * minute), 2, "purchase", None)]


def test_runs_count_failures_in_a_row(spark, tmp_path):
    at = lambda hour: dt.datetime(2026, 2, 1, hour)
    state = lambda s: json.dumps({"update_progress": {"state": s}})
    flow = lambda s, n=None: json.dumps({"flow_progress": {"status": s, "metrics": {"num_output_rows": n}}})
    rows = [("1", at(1), "update_progress", ("p", None, "r1"), state("FAILED")), ("2", at(2), "update_progress", ("p", None, "r2"), state("RUNNING")),
            ("3", at(2), "update_progress", ("p", None, "r2"), state("FAILED")), ("4", at(2), "flow_progress", ("p", "f", "r2"), flow("FAILED")),
            ("5", at(3), "flow_progress", ("p", "f", "r2"), flow("FAILED")), ("6", at(3), "flow_progress", ("p", "g", "r2"), flow("COMPLETED", 7)),
            ("7", at(4), "flow_progress", ("p", "g", "r3"), "{broken"), ("8", at(5), "update_progress", ("p", None, "r4"), state("FAILED")),
            ("9", at(1), "update_progress", ("q", None, "r1"), state("COMPLETED")), ("10", at(1), "user_action", ("q", None, None), "{}")]
    write_table(rows, "id string, timestamp timestamp, event_type string, origin struct<pipeline_name:string,flow_name:string,update_id:string>, details string",
                spark, tmp_path, "pipeline_events")
    assert {tuple(r) for r in pipeline_log.run_report(spark, str(tmp_path)).collect()} == {
        ("p", "r1", at(1), at(1), "FAILED", 0, None, 1), ("p", "r2", at(2), at(3), "FAILED", 1, 7, 2), ("p", "r3", at(4), at(4), None, 0, None, 0),
        ("p", "r4", at(5), at(5), "FAILED", 0, None, 1), ("q", "r1", at(1), at(1), "COMPLETED", 0, None, 0)}


def test_published_history_names_nobody(spark, data_dir):
    public = user_history.deidentified(spark, data_dir)
    assert public.columns == ["user_key", "email_domain", "from_version", "valid_from", "to_version", "valid_to"]
    for version in (1, 20, 60):
        shown = public.where(f"from_version <= {version} and coalesce(to_version > {version}, true)")
        assert shown.count() == shown.select("user_key").distinct().count() == user_history.as_of_version(spark, data_dir, version).count()


def test_accounts_are_active_by_their_latest_activity(spark, tmp_path):
    store = accounts.ActivityStore(spark, str(tmp_path / "store"))
    day = lambda n, hour=0: (dt.datetime(2026, 3, n, hour) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    new = lambda events, orders: accounts.activity(spark.createDataFrame(events, "user_id string, event_timestamp long"),
                                                   spark.createDataFrame(orders, "email string, transaction_timestamp long"))
    users = spark.createDataFrame([("a", "a@x"), ("a", None), ("b", "b@x"), ("c", "b@x"), ("d", None), (None, "a@x")], "user_id string, email string")
    report = lambda latest, as_of: {r.user_id: (r.last_active, r.status) for r in accounts.status(users, latest, as_of, 2).collect()}
    first = store.refresh(new([("a", day(5)), ("a", day(9)), ("d", 0), ("d", None), ("x", day(5))], [("b@x", day(3)), (None, day(5))]), "2026-03-05")
    assert report(first, "2026-03-05") == {"a": (dt.datetime(2026, 3, 5), "active"), "b": (dt.datetime(2026, 3, 3), "active"),
                                           "c": (dt.datetime(2026, 3, 3), "active"), "d": (None, "unused")}
    # Nothing new but a late event; what lay ahead now counts.
    second = store.refresh(new([("c", day(7, 1))], []), "2026-03-09 12:00:00")
    assert report(second, "2026-03-09 12:00:00") == {"a": (dt.datetime(2026, 3, 9), "active"), "b": (dt.datetime(2026, 3, 3), "inactive"),
                                                     "c": (dt.datetime(2026, 3, 7, 1), "inactive"), "d": (None, "unused")}


def test_people_are_joined_by_chains_of_emails(spark):
    chain = [(f"u{i:03d}", f"{e}@x") for i in range(40) for e in (i, i + 1)]
    random.Random(3).shuffle(chain)
    others = [("v1", "v@x"), ("v2", "v@x"), ("w", None), (None, "v@x"), (None, "0@x")]
    found = dict(map(tuple, accounts.people(spark.createDataFrame(chain + others, "user_id string, email string")).collect()))
    assert found == {f"u{i:03d}": "u000" for i in range(40)} | {"v1": "v1", "v2": "v1", "w": "w"}
