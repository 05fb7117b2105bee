"""Property test: the merge operator against a direct Python simulation of MERGE, on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowbags import spark_rows
from tidewater.operators import mutation

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
target_rows = st.lists(st.tuples(keys, st.integers(0, 9)), max_size=8)
source_rows = st.lists(st.tuples(keys, st.integers(10, 19), st.sampled_from(["u", "d", "i"])), max_size=8)


def simulate(target, source):
    by_key = {k: (v, op) for k, v, op in source if k is not None}
    out = []
    for k, v in target:
        if k is not None and k in by_key:
            sv, op = by_key[k]
            if op == "u":
                out.append((k, sv))
            elif op == "d":
                continue
            else:
                out.append((k, v))
        else:
            out.append((k, v))
    target_keys = {k for k, _ in target if k is not None}
    for k, v, op in source:
        if (k is None or k not in target_keys) and op == "i":
            out.append((k, v))
    return sorted(out, key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=target_rows, source=source_rows)
def test_merge_matches_simulation(spark, target, source):
    seen = set()
    unique_source = []
    for k, v, op in source:
        if k is None or k not in seen:
            unique_source.append((k, v, op))
            seen.add(k)
    t = spark.createDataFrame(target, "k int, v int")
    s = spark.createDataFrame(unique_source, "k int, v int, op string")
    result = mutation.merge(t, s, ["k"], [
        mutation.WhenMatchedUpdate(condition="s.op = 'u'", set={"v": "s.v"}),
        mutation.WhenMatchedDelete(condition="s.op = 'd'"),
        mutation.WhenNotMatchedInsert(condition="s.op = 'i'"),
    ])
    assert sorted(spark_rows(result.table), key=repr) == simulate(target, unique_source)
