"""Each job compared, as a bag of rows, with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from rowbags import duck_rows, spark_rows
from tidewater.plans import ( catalog, clickstream, pings,
                              user_history
                             )


def test_approx_daily_users_within_tolerance(spark, data_dir, duck):
    approx = {r[0]: r[1] for r in spark_rows(clickstream.daily_active_users_approx(spark, data_dir))}
    exact = {r[0]: r[1] for r in duck_rows(duck, clickstream.EXACT_DAILY_USERS_SQL)}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert approx[day] == n
        else:
            assert abs(approx[day] - n) <= 0.05 * n
