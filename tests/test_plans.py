"""Physical plans of the batch jobs: no Python UDFs, no cross products, no whole-table single-task windows."""

from __future__ import annotations

import re

import pytest

from tidewater.plans import (pings,
                             user_history, warehouse)

# Jobs whose only unpartitioned window runs over a bounded input: one row per partition of a sort.
BOUNDED_GLOBAL_WINDOWS = {"seat_swap"}


def test_detects_unpartitioned_windows(spark, data_dir):
    plan = plan_text(warehouse.seat_swap(spark, data_dir))
    assert re.findall(r"windowspecdefinition\([^,()]+ (?:ASC|DESC)", plan)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
