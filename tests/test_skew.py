"""One key holding 40% of the rows: the sliced operators spread it over many tasks, a plain window does not.

Per-task shuffle reads come from Spark's status store (no UI needed).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.operators import sequences

ROWS = 60_000


def busiest_task_records(spark, action) -> int:
    """Largest number of shuffle records read by one task while ``action`` runs."""
    sc = spark.sparkContext
    group = f"skew-{id(action)}"
    sc.setJobGroup(group, "skew check")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    store = sc._jsc.sc().statusStore()
    most = 0
    for job in sc.statusTracker().getJobIdsForGroup(group):
        for stage in sc.statusTracker().getJobInfo(job).stageIds:
            tasks = store.taskList(stage, 0, 1_000_000).iterator()
            while tasks.hasNext():
                metrics = tasks.next().taskMetrics()
                if metrics.isDefined():
                    most = max(most, metrics.get().shuffleReadMetrics().recordsRead())
    return most


@pytest.fixture(scope="module")
def skewed(spark):
    # made-up rows: key "hot" holds 40% of them, spread over a long time range
    key = F.when(F.col("id") % 5 < 2, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string")))
    return spark.range(ROWS).select(key.alias("k"), (F.col("id") * 37 % 1_000_000).alias("t"),
                                    F.col("id").alias("pos"), (F.col("id") % 3).cast("string").alias("s"),
                                    F.lit(1.0).alias("v"))


@pytest.fixture
def fixed_partitions(spark):
    before = (spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before[0])
    spark.conf.set("spark.sql.shuffle.partitions", before[1])


def _noop(df):
    return lambda: df.write.format("noop").mode("overwrite").save()


def test_plain_window_puts_the_hot_key_in_one_task(spark, skewed, fixed_partitions):
    hot = skewed.filter("k = 'hot'").count()
    w = Window.partitionBy("k").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    assert busiest_task_records(spark, _noop(skewed.withColumn("r", F.sum("v").over(w)))) >= hot


@pytest.mark.parametrize("op", ["running_sum", "row_number", "with_neighbors", "runs"])
def test_sliced_operators_split_the_hot_key(spark, skewed, fixed_partitions, op):
    hot = skewed.filter("k = 'hot'").count()
    bucket = F.floor(F.col("t") / 3600)
    jobs = {
        "running_sum": lambda: sequences.running_sum(skewed, ["k"], "t", "v", bucket, "r"),
        "row_number": lambda: sequences.row_number(skewed, ["k"], ["t", "pos"], bucket, "r"),
        "with_neighbors": lambda: sequences.with_neighbors(skewed, ["k"], ["t", "pos"], bucket, prev={"p": "v"}),
        "runs": lambda: sequences.runs(skewed, ["k"], ["t", "pos"], "s", "t", bucket),
    }
    assert busiest_task_records(spark, _noop(jobs[op]())) < hot / 3
