"""Data-quality expectations: drop, warn or fail on rule violations, with counts.

A rule is a boolean Column; a NULL result counts as a violation. Counts are
gathered with ``observe`` while the rows flow to their sink, so checking a rule
costs no extra pass over the data.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidewater import tables


class ExpectationFailed(RuntimeError):
    pass


def passes(rule: Column) -> Column:
    return F.coalesce(rule, F.lit(False))


@dataclass
class Checked:
    """Rows after an expectation, plus the observation that counts violations per rule."""
    rows: DataFrame
    metrics: Observation = field(repr=False)
    rules: tuple[str, ...] = ()

    action: str = "warn"

    def failed(self) -> dict[str, int]:
        """Violations per rule; available after ``rows`` has been written or counted."""
        got = self.metrics.get
        return {r: int(got.get(f"failed_{r}") or 0) for r in self.rules}

    def report(self) -> dict[str, dict[str, int]]:
        """Per rule, ``dropped_records`` (drop) or ``failed_records`` (warn), plus the input row count."""
        name = "dropped_records" if self.action == "drop" else "failed_records"
        total = int(self.metrics.get.get("input_rows") or 0)
        return {r: {name: n, "input_rows": total} for r, n in self.failed().items()}


def _passes_all(rules: dict[str, Column]) -> Column:
    keep = F.lit(True)
    for rule in rules.values():
        keep = keep & passes(rule)
    return keep


def _observe(df: DataFrame, rules: dict[str, Column], metric: str = "failed_records",
             name: str | None = None) -> tuple[DataFrame, Observation]:
    """Observe the input rows, the rows breaking any rule (as ``metric``) and the rows breaking each rule.

    Names must differ within one plan, so only reported expectations pass one.
    """
    obs = Observation(name)
    aggs = [F.count(F.lit(1)).alias("input_rows"), F.count_if(~_passes_all(rules)).alias(metric)]
    aggs += [F.count_if(~passes(rule)).alias(f"failed_{name}") for name, rule in rules.items()]
    return df.observe(obs, *aggs), obs


def expect_warn(df: DataFrame, rules: dict[str, Column]) -> Checked:
    """Keep every row; count the violations of each rule."""
    observed, obs = _observe(df, rules, "failed_records", ",".join(rules))
    return Checked(observed, obs, tuple(rules), "warn")


def expect_drop(df: DataFrame, rules: dict[str, Column]) -> Checked:
    """Keep only rows passing every rule; count the dropped rows per rule."""
    observed, obs = _observe(df, rules, "dropped_records", ",".join(rules))
    return Checked(observed.filter(_passes_all(rules)), obs, tuple(rules), "drop")


def quarantine(df: DataFrame, rule: Column) -> DataFrame:
    """The rows a rule rejects."""
    return df.filter(~passes(rule))


def write_or_fail(df: DataFrame, rules: dict[str, Column], table: tables.VersionedTable) -> str:
    """Update ``table`` with ``df`` only if no row violates a rule.

    The rows are written once to a staged version while violations are counted;
    the version is committed (marked readable) only when every count is zero, so
    on failure the table keeps its previous contents.
    """
    observed, obs = _observe(df, rules)
    staged = table.stage(observed)
    failed = {n: int(obs.get.get(f"failed_{n}") or 0) for n in rules}
    bad = {n: c for n, c in failed.items() if c}
    if bad:
        raise ExpectationFailed("expectation failed: " + ", ".join(f"{n} ({c} rows)" for n, c in bad.items()))
    return table.publish(staged)


EVENT_LOG_SCHEMA = ("id string, timestamp timestamp, event_type string, level string, "
                    "origin struct<pipeline_name:string, flow_name:string, update_id:string>, details string")


def log_flow_progress(spark, log_dir: str, pipeline: str, flow: str, update_id: str, output_rows: int,
                      checked: Checked | None = None, dataset: str | None = None) -> None:
    """Append one completed-flow event (rows written, expectation results) to a pipeline event log.

    The log has the same columns as the pipelines' event log, so the flow and
    expectation reports read it unchanged.
    """
    quality_part = {}
    if checked is not None:
        failed = checked.failed()
        total = int(checked.metrics.get.get("input_rows") or 0)
        quality_part = {"data_quality": {
            "dropped_records": sum(failed.values()) if checked.action == "drop" else 0,
            "expectations": [{"name": r, "dataset": dataset or flow, "passed_records": total - n,
                              "failed_records": n} for r, n in failed.items()]}}
    details = json.dumps({"flow_progress": {"status": "COMPLETED", "metrics": {"num_output_rows": output_rows},
                                            **quality_part}})
    row = spark.createDataFrame([(str(uuid.uuid4()), "flow_progress", "INFO", pipeline, flow, update_id, details)],
                                "id string, event_type string, level string, p string, f string, u string, "
                                "details string")
    row.select("id", F.current_timestamp().alias("timestamp"), "event_type", "level",
               F.struct(F.col("p").alias("pipeline_name"), F.col("f").alias("flow_name"),
                         F.col("u").alias("update_id")).alias("origin"), "details") \
        .write.mode("append").parquet(log_dir)


def rule_metrics(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per rule: rows passing and rows failing (false or NULL), from one aggregate."""
    aggs = [F.count_if(passes(rule)).alias(f"p_{n}") for n, rule in rules.items()]
    aggs += [F.count_if(~passes(rule)).alias(f"f_{n}") for n, rule in rules.items()]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"p_{n}").alias("passed"),
                              F.col(f"f_{n}").alias("failed")) for n in rules])
    return wide.select(F.inline(rows))
