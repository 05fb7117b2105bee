"""Run one job from the command line and write its result as Parquet (or show a sample).

    python -m tidewater recordings.medallion /data/shop --out /data/out/heart_gold
    python -m tidewater clickstream.event_counts_by_user /data/shop --show 20
"""

from __future__ import annotations

import argparse
import importlib

from tidewater.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under tidewater.plans or tidewater.streaming, "
                                    "e.g. recordings.medallion or jobs.sales_orders_left_enrich")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--out", help="write the result here as Parquet (overwriting)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master; the cluster's default when omitted")
    args = parser.parse_args(argv)

    module_name, func_name = args.job.rsplit(".", 1)
    module = None
    for package in ("tidewater.plans", "tidewater.streaming"):
        try:
            module = importlib.import_module(f"{package}.{module_name}")
            break
        except ModuleNotFoundError:
            continue
    if module is None or not hasattr(module, func_name):
        parser.error(f"unknown job {args.job}")
    spark = build_session(args.master)
    result = getattr(module, func_name)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
