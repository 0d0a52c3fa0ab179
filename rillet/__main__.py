"""Run one query or job from the command line.

    python -m rillet activity.dau_count_by_day /shared/landed
    python -m rillet jobs.daily_active_devices_job /shared/landed --param tz=Asia/Shanghai
    python -m rillet cdc.canal_table_snapshot /shared/landed --param table=payment_info --out /shared/out/payments

The first argument names a function in ``rillet.plans`` as ``module.function``.
Without ``--out`` the result is shown; with it, it is written as Parquet.
Parameters are passed as text, or as integers when they look like one.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = {"activity", "cdc", "jobs", "ledger", "streams"}


def resolve(name: str):
    module, _, function = name.partition(".")
    if module not in PLAN_MODULES or not function or function.startswith("_"):
        raise SystemExit(f"expected one of {sorted(PLAN_MODULES)} followed by .function, got {name!r}")
    fn = getattr(importlib.import_module(f"rillet.plans.{module}"), function, None)
    if not callable(fn):
        raise SystemExit(f"rillet.plans.{module} has no function {function!r}")
    return fn


def parse_params(items: list[str]) -> dict:
    params = {}
    for item in items:
        key, sep, value = item.partition("=")
        if not sep:
            raise SystemExit(f"parameters are key=value, got {item!r}")
        params[key] = int(value) if value.lstrip("-").isdigit() else value
    return params


def main(argv: list[str] | None = None, spark: SparkSession | None = None):
    parser = argparse.ArgumentParser(prog="python -m rillet", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", help="module.function in rillet.plans")
    parser.add_argument("tables_dir", help="folder of landed Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--param", action="append", default=[], help="key=value parameter; repeatable")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    fn = resolve(args.query)
    session = spark or SparkSession.builder.appName(f"rillet {args.query}").getOrCreate()
    result = fn(session, args.tables_dir, **parse_params(args.param))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return result


if __name__ == "__main__":
    main()
