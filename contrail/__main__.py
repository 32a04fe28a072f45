"""Command line: run one query or job over a folder of source tables.

    python -m contrail list
    python -m contrail run flights_daily --root /data/flights [--out /data/out/daily] [--show 20]

``run`` resolves the name among the runnable plans, executes it on the session that
``spark-submit`` (or a local master) provides, and either writes the result as Parquet
to ``--out`` or prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect

from contrail.plans import (
    analysis, bronze, deliveries, forecasting, gold, lakehouse, models, network, operations, quality, relational, silver,
    sketches)
from contrail.session import build_session
from contrail.streaming import queries as streaming

PLAN_MODULES = (analysis, bronze, deliveries, forecasting, gold, lakehouse, models, network, operations, quality, relational,
                silver, sketches, streaming)


def runnable() -> dict[str, object]:
    """Every public ``(spark, root) -> DataFrame`` function of the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            returns = returns if isinstance(returns, str) else getattr(returns, "__name__", "")
            if list(sig.parameters)[:2] == ["spark", "root"] and returns == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="contrail")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable queries and jobs")
    run = sub.add_parser("run", help="run one query or job")
    run.add_argument("name")
    run.add_argument("--root", required=True, help="folder holding the source tables")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    run.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = runnable()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    spark = build_session(f"contrail-{args.name}", master=args.master)
    result = jobs[args.name](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
