"""Command-line runner: ``python -m tripwise <job> <root> [--out PATH] [--show N]``.

Runs one job over the tables under ``root``. With ``--out`` the result is written there as
Parquet (overwriting); otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tripwise import streaming
from tripwise.plans import cleaning, flows, ingest, profiling, redelivery, study, tipping, traffic, zones

MODULES = [cleaning, flows, ingest, profiling, redelivery, study, tipping, traffic, zones, streaming]


def available_jobs() -> dict:
    """Every public job of the form ``job(spark, root, ...)`` in the plan and streaming modules."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_root = [p.name for p in params[:2]] == ["spark", "root"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            own = fn.__module__ in (module.__name__, "tripwise.streaming.jobs")
            if not name.startswith("_") and takes_root and rest_optional and returns_frame and own:
                jobs[name] = fn
    return jobs


def describe(jobs: dict) -> str:
    """One line per job: its name and the first line of its docstring."""
    lines = []
    for name in sorted(jobs):
        doc = (jobs[name].__doc__ or "").strip().splitlines()
        lines.append(f"{name:36s} {doc[0] if doc else ''}")
    return "\n".join(lines)


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        print(describe(jobs))
        return
    parser = argparse.ArgumentParser(prog="tripwise", description="Run one trip analytics job (--list shows them).")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tripwise-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
