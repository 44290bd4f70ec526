"""Run one job from the command line.

    python -m fieldsales rep_performance /data/sales
    python -m fieldsales period_report /data/sales --param start_date=2024-03-01 \\
        --param end_date=2024-03-31 --param rep_id=7 --out /data/reports/march
    python -m fieldsales --list

Without ``--out`` the first rows are shown; with it the full result is
written as Parquet.  Parameters are passed as text; whole numbers become
integers.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _jobs() -> dict:
    from fieldsales.plans import jobs
    from fieldsales.streaming import jobs as streaming, lockouts
    found = {}
    for module in (jobs, streaming, lockouts):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    return int(text) if text.lstrip("-").isdigit() else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fieldsales", description="Run a fieldsales job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the <table>.parquet datasets")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="write the full result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master; by default that of spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job or missing root: {args.job}")
    params = dict(p.split("=", 1) for p in args.param)

    from fieldsales.session import build_session, clear_scratch
    spark = build_session(args.master)
    df = jobs[args.job](spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    clear_scratch(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
