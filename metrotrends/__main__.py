"""Run one named job: ``python -m metrotrends <job> <tables folder> [--out PATH] [--show N]``.

Jobs are the functions of ``metrotrends.plans`` that take ``(spark, root)``.
With ``--out`` the result is written as Parquet, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

PLAN_MODULES = ("posts", "stories", "matching", "catalog", "publish", "spatial", "heat", "lifecycle", "streams")


def find_job(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"metrotrends.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="metrotrends", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    from metrotrends.session import build_session

    spark = build_session(args.master)
    df = find_job(args.job)(spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
