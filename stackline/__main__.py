"""Run one job over a folder of input tables from the command line.

    python -m stackline best_season_job /data/tables --show 20
    python -m stackline section_warehouse_job /data/tables --out /data/summaries/sections
    python -m stackline load_files "/data/raw/*-2016-all_goalies.mpac" --spec goalies.json --param year=2016 --out /data/goalies

Jobs are the public ``(spark, folder)`` functions of ``stackline.plans``; ``load_files`` takes raw files and a spec.
"""

from __future__ import annotations

import argparse
import importlib

PLAN_MODULES = ("team_seasons", "skaters", "sections", "deliveries", "calls", "verse", "specs", "requests", "generic", "player_seasons",
                "file_loads")


def find_job(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"stackline.plans.{module}")
        job = getattr(mod, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m stackline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. best_season_job")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet; for load_files, the raw files")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: from the environment")
    parser.add_argument("--spec", help="load_files: the table spec, a JSON file or JSON text")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="load_files: a parameter of the spec")
    args = parser.parse_args(argv)
    if args.job == "load_files" and not (args.spec and args.out):
        parser.error("load_files needs --spec and --out")

    from stackline.session import build_session

    spark = build_session(f"stackline {args.job}", args.master)
    if args.job == "load_files":
        find_job(args.job)(spark, args.spec, args.folder, args.out, dict(p.split("=", 1) for p in args.param))
        return
    result = find_job(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
