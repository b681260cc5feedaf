"""Command line.

    python -m regspark list
    python -m regspark run <job> <data folder> [--out <folder>] [--show N]
    python -m regspark import <warehouse> <delivered file>... [--strict]
    python -m regspark reports <warehouse>
    python -m regspark resume <warehouse> <data folder>

``run`` executes one job over a folder of registry tables; without ``--out``
the first rows are printed, with it the result is written as parquet.
``import`` loads delivered windows-1251 files into a warehouse and prints the
histogram, the average and the top three, as the registry's main run does;
``reports`` prints those three for a warehouse as it stands; ``resume`` loads
the files of a data folder that have no committed load yet, in arrival order.
"""

from __future__ import annotations

import argparse
import inspect

from regspark import jobs
from regspark.plans.load import resume_registry_load
from regspark.plans.main_run import registry_main_run, registry_reports
from regspark.plans.warehouse import Warehouse
from regspark.session import build_session
from regspark.sources import read_delimited_files, read_table


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def _print_reports(df) -> None:
    _print_all(df.orderBy("report", "rank"))


def _print_all(df) -> None:
    """Print every row; for results with a row per region or file."""
    df.show(max(1, df.count()), truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="regspark", description="Registry jobs on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name the jobs")
    run = commands.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    load = commands.add_parser("import", help="load delivered files, then print the reports")
    load.add_argument("warehouse")
    load.add_argument("files", nargs="+")
    load.add_argument("--strict", action="store_true")
    show = commands.add_parser("reports", help="print the reports of a warehouse")
    show.add_argument("warehouse")
    resume = commands.add_parser("resume", help="load the files without a committed load")
    resume.add_argument("warehouse")
    resume.add_argument("data_dir")
    args = parser.parse_args(argv)

    names = available_jobs()
    if args.command == "list":
        for name, fn in sorted(names.items()):
            print(f"{name:38s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(app_name=f"regspark-{args.command}")
    if args.command == "run":
        if args.job not in names:
            parser.error(f"unknown job: {args.job}")
        result = names[args.job](spark, args.data_dir)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "import":
        lines = read_delimited_files(spark, args.files).select("file_id", "line_no", "raw")
        _print_reports(registry_main_run(lines, Warehouse(spark, args.warehouse), strict=args.strict))
    elif args.command == "resume":
        warehouse = Warehouse(spark, args.warehouse)
        loaded = resume_registry_load(read_table(spark, args.data_dir, "registry_lines", spread=True),
                                      read_table(spark, args.data_dir, "registry_files"), warehouse)
        _print_all(loaded.groupBy("file_id").count().orderBy("file_id"))
    else:
        warehouse = Warehouse(spark, args.warehouse)
        _print_reports(registry_reports(warehouse.facilities(), warehouse.regions()))


if __name__ == "__main__":
    main()
