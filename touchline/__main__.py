"""Run one job from the command line.

    python -m touchline JOB TABLES_DIR [--master local[*]] [--show 20]
                                       [--param NAME=VALUE ...]
                                       [--out PATH --format parquet|csv|json]
    python -m touchline --list

``JOB`` is any job of :mod:`touchline.plans` (for example
``league_standings`` or ``match_stream_job``); its result is shown or
written to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from touchline.plans import dashboard, ingest, league, shop, streams, upkeep
from touchline.session import build_session
from touchline.sources.export import export_table

PLAN_MODULES = (dashboard, league, shop, upkeep, ingest, streams)


def jobs() -> dict:
    """Every public job of the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def _param(text: str) -> tuple[str, object]:
    """``NAME=VALUE`` with VALUE read as an int, a float, a boolean or text."""
    name, _, value = text.partition("=")
    for convert in (int, float):
        try:
            return name, convert(value)
        except ValueError:
            pass
    if value.lower() in ("true", "false"):
        return name, value.lower() == "true"
    return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", default=None, help="write the result here instead")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="a job parameter, e.g. n=100 or zero_fill=false")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:26s} {doc}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR (see --list)")
    spark = build_session(args.master)
    result = available[args.job](spark, args.tables_dir, **dict(map(_param, args.param)))
    if args.out:
        export_table(result, args.out, args.format)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
