"""Run one query or job from the command line.

    spark-submit --py-files cadenza.zip cadenza/__main__.py missing_per_year /data/landed --show 20
    python -m cadenza --list

The session comes from ``spark-submit`` (or a local one with the recommended
settings); whole jobs write their tables as usual and the result is shown or
counted.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cadenza.plans import audio, catalogue, charts, coverage, sounds, streams

MODULES = (coverage, charts, catalogue, audio, sounds, streams)


def _takes_session_and_folder(fn) -> bool:
    required = [p for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
    return [p.name for p in required] == ["spark", "root"]


def available() -> dict:
    """Every public ``(spark, folder)`` query of the plan modules, by name."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if (fn.__module__ == module.__name__ and not name.startswith("_") and name != "scored_table"
                    and _takes_session_and_folder(fn)):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cadenza", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query or job name")
    parser.add_argument("folder", nargs="?", help="folder holding one <table>.parquet per table")
    parser.add_argument("--show", type=int, default=0, help="rows to print (default: print the row count)")
    parser.add_argument("--list", action="store_true", help="list the available queries")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.folder:
        parser.error(f"unknown query {args.query!r} or missing folder; see --list")
    from cadenza.session import build_session

    spark = build_session(master=None)
    result = queries[args.query](spark, args.folder)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
