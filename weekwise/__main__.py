"""Run one query from the command line.

    python -m weekwise sales.cumulative_by_country /data/extracts --out /data/out/cumulative --format parquet
    python -m weekwise lockers.monthly_by_borough /data/extracts --show 20

The query is named as ``<module>.<function>`` of :mod:`weekwise.plans` (or
``streaming.<module>.<function>``); it receives the session and the folder of
input tables.  Results are written with Spark (``--out``) or a few rows are
shown (``--show``); nothing else is collected.
"""

from __future__ import annotations

import argparse
import importlib

from weekwise.session import build_session


def resolve(name: str):
    module, _, func = name.rpartition(".")
    package = "weekwise." + (module if module.startswith("streaming.") else f"plans.{module}")
    return getattr(importlib.import_module(package), func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m weekwise", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="<module>.<function>, e.g. sales.cumulative_by_country")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here (a new folder)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder, used only if the cluster names none")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    result = resolve(args.query)(spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
