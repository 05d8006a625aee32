"""Command line: ``python -m wardbook QUERY TABLES_DIR [--master M] [--rows N]``.

Runs one query from ``wardbook.jobs`` over a folder of ``<table>.parquet``
datasets and prints the first rows of its result.
"""

from __future__ import annotations

import argparse
import inspect

from wardbook import jobs
from wardbook.session import build_session


def available() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardbook", description="Run a hospital operations query.")
    parser.add_argument("query", choices=available())
    parser.add_argument("tables_dir", help="folder holding one <table>.parquet dataset per model table")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    getattr(jobs, args.query)(spark, args.tables_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
