"""Command line: run one job over a folder of landed tables."""

from __future__ import annotations

import argparse
import inspect
import sys

from sightline.catalog import JOBS
from sightline.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sightline")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", default=None, help="write the result as Parquet here")
    parser.add_argument("--explain", action="store_true", help="print the formatted plan")
    parser.add_argument("--run-date", help="day of the run, YYYY-MM-DD")
    parser.add_argument("--top-n", type=int, help="rows of a ranking to keep")
    parser.add_argument("--keyword-id", help="search only this keyword")
    args = parser.parse_args(argv)
    given = {k: v for k in ("run_date", "top_n", "keyword_id") if (v := getattr(args, k)) is not None}
    if unknown := given.keys() - inspect.signature(JOBS[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")

    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.tables, **given)
    if args.explain:
        df.explain("formatted")
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
