"""Run one batch job over a folder of tables and write its result.

    python -m ledgerline JOB TABLES_DIR OUTPUT [--format parquet]
    python -m ledgerline --list
    spark-submit ledgerline/__main__.py JOB TABLES_DIR OUTPUT
"""

from __future__ import annotations

import argparse
import inspect

from ledgerline.plans import jobs
from ledgerline.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "d"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job}")
    if not (args.tables_dir and args.output):
        parser.error("give TABLES_DIR and OUTPUT")
    spark = build_session()
    getattr(jobs, args.job)(spark, args.tables_dir).write.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
