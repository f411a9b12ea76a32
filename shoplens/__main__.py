"""Run one job from the command line.

    python -m shoplens kpi_segment_mix /data/raw --out /data/reports/segment_mix
    python -m shoplens --list

Without --out the first rows are shown; with it the result is written as
Parquet (overwriting). The session comes from the environment (spark-submit
or a local master given with --master).
"""

from __future__ import annotations

import argparse
import inspect

from shoplens import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description="Run a shoplens job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder of raw tables (<table>.parquet)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--contract", help="contract file (JSON) for jobs that check tables against one")
    parser.add_argument("--master", help="Spark master, for local runs (for example local[8])")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.root:
        parser.error("the folder of raw tables is required")
    job = getattr(jobs, args.job)
    takes = inspect.signature(job).parameters.get("contracts")
    if args.contract and takes is None:
        parser.error(f"{args.job} takes no contract file")
    if not args.contract and takes is not None and takes.default is takes.empty:
        parser.error(f"{args.job} needs a contract file (--contract)")
    from shoplens.operators.contract import read_contract_file
    from shoplens.session import build_session

    spark = build_session(args.master)
    given = {"contracts": read_contract_file(spark, args.contract)} if args.contract else {}
    result = job(spark, args.root, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
