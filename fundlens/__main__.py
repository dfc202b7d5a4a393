"""Run one fundlens job and write its result: ``python -m fundlens JOB DATA_DIR OUTPUT``.

JOB is the name of any job function in ``fundlens.plans`` or
``fundlens.streaming.jobs`` (see ``--list``).  The result is written to
OUTPUT as Parquet, or as a CSV folder with ``--format csv``.  Under
spark-submit the launcher's session settings apply.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = [
    "fundlens.plans.ingest",
    "fundlens.plans.reconciliation",
    "fundlens.plans.performance",
    "fundlens.plans.prices",
    "fundlens.plans.holdings",
    "fundlens.plans.steps",
    "fundlens.streaming.jobs",
]


def available_jobs() -> dict:
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == name and not attr.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    jobs.setdefault(attr, fn)
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fundlens", description="Run a fundlens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name}: {doc}")
        return
    if args.job not in jobs or not args.data_dir or not args.output:
        parser.error("give a known JOB, a DATA_DIR and an OUTPUT (see --list)")
    from fundlens.session import build_session
    from fundlens.sources.sinks import write_csv_report

    spark = build_session()
    result = jobs[args.job](spark, args.data_dir)
    if args.format == "csv":
        write_csv_report(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
