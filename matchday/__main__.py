"""Run one job over a dataset folder from the command line.

    python -m matchday JOB DATA_DIR [--show N] [--out PATH]

``JOB`` is any job of ``matchday.plans`` (``python -m matchday --list`` lists
them). The result is printed (``--show``, default 20 rows) or written as
Parquet to a new folder (``--out``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from matchday.plans import maintenance, reports, rules, season, series, streams, validation

MODULES = (reports, rules, validation, series, maintenance, season, streams)


def available_jobs() -> dict:
    """Jobs of ``matchday.plans`` that take ``(spark, data_dir)``, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            required = [p.name for p in sig.parameters.values() if p.default is p.empty]
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if (fn.__module__ == module.__name__ and returns_frame
                    and required == ["spark", "data_dir"]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen job."""
    parser = argparse.ArgumentParser(prog="python -m matchday", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    from matchday.session import build_session

    spark = build_session()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
