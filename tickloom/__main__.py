"""Run one batch job: ``python -m tickloom JOB ROOT [options]``.

``ROOT`` is the folder holding the raw tables.  Scheduled runs pass a lasting
``--location``, where tables are published and found again by the next run, and
their own run time as ``--as-of``.  With ``--out`` the result is also written
there as Parquet (the folder must not exist yet); otherwise the first ``--show``
rows are printed.  Under ``spark-submit`` the session comes from the submit
options; ``spark.checkpoint.dir`` must name a shared folder for jobs that write
tables without a location.
"""

from __future__ import annotations

import argparse
from inspect import signature

from tickloom.catalog import JOBS
from tickloom.session import build_session


def job_options(job, args: argparse.Namespace) -> dict:
    """The given options as arguments of ``job``; one that it doesn't take is an error."""
    taken = signature(job).parameters
    given = {"location": args.location, "strict": args.strict or None,
             "date_range": (args.start, args.end) if args.start and args.end else None}
    if args.as_of:
        # A history job takes the times of several runs.
        given |= {"clocks": (args.as_of,)} if "clocks" in taken else {"as_of": args.as_of}
    given = {name: value for name, value in given.items() if value is not None}
    unknown = sorted(set(given) - set(taken))
    if unknown:
        raise SystemExit(f"{args.job} doesn't take {', '.join(unknown)}")
    return given


def main(argv=None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root")
    parser.add_argument("--location", help="folder that keeps published tables between runs")
    parser.add_argument("--as-of", help="run time, YYYY-MM-DD HH:MM:SS in UTC")
    parser.add_argument("--start", help="first day of a backfill")
    parser.add_argument("--end", help="day after the last one of a backfill")
    parser.add_argument("--strict", action="store_true", help="fail if a landed record is rejected")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if bool(args.start) != bool(args.end):
        parser.error("--start and --end go together")
    job = JOBS[args.job]
    options = job_options(job, args)
    result = job(build_session(), args.root, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
