"""Run one job from the command line and write its result.

    spark-submit --master yarn --py-files pitchbook.zip pitchbook/__main__.py \\
        schedule_board /data/club/2024-07-01 /data/reports

or ``python -m pitchbook ... --master local[8]`` for a local session.  The job's result is
written as a new version under ``<output>/<job>`` (see
:func:`pitchbook.sources.sinks.write_table`); jobs that change tables also
write their next states under the session's warehouse.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from pitchbook.plans import accounts, admission, attendance, booking, closing, cycle, maintenance, people, quality, shop, social
from pitchbook.session import build_session
from pitchbook.sources.sinks import write_table
from pitchbook.streaming import cancellations, waitlist
from pitchbook.streaming import jobs as streaming

MODULES = [
    booking, attendance, admission, people, social, shop, accounts, closing, maintenance, quality, cycle, streaming,
    cancellations, waitlist,
]


def available_jobs() -> dict[str, object]:
    """Every public function of the job modules callable as ``job(spark, root)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "root"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="pitchbook", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="snapshot folder holding <table>.parquet files")
    parser.add_argument("output", help="folder that receives the result")
    parser.add_argument("--as-of", default="now",
                        help="clock of the job, YYYY-MM-DD HH:MM:SS; by default the current time, read once")
    parser.add_argument("--master", help="Spark master; by default the launcher's")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)

    job = jobs[args.job]
    kwargs = {}
    if "as_of" in inspect.signature(job).parameters:
        now = datetime.now().replace(microsecond=0)
        kwargs["as_of"] = now if args.as_of == "now" else datetime.fromisoformat(args.as_of)
    elif args.as_of != "now":
        parser.error(f"{args.job} takes no --as-of")
    spark = build_session(args.master, args.shuffle_partitions)
    result = job(spark, args.root, **kwargs)
    written = write_table(result, f"{args.output.rstrip('/')}/{args.job}")
    print(f"{args.job}: {written.count()} rows written under {args.output.rstrip('/')}/{args.job}")
    spark.stop()


if __name__ == "__main__":
    main()
