"""Run one job from the command line or ``spark-submit``.

    python -m changelens all_views /data/changes --as-of 2026-04-01T00:00:00Z --output /data/out/views
    spark-submit --py-files changelens.zip changelens/__main__.py maintain_views /data/changes

The job's result is written as Parquet to ``--output``, or a sample of it is
shown when no output is given.
"""

from __future__ import annotations

import argparse
import inspect

from changelens.plans import ingest, log, reports, statistics, streams
from changelens.session import build_session

MODULES = (statistics, reports, ingest, log, streams)


def jobs() -> dict:
    """Every public function taking (spark, tables_dir) in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="changelens", description="Run one changelens job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding the input tables")
    parser.add_argument("--as-of", help="reporting clock, ISO-8601 (jobs that take one)")
    parser.add_argument("--scope", help="report scope (report jobs)")
    parser.add_argument("--event-type", help="event type: edit or new (count reports, type filter)")
    parser.add_argument("--horizon", help="trailing period: hour, week, month or year (recency filter)")
    parser.add_argument("--k", type=int, help="leaderboard length (leaderboard jobs)")
    parser.add_argument("--start", help="earliest or latest (log subscription)")
    parser.add_argument("--out-dir", help="working folder for jobs that write (default: below spark.checkpoint.dir)")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --output is given")
    args = parser.parse_args(argv)

    job = available[args.job]
    params = inspect.signature(job).parameters
    kwargs = {}
    options = (("as_of", "as_of"), ("scope", "scope"), ("out_dir", "out_dir"), ("event_type", "event_type"),
               ("horizon", "horizon"), ("k", "k"), ("start", "start"))
    for option, name in options:
        value = getattr(args, option)
        if value is not None:
            if name not in params:
                parser.error(f"{args.job} does not take --{option.replace('_', '-')}")
            kwargs[name] = value
    spark = build_session()
    result = job(spark, args.tables_dir, **kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
