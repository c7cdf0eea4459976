"""Command line: run one job over a capture folder.

    python -m feedscope --list
    python -m feedscope trending_hashtags /data/capture --show 20
    python -m feedscope sentiment_by_language /data/capture --output /data/out/sentiment --format parquet

``--master`` picks the Spark master when the command starts its own session
(default ``local[*]``); ``--checkpoint-dir`` sets the shared folder that jobs
writing files use.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from feedscope import jobs
from feedscope.session import build_session
from feedscope.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedscope", description="Run a feedscope job over a capture folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("capture_dir", nargs="?", help="folder holding the capture's Parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", help="write the full result to this new folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for jobs that write files")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.capture_dir:
        parser.error("give a job name from --list and a capture folder")

    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(master=args.master, app_name=f"feedscope-{args.job}", extra=extra)
    result = registry[args.job](spark, args.capture_dir)
    if args.output:
        writer = result.write
        if args.format == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        writer.format(args.format).save(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
