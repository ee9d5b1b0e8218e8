"""Run one job and write its result: ``python -m lossledger JOB TABLES OUT``.

Also usable as ``spark-submit --py-files lossledger.zip -m lossledger ...``.
Keyword parameters of a job are passed as ``--param name=value`` (values
that look like integers are passed as integers).
"""

from __future__ import annotations

import argparse
import sys

from lossledger.plans import (analytics, dashboard, events, files, maps, quality, quarantine, registry, sanitize,
                              streams, trends)
from lossledger.session import build_session

JOB_MODULES = [events, trends, maps, quality, sanitize, registry, quarantine, analytics, streams, files, dashboard]


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and not name.isupper():
            return job
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    return int(text) if text.lstrip("-").isdigit() else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lossledger", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"lossledger-{args.job}")
    df = find_job(args.job)(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
