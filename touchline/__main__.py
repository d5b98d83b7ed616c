"""Run one job from the command line.

    python -m touchline fact_standings /data/league --show 20
    python -m touchline stg_matches /data/league --output /data/out/stg_matches

The output is written as Parquet (overwriting the folder) or shown.
"""

from __future__ import annotations

import argparse
import inspect

from touchline import jobs
from touchline.session import build_session

JOBS = {
    name: fn
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="touchline", description="Run one touchline job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding one Parquet file per table")
    parser.add_argument("--output", help="folder to write the result to as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output folder is given")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
