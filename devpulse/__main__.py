"""Run one batch job from the command line.

    python -m devpulse <job> <tables_dir> --out PATH [--date YYYY-MM-DD]

``<job>`` is a job name from ``devpulse.plans`` (for example ``dau_total_by_date``
or ``backfill_active_devices``). The result is written as Parquet to a new folder.
``--master`` names the cluster to run it on.
"""

from __future__ import annotations

import argparse
import inspect

from devpulse.plans import collect, maintenance, reports, topics
from devpulse.session import build_session


def _is_job(fn) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    return [p.name for p in params[:2]] == ["spark", "tables_dir"] and all(
        p.default is not inspect.Parameter.empty for p in params[2:]
    )


JOBS = {
    name: fn
    for module in (reports, topics, collect, maintenance)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_") and _is_job(fn)
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="devpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", required=True, help="new folder for the result, as Parquet")
    parser.add_argument("--date", help="date argument of single-date jobs")
    parser.add_argument("--master", default="local[*]", help="Spark master")
    args = parser.parse_args(argv)

    spark = build_session(args.master, f"devpulse-{args.job}")
    job = JOBS[args.job]
    kwargs = {"date": args.date} if args.date and "date" in inspect.signature(job).parameters else {}
    result = job(spark, args.tables_dir, **kwargs)
    result.write.parquet(args.out)


if __name__ == "__main__":
    main()
