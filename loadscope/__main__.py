"""Command line: run one job over a tables folder.

    python -m loadscope list
    python -m loadscope run rank_procedures --tables /data/telemetry --store /data/store --show 20
    python -m loadscope run capture_read_metrics --tables /data/telemetry --out /data/reports/reads
"""

from __future__ import annotations

import argparse
import inspect

from loadscope.plans import (dependency_jobs, document_jobs, memory_jobs, procedure_jobs, review_jobs, source_jobs,
                             trace_jobs, usage_jobs)
from loadscope.streaming import ple, pressure, procedures, table_usage, trace

MODULES = [procedure_jobs, usage_jobs, memory_jobs, trace_jobs, source_jobs, document_jobs, dependency_jobs, review_jobs]
STREAMS = {"watch_memory_pressure": pressure.watch_memory_pressure,
           "stream_ple": ple.stream_ple, "stream_trace": trace.stream_trace,
           "stream_table_usage": table_usage.stream_table_usage,
           "stream_procedure_stats": procedures.stream_procedure_stats,
           "stream_procedure_activity": procedures.stream_procedure_activity}


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    found.update(STREAMS)
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="loadscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the exports as <name>.parquet")
    run.add_argument("--store", help="folder of stored tables the job maintains")
    run.add_argument("--peak-hours", type=int, nargs=2, metavar=("FIRST", "LAST"), help="peak hours of jobs that use them")
    run.add_argument("--out", help="write the result as parquet here")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None)
    args = parser.parse_args()
    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            print(f"{name}: {(table[name].__doc__ or '').strip().splitlines()[0]}")
        return
    from loadscope.session import build_session

    spark = build_session(args.master)
    fn = table[args.job]
    given = {"store": args.store, "peak_hours": args.peak_hours and tuple(args.peak_hours)}
    kwargs = {k: v for k, v in given.items() if v and k in inspect.signature(fn).parameters}
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
