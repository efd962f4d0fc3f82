"""Command-line runner: ``python -m tillroll list`` and
``python -m tillroll run JOB TABLE_FOLDER [--output PATH] [--format parquet|csv] [--show N]``.

Each job reads the Parquet tables of TABLE_FOLDER; the result is shown, or
written to PATH (replacing it)."""

from __future__ import annotations

import argparse
import sys

from tillroll.plans import activity, analyses, dashboard, exports, feed, insights, line_store, prepare, report, requests, search_index, sql, summary
from tillroll.session import local_session
from tillroll.streaming import views

JOB_MODULES = [analyses, activity, dashboard, exports, feed, insights, line_store, prepare, report, requests, search_index, sql, summary, views]

# Functions of the modules above that are helpers rather than jobs.
NOT_JOBS = {
    "prepared_lines",
    "prepared_output_path",
    "build_prepared",
    "selection_daily_table",
    "browse_page",
    "export_name",
    "export_root",
    "export_csv",
    "export_workbooks",
    "write_quarantine",
    "present_feed_ids",
    "merge_events",
    "write_sheet_lines",
    "read_store",
    "write_request_extracts",
    "write_reports",
    "lines_with_feed",
    "latest_version",
    "start_summary",
    "add_deliveries",
    "store_path",
    "sheets_tag",
    "stored_sheets_path",
    "feed_path",
    "read_prepared",
    "summary_path",
    "read_totals",
    "build_line_store",
    "stored_lines",
    "sheet_totals",
    "register_transactions",
    "index_path",
    "pieces_of",
    "write_blocks",
    "block_pieces",
    "build_search_index",
    "term_pieces",
    "candidate_lines",
    "sql_query",
}


def jobs() -> dict:
    """Every job ``name(spark, table_folder, ...)`` of the plan and streaming modules."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if not callable(fn) or name.startswith("_") or name in NOT_JOBS or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
            if params == ["spark", "source_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding lines_sheet1.parquet, lines_sheet2.parquet, ...")
    run.add_argument("--output", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in jobs().items():
            print(f"{name:36} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    table = jobs()
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or local_session()
    result = table[args.job](spark, args.folder)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
