"""Command line: ``python -m marque <job> --tables DIR [--out DIR] [--files DIR]``.

Runs one job on the tables under ``--tables`` (one ``<name>.parquet`` per
table). Its result replaces the last one under ``--out``, or is added to the lead
collection under ``--tables``. ``query`` writes any registered job's result as
Parquet; the other commands are the jobs that write their own tables.
"""

from __future__ import annotations

import argparse
import inspect
import logging

from marque import jobs, runs
from marque.session import build_session

JOBS = {
    "clean": lambda spark, args: runs.run_clean_catalog(spark, args.tables, args.out, args.format),
    "clean-exports": lambda spark, args: runs.run_clean_exports(spark, args.tables, args.out, args.files),
    "normalize": lambda spark, args: runs.run_normalize(spark, args.tables, args.out, args.keys, args.format),
    "update-models": lambda spark, args: runs.run_update_models(spark, args.tables, args.out),
    "publish": lambda spark, args: runs.run_publish_documents(spark, args.tables, args.out),
    "quarantine": lambda spark, args: runs.run_date_quarantine(spark, args.tables, args.out),
    "scan-exports": lambda spark, args: runs.run_scan_exports(spark, args.tables, args.out),
    "merge-snapshot": lambda spark, args: runs.run_merge_snapshot(spark, args.tables, args.out),
    "ingest": lambda spark, args: runs.run_ingest(spark, args.tables, args.out),
    "load-documents": lambda spark, args: runs.run_load_documents(spark, args.tables, args.files),
    "recover-leads": lambda spark, args: runs.run_recover_leads(spark, args.tables),
    "complete-leads": lambda spark, args: runs.run_complete_documents(spark, args.tables),
    "repair-brands": lambda spark, args: runs.run_repair_brands(spark, args.tables),
}
IN_PLACE = ["load-documents", "recover-leads", "complete-leads", "repair-brands"]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m marque")
    parser.add_argument("job", choices=[*JOBS, "query"])
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--out", help="output folder; for ingest, the folder of the stream's progress and counts")
    parser.add_argument("--files", help="folder of files for load-documents (JSON arrays) and clean-exports (CSV)")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--keys", default="name", choices=["name", "path"])
    parser.add_argument("--name", help="job name for 'query'")
    parser.add_argument("--brand", help="brand argument of the lead jobs that take one")
    parser.add_argument("--model", help="model argument of the lead jobs that take one")
    parser.add_argument("--cutoff", help="cutoff date text of the jobs that take one")
    args = parser.parse_args(argv)
    if not args.out and args.job not in IN_PLACE:
        parser.error(f"{args.job} needs --out")
    if not args.files and args.job == "load-documents":
        parser.error("load-documents needs --files")

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(args.master) if args.master else build_session()
    if args.job in JOBS:
        JOBS[args.job](spark, args)
    else:
        if not args.name or not hasattr(jobs, args.name) or args.name.startswith("_"):
            parser.error("--name must name a job in marque.jobs")
        job = getattr(jobs, args.name)
        accepted = inspect.signature(job).parameters
        given = {k: getattr(args, k) for k in ("brand", "model", "cutoff") if getattr(args, k) is not None}
        unknown = sorted(set(given) - set(accepted))
        if unknown:
            parser.error(f"{args.name} takes no {', '.join(unknown)}")
        result = job(spark, args.tables, **given)
        runs.write_result(result, args.out)


if __name__ == "__main__":
    main()
