"""Command-line entry point for the scheduled jobs.

    python -m hamper.jobs.cli elt --source-dir DIR --work-dir DIR [--view analytics.monthly_sales_summary]
    python -m hamper.jobs.cli mirror --source-dir DIR --work-dir DIR
    python -m hamper.jobs.cli warehouse-copy --source-dir DIR --work-dir DIR [--resume] [--jdbc-url URL --jdbc-driver CLASS]
    python -m hamper.jobs.cli star --source-dir DIR --work-dir DIR

Each command prints its report and exits 0 on success, 1 on failure, so any
scheduler (cron, an orchestrator) can run it monthly and alert on failure.
"""

from __future__ import annotations

import argparse
import sys

from hamper.jobs.mirror import schema_mirror
from hamper.jobs.refresh import full_elt_run
from hamper.jobs.star import build_star_schema
from hamper.jobs.warehouse import JdbcWarehouse, resume_warehouse_copy, verified_warehouse_copy
from hamper.session import build_session
from hamper.sources.catalog import create_schema, register_raw_tables
from hamper.sources.sinks import VersionedTable
from hamper.sources.tables import read_table


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="hamper.jobs.cli")
    p.add_argument("command", choices=["elt", "mirror", "warehouse-copy", "star"])
    p.add_argument("--source-dir", required=True, help="folder holding <table>.parquet raw tables")
    p.add_argument("--work-dir", required=True, help="shared folder the job writes under")
    p.add_argument("--view", default=None, help="catalog view to repoint at a newly published summary")
    p.add_argument("--sql", default=None, help="elt: file whose SELECT defines the summary")
    p.add_argument("--resume", action="store_true", help="warehouse-copy: copy only tables not yet verified")
    p.add_argument("--jdbc-url", default=None, help="warehouse-copy: copy into this database instead of files")
    p.add_argument("--jdbc-driver", default=None, help="warehouse-copy: JDBC driver class for --jdbc-url")
    p.add_argument("--master", default=None)
    return p


def run(argv: list[str]) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, app_name=f"hamper-{args.command}")
    work = args.work_dir.rstrip("/")
    try:
        if args.command == "elt":
            raw = {"orders": read_table(spark, args.source_dir, "shop_orders"),
                   "order_items": read_table(spark, args.source_dir, "order_items"),
                   "products": read_table(spark, args.source_dir, "products")}
            table = VersionedTable(spark, f"{work}/analytics/monthly_sales_summary")
            if args.view and "." in args.view:
                create_schema(spark, args.view.rsplit(".", 1)[0])
            report = full_elt_run(spark, raw, f"{work}/conformed", table, view=args.view, sql_path=args.sql)
        else:
            register_raw_tables(spark, args.source_dir, "shop_source", location=f"{work}/shop_source")
            if args.command == "mirror":
                report = schema_mirror(spark, "shop_source", "raw", f"{work}/raw")
            elif args.command == "warehouse-copy":
                copy = resume_warehouse_copy if args.resume else verified_warehouse_copy
                target = (JdbcWarehouse(spark, args.jdbc_url, {"driver": args.jdbc_driver} if args.jdbc_driver else {})
                          if args.jdbc_url else f"{work}/warehouse")
                report = copy(spark, "shop_source", target)
            else:
                report = build_star_schema(spark, args.source_dir, "marts", f"{work}/marts")
        report.show(truncate=False)
        return 0
    except Exception as exc:  # any failure becomes a non-zero exit for the scheduler
        print(f"{args.command} failed: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(run(sys.argv[1:]))
