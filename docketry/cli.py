"""The command line: build or refresh a database from a folder of documents, and report on it."""

import argparse
import json
from collections.abc import Sequence
from pathlib import Path

from docketry.plans.documents import DocumentJob
from docketry.presets import CHECKED_ORDERS, INVOICES, REPAIR_ORDERS, SCANNED_ORDERS
from docketry.quality import reconciliation
from docketry.reports import labor, orders, parts, revenue, vehicles
from docketry.schema import DocumentKind
from docketry.session import build_session
from docketry.sources import filesystem
from docketry.sources.catalog import Database
from docketry.streaming.documents import (
    compact_batches,
    triggered_refresh,
    withdraw_documents,
)

PRESETS = {
    "repair_orders": REPAIR_ORDERS,
    "checked_orders": CHECKED_ORDERS,
    "scanned_orders": SCANNED_ORDERS,
    "invoices": INVOICES,
}

# Registry of repair order reports and their input tables.
ORDERS, LINES, PARTS = (output.name for output in REPAIR_ORDERS.outputs)
REPORTS = {
    report.__name__: (report, tables)
    for report, *tables in [
        (orders.all_orders, ORDERS),
        (orders.order_summary, ORDERS),
        (orders.lines_by_pay_type, LINES),
        (revenue.revenue_by_advisor, ORDERS, LINES),
        (revenue.work_mix_by_pay_type, LINES),
        (revenue.revenue_rollup, ORDERS),
        (revenue.warranty_share_by_model, ORDERS, LINES),
        (labor.technician_productivity, LINES),
        (labor.labor_margin_by_operation, LINES),
        (parts.identified_parts, PARTS),
        (parts.top_parts, PARTS),
        (parts.parts_margin, PARTS),
        (vehicles.repeat_repairs, ORDERS, LINES),
        (reconciliation.reconcile_totals, ORDERS, LINES),
        (reconciliation.relationship_audit, ORDERS, LINES, PARTS),
    ]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = build_session(options.master)
    if "source" in options and not filesystem.exists(spark, options.source):
        parser.error(f"the folder {options.source} does not exist")
    database = Database.open(spark, options.database, options.location)
    DocumentJob(options.kind).attach(database)
    options.action(options, database)


def _build(options: argparse.Namespace, database: Database) -> None:
    kind = options.kind.with_source_files() if options.source_files else options.kind
    job = DocumentJob(kind, variant_payloads=options.variant_payloads)
    if options.command == "withdraw":
        withdraw_documents(job, options.paths, database)
    elif options.command == "compact":
        compact_batches(job, database)
    else:
        build_fn = (
            triggered_refresh if options.command == "refresh" else DocumentJob.run
        )
        build_fn(job, options.source, database, options.pattern)
    for stage in job.stages:
        for step in stage:
            print(
                f"{database.name}.{step.table}: {database.table(step.table).count()} rows"
            )


def _show(options: argparse.Namespace, database: Database) -> None:
    if options.command == "sql":
        result = database.sql(options.query)
    else:
        report, tables = REPORTS[options.name]
        result = report(*map(database.table, tables))
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _document_kind(name: str) -> DocumentKind:
    if name in PRESETS:
        return PRESETS[name]
    try:
        return DocumentKind.from_dict(
            json.loads(Path(name).read_text(encoding="utf-8"))
        )
    except (OSError, ValueError, KeyError, TypeError) as error:
        raise argparse.ArgumentTypeError(
            f"{name} is neither a preset nor a valid declaration: {error}"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--database",
        required=True,
        help="the database of the tables; created if missing",
    )
    common_parser.add_argument(
        "--location", help="the database's folder (default: in Spark's warehouse)"
    )
    common_parser.add_argument(
        "--master", help="the Spark master (default: as configured)"
    )
    common_parser.add_argument(
        "--kind",
        type=_document_kind,
        default="repair_orders",
        help=f"{', '.join(PRESETS)} or a JSON file",
    )

    write_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    write_parser.add_argument(
        "--source-files",
        action="store_true",
        help="give every table a source_file column",
    )
    write_parser.add_argument(
        "--variant-payloads", action="store_true", help="store payloads as VARIANT"
    )
    write_parser.set_defaults(action=_build)

    ingest_parser = argparse.ArgumentParser(add_help=False, parents=[write_parser])
    ingest_parser.add_argument("source", help="the folder of uploaded files")
    ingest_parser.add_argument(
        "--pattern",
        help="read only files whose name matches this glob, such as '*.pdf'",
    )

    show_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    show_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    show_parser.add_argument(
        "--output", help="write the whole result to this new folder as Parquet instead"
    )
    show_parser.set_defaults(action=_show)

    parser = argparse.ArgumentParser(prog="docketry", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "run",
        parents=[ingest_parser],
        help="create or replace all tables from all files",
    )
    commands.add_parser(
        "refresh",
        parents=[ingest_parser],
        help="take in the files that are new since the last refresh",
    )
    withdraw_parser = commands.add_parser(
        "withdraw",
        parents=[write_parser],
        help="take files out of refreshed tables for good",
    )
    withdraw_parser.add_argument(
        "paths", nargs="+", help="the files, as the tables name them"
    )
    commands.add_parser(
        "compact",
        parents=[write_parser],
        help="fold the small batches of refreshed tables together",
    )
    commands.add_parser(
        "sql", parents=[show_parser], help="run SQL over the tables"
    ).add_argument("query")
    report_parser = commands.add_parser(
        "report",
        parents=[show_parser],
        help="run a report over the repair order tables",
    )
    report_parser.add_argument("name", choices=REPORTS)
    return parser
