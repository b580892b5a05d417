import json
import os
from collections import defaultdict
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from docketry.cli import REPORTS, main
from docketry.operators.extraction import extract_records
from docketry.plans import queries
from docketry.plans.documents import DocumentJob
from docketry.plans.summaries import summarize_published_orders
from docketry.presets import INVOICES, REPAIR_ORDERS
from docketry.reports.orders import join_orders_lines
from docketry.sources.catalog import Database
from docketry.sources.datasets import SCHEMAS
from docketry.streaming.documents import ingest_documents, triggered_refresh
from tests import by_hand
from tests.support import pdf, collect_sorted_rows, collect_table_contents

JOB = DocumentJob(REPAIR_ORDERS)
ORDER = [
    "RO 1",
    "Service Advisor: Ada",
    "#1",
    "Pay Type: CUST",
    "Part: bolt",
    "Line Subtotal: $10.00",
    "Page 1",
]
FILES = {
    "a.pdf": pdf([["preamble", *ORDER], ["RO 2", "[unreadable]"]], compress=True),
    "b (1).txt": "\n".join(ORDER).encode(),
    "note.txt": b"no orders here",
    "broken.pdf": b"%PDF-1.4",
    "empty.pdf": b"",
}


def upload(folder: Path, *names: str) -> str:
    for name in names:
        (folder / name).write_bytes(FILES[name])
    return str(folder)


def test_run_publishes_six_tables_and_is_idempotent(database, tmp_path):
    JOB.run(upload(tmp_path, *FILES), database)
    first_run_tables = collect_table_contents(JOB, database)
    assert {table: len(rows) for table, rows in first_run_tables.items()} == {
        "ro_documents_parsed": 4,
        "ro_elements_chunked": 3,
        "ro_extracted": 3,
        "repair_orders": 2,
        "service_lines": 2,
        "parts_detail": 2,
    }
    dataset_by_table = {
        "repair_orders": "ro_headers",
        "service_lines": "ro_lines",
        "parts_detail": "ro_parts",
    }
    for table, dataset in dataset_by_table.items():
        assert (
            ", ".join(" ".join(column) for column in database.table(table).dtypes)
            == SCHEMAS[dataset]
        )
    JOB.run(str(tmp_path), database)
    assert collect_table_contents(JOB, database) == first_run_tables


def test_source_file_join_key_distinguishes_duplicate_orders(database, tmp_path):
    queries.TRACEABLE_JOB.run(upload(tmp_path, *FILES), database)
    orders_df = database.table("repair_orders")
    lines_df = database.table("service_lines")
    assert join_orders_lines(orders_df, lines_df).count() == 4
    assert (
        join_orders_lines(orders_df, lines_df, on=("ro_number", "source_file")).count()
        == 2
    )
    assert collect_sorted_rows(
        summarize_published_orders(database), "source_file", "num_lines", "num_parts"
    ) == [
        ("a.pdf", 1, 1),
        ("b (1).txt", 1, 1),
    ]


def test_variant_payloads_can_be_queried_by_path(database, tmp_path):
    replace(JOB, variant_payloads=True).run(upload(tmp_path, "b (1).txt"), database)
    assert collect_sorted_rows(
        database.sql(
            "SELECT parsed:document.elements[0].content::string FROM ro_documents_parsed"
        )
    ) == [("RO 1",)]
    assert collect_sorted_rows(
        database.sql(
            "SELECT extracted:response.service_advisor.value::string FROM ro_extracted"
        )
    ) == [("Ada",)]
    assert collect_sorted_rows(database.table("service_lines"), "line_subtotal") == [
        (10.0,)
    ]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_revenue_from_files_matches_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    orders = by_hand.parse_orders(by_hand.uploads(data_dir))
    subtotals_by_order = defaultdict(list)
    lines_by_advisor = defaultdict(list)
    for order in orders:
        subtotals_by_order[order["number"]] += [
            line[-1] for line in order["lines"] if line[1] == "CUST"
        ]
    for order in orders:
        for subtotal in subtotals_by_order[order["number"]]:
            lines_by_advisor[order["header"][8]].append((order["number"], subtotal))

    def sum_revenue(lines):
        amounts = [
            Decimal(str(subtotal)) for _, subtotal in lines if subtotal is not None
        ]
        return (
            float(sum(amounts).quantize(Decimal("0.01"), ROUND_HALF_UP))
            if amounts
            else None
        )

    expected = {
        (advisor, len(dict(lines)), sum_revenue(lines))
        for advisor, lines in lines_by_advisor.items()
    }
    assert (
        expected
        and set(
            collect_sorted_rows(queries.advisor_revenue_from_files(spark, data_dir))
        )
        == expected
    )


def test_incremental_refreshes_match_batch_run_and_are_idempotent(
    spark, database, tmp_path
):
    triggered_refresh(
        JOB, upload(tmp_path, "a.pdf", "note.txt"), database, files_per_batch=1
    )
    triggered_refresh(
        JOB, upload(tmp_path, "b (1).txt", "broken.pdf", "empty.pdf"), database
    )
    triggered_refresh(JOB, str(tmp_path), database)
    batch_database = Database.scratch(spark)
    JOB.run(str(tmp_path), batch_database)
    assert collect_table_contents(JOB, database) == collect_table_contents(
        JOB, batch_database
    )
    with pytest.raises(ValueError, match="kept current by a stream"):
        JOB.run(str(tmp_path), database)


def test_each_path_is_ingested_once_regardless_of_age_or_overwrites(database, tmp_path):
    ingest_documents(JOB, str(tmp_path), database)
    ingest_documents(JOB, upload(tmp_path, "note.txt"), database)
    (tmp_path / "note.txt").write_bytes(b"overwritten")
    upload(tmp_path, "b (1).txt")
    os.utime(tmp_path / "b (1).txt", (1e9, 1e9))
    ingest_documents(JOB, str(tmp_path), database)
    assert collect_sorted_rows(
        database.sql(
            "SELECT path, parsed.document.elements[0].content FROM ro_documents_parsed"
        )
    ) == [
        ("b (1).txt", "RO 1"),
        ("note.txt", "no orders here"),
    ]


def test_refresh_recovers_from_failure_without_data_loss_or_duplicates(
    database, tmp_path
):
    def extract_with_failure(records, kind):
        return extract_records(
            records.filter(F.assert_true(F.col("invoice_number") != "AP-2").isNull()),
            kind,
        )

    job = DocumentJob(INVOICES)
    (tmp_path / "a").write_text("INVOICE AP-1\nItem: nut")
    triggered_refresh(job, str(tmp_path), database)
    (tmp_path / "b").write_text("INVOICE AP-2\nItem: bolt")
    (tmp_path / "c").write_text("INVOICE AP-3\nItem: clip")
    with pytest.raises(SparkRuntimeException):
        triggered_refresh(
            replace(job, extract=extract_with_failure), str(tmp_path), database
        )
    assert collect_sorted_rows(
        database.table("invoice_extracted"), "invoice_number"
    ) == [("AP-1",)]
    triggered_refresh(job, str(tmp_path), database)
    assert collect_sorted_rows(database.table("invoice_items"), "description") == [
        ("bolt",),
        ("clip",),
        ("nut",),
    ]


@pytest.mark.parametrize("command", ["run", "refresh"])
def test_cli_processes_custom_document_kind_across_catalog_resets(
    spark, tmp_path, capsys, command
):
    kind_config = {
        "prefix": "claim",
        "boundary": {"pattern": "^CLAIM ([0-9]+)", "key": "claim_id"},
        "schema": {
            "holder": {"type": "string", "label": "Holder"},
            "costs": {
                "type": "array",
                "item_start": "^Cost:",
                "items": {
                    "type": "object",
                    "properties": {"amount": {"type": "number", "label": "Cost"}},
                },
            },
        },
        "outputs": [
            {
                "name": "costs",
                "comment": "Claimed costs",
                "section": ["costs"],
                "carry": ["holder"],
            }
        ],
    }
    (tmp_path / "claims.json").write_text(json.dumps(kind_config))
    (tmp_path / "in").mkdir()
    common_args = [
        "--database",
        command,
        "--location",
        str(tmp_path / "out"),
        "--kind",
        str(tmp_path / "claims.json"),
    ]
    for number in (1, 2):
        (tmp_path / "in" / f"{number}.txt").write_text(
            f"CLAIM {number}\nHolder: Kim\nCost: $1.50\nCost: {number}"
        )
        main([command, str(tmp_path / "in"), *common_args])
        # Simulate a new Spark application, which would start with an empty catalog.
        for table in spark.catalog.listTables(command):
            spark.sql(f"DROP TABLE {command}.{table.name}")
    main(["sql", "SELECT holder, sum(amount) FROM costs GROUP BY holder", *common_args])
    stdout = capsys.readouterr().out
    assert f"{command}.costs: 4 rows" in stdout and "|Kim   |6.0" in stdout


def test_cli_runs_reports_on_published_tables(spark, database, tmp_path):
    main(
        [
            "run",
            upload(tmp_path, "a.pdf"),
            "--database",
            database.name,
            "--source-files",
        ]
    )
    main(
        [
            "report",
            "revenue_by_advisor",
            "--database",
            database.name,
            "--output",
            str(tmp_path / "revenue"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "revenue"))) == [
        ("Ada", 1, 10.0)
    ]
    for report, tables in REPORTS.values():
        assert report(*map(database.table, tables)).columns
