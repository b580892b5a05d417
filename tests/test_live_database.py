"""Tests for incremental refresh: edge-case files, definition changes, expectations and document withdrawal."""

from dataclasses import replace
from pathlib import Path

import pytest

from docketry.cli import main
from docketry.plans import summaries
from docketry.plans.documents import DocumentJob
from docketry.presets import CHECKED_ORDERS, REPAIR_ORDERS, SCHEDULED_ORDERS
from docketry.presets.repair_orders import LENIENT_HEADING_PATTERN
from docketry.sources import files
from docketry.sources.catalog import Database
from docketry.sources.live import LiveTable
from docketry.streaming.documents import triggered_refresh, withdraw_documents
from tests.support import collect_sorted_rows, collect_table_contents

JOB = DocumentJob(REPAIR_ORDERS)
LENIENT_BOUNDARY = replace(REPAIR_ORDERS.boundary, pattern=LENIENT_HEADING_PATTERN)
ORDER = "RO 1\nTag: 7\nTotal Due: 5\n#1\nBay: 3\nPart: bolt\nLine Subtotal: 2.50"


def upload(folder: Path, texts: dict[str, str]) -> str:
    for name, text in texts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


def run_from_scratch(spark, job: DocumentJob, folder: str) -> dict[str, list[str]]:
    database = Database.scratch(spark)
    job.run(folder, database)
    return collect_table_contents(job, database)


def test_refresh_ingests_each_file_once_regardless_of_name(spark, database, tmp_path):
    names = ["a.txt", "_b.txt", ".c.txt", "_2024/d.txt", "scan 10:30.txt", "x/.y/e.txt"]
    for batch in (names[::2], names[1::2], []):
        triggered_refresh(JOB, upload(tmp_path, dict.fromkeys(batch, ORDER)), database)
    assert collect_sorted_rows(
        database.table("repair_orders"), "source_file"
    ) == sorted((name,) for name in names)
    assert collect_table_contents(JOB, database) == run_from_scratch(
        spark, JOB, str(tmp_path)
    )


@pytest.mark.parametrize("build", [DocumentJob.run, triggered_refresh])
def test_unreadable_file_produces_error_row(database, tmp_path, monkeypatch, build):
    def list_then_delete_file(*args):
        listing = files.list_files(*args)
        (tmp_path / "gone.txt").unlink()
        return listing

    monkeypatch.setattr(f"{build.__module__}.list_files", list_then_delete_file)
    build(JOB, upload(tmp_path, {"gone.txt": ORDER, "here.txt": ORDER}), database)
    parsed = collect_sorted_rows(
        database.table("ro_documents_parsed"), "path", "parsed.error_message"
    )
    assert parsed == [("gone.txt", "file could not be read"), ("here.txt", None)]


def test_refresh_applies_boundary_and_schema_changes_without_reparsing(
    spark, database, tmp_path
):
    triggered_refresh(
        JOB,
        upload(tmp_path, {"a": f"{ORDER}\nro #2\nTotal Due: 9\nRO 3\nTag: only"}),
        database,
    )
    parsed_files = set(database.table("ro_documents_parsed").inputFiles())

    lenient_job = DocumentJob(replace(REPAIR_ORDERS, boundary=LENIENT_BOUNDARY))
    triggered_refresh(
        lenient_job, upload(tmp_path, {"b": "R0: 4\nTotal Due: 1"}), database
    )
    assert collect_sorted_rows(database.table("repair_orders"), "ro_number") == [
        ("1",),
        ("2",),
        ("4",),
    ]
    record_files = set(database.table("ro_elements_chunked").inputFiles())

    scheduled_job = DocumentJob(replace(SCHEDULED_ORDERS, boundary=LENIENT_BOUNDARY))
    triggered_refresh(scheduled_job, str(tmp_path), database)
    assert collect_sorted_rows(
        summaries.read_scheduled_lines(database),
        "ro_number",
        "tag",
        "num_parts",
        "line_position",
        "bay",
    ) == [
        ("1", "7", 1, 1, 3),
        ("2", None, 0, None, None),
        ("3", "only", 0, None, None),
        ("4", None, 0, None, None),
    ]
    assert collect_table_contents(scheduled_job, database) == run_from_scratch(
        spark, scheduled_job, str(tmp_path)
    )
    assert parsed_files < set(database.table("ro_documents_parsed").inputFiles())
    assert record_files == set(database.table("ro_elements_chunked").inputFiles())


@pytest.mark.parametrize(
    ("table", "step"),
    [("ro_elements_chunked", "definition"), ("ro_extracted", "batches")],
)
def test_interrupted_rebuild_recovers_without_data_loss_or_duplicates(
    spark, database, tmp_path, monkeypatch, table, step
):
    original_note = LiveTable._note

    def failing_note(self, **changes):
        if self.name == table and changes.get(step):
            raise ConnectionError
        original_note(self, **changes)

    updated_job = DocumentJob(replace(SCHEDULED_ORDERS, boundary=LENIENT_BOUNDARY))
    folder = upload(tmp_path, {"a": f"{ORDER}\nro 2\nTag: 8", "b": ORDER})
    triggered_refresh(JOB, folder, database, files_per_batch=1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(LiveTable, "_note", failing_note)
        triggered_refresh(updated_job, folder, database)
    resumed_job = JOB if step == "definition" else updated_job
    triggered_refresh(resumed_job, folder, database)
    assert collect_table_contents(resumed_job, database) == run_from_scratch(
        spark, resumed_job, folder
    )


@pytest.mark.parametrize("build", [DocumentJob.run, triggered_refresh])
def test_rows_failing_expectations_are_quarantined(database, tmp_path, build):
    # The misread year, pay type and totals are synthetic test data.
    orders = [
        "RO 1\nTotal Charges: 11\n#1\nPay Type: CUST\nLine Subtotal: 4\n#0\nPay Type: cust\nLine Subtotal: 6",
        "RO 2\nYear: 24\n#1\nPay Type: WARR\nLine Subtotal: 1.01",
        "RO 3\nTotal Charges: 99",
    ]
    for _ in range(2):
        build(
            DocumentJob(CHECKED_ORDERS),
            upload(tmp_path, {"a": "\n".join(orders)}),
            database,
        )
    assert collect_sorted_rows(
        summaries.read_expectation_outcomes(database).drop("source_file")
    ) == [
        ("repair_orders", "1", None, 11.0, "", False, False),
        ("repair_orders", "2", None, None, "charges_present,year_range", True, True),
        ("repair_orders", "3", None, 99.0, "", False, False),
        ("service_lines", "1", 1, 4.0, "", False, False),
        ("service_lines", "1", 2, 6.0, "line_numbered,pay_type_known", True, False),
        ("service_lines", "2", 1, 1.01, "", False, False),
    ]
    assert collect_sorted_rows(database.table("repair_orders"), "ro_number") == [
        ("1",),
        ("3",),
    ]


def test_withdrawn_files_are_permanently_removed_from_all_tables(
    spark, database, tmp_path
):
    folder = tmp_path / "uploads"
    for batch in (["a", "copy of a"], ["alone"], ["b"]):
        triggered_refresh(JOB, upload(folder, dict.fromkeys(batch, ORDER)), database)
    unaffected_files = {
        file
        for file in database.table("ro_documents_parsed").inputFiles()
        if "batch=2" in file
    }
    for _ in range(2):
        main(
            ["withdraw", "copy of a", "alone", "announced", "--database", database.name]
        )
    triggered_refresh(JOB, upload(folder, {"announced": ORDER, "c": ORDER}), database)

    remaining_folder = upload(tmp_path / "remaining", dict.fromkeys("abc", ORDER))
    assert collect_table_contents(JOB, database) == run_from_scratch(
        spark, JOB, remaining_folder
    )
    assert unaffected_files and unaffected_files < set(
        database.table("ro_documents_parsed").inputFiles()
    )
    assert (
        len(list(folder.iterdir())) == 6 and database.table("ro_withdrawn").count() == 3
    )


def test_interrupted_withdrawal_recovers_without_data_loss(
    spark, database, tmp_path, monkeypatch
):
    job = DocumentJob(REPAIR_ORDERS.with_source_files())
    original_insert = Database.insert

    def failing_insert(self, table, df, **options):
        """Simulate Spark failing after it clears a partition but before it writes the new rows."""
        original_insert(
            self,
            table,
            df.limit(0) if table == "ro_documents_parsed" else df,
            **options,
        )
        if table == "ro_documents_parsed":
            raise ConnectionError

    triggered_refresh(
        job, upload(tmp_path, {"a": ORDER, "b": ORDER, "note": "no order"}), database
    )
    with pytest.raises(ValueError, match="another definition"):
        withdraw_documents(JOB, ["a"], database)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Database, "insert", failing_insert)
        withdraw_documents(job, ["b"], database)
    withdraw_documents(job, ["b"], database)
    counts_per_file = collect_sorted_rows(summaries.count_rows_per_file(database))
    assert counts_per_file == [
        ("a", 1, 1, 1, 1, 1, 1, 2.5),
        ("note", 1, 0, 0, 0, 0, 0, None),
    ]


def test_compaction_reduces_file_count_and_preserves_rows(spark, database, tmp_path):
    folder = upload(tmp_path, dict.fromkeys("abc", ORDER))
    triggered_refresh(JOB, folder, database, files_per_batch=1)
    main(["compact", "--database", database.name])
    assert len(database.table("service_lines").inputFiles()) == 1
    for table in spark.catalog.listTables(database.name):
        spark.sql(f"DROP TABLE {database.qualified(table.name)}")

    updated_job = DocumentJob(SCHEDULED_ORDERS)
    triggered_refresh(updated_job, upload(tmp_path, {"d": ORDER}), database)
    assert collect_table_contents(updated_job, database) == run_from_scratch(
        spark, updated_job, folder
    )
