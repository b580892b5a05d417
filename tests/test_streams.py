from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from docketry.plans.documents import DocumentJob
from docketry.plans.publishing import read_merged_items
from docketry.presets import REPAIR_ORDERS
from docketry.sources.catalog import Database
from docketry.sources.datasets import stream_dataset
from docketry.streaming import extractions
from docketry.streaming.documents import chunk_new_documents
from tests.support import (
    make_extractor_call,
    document,
    element,
    collect_sorted_rows,
    settings,
    write_dataset,
)


class IncrementalCallFeeder:
    """Feeds batches of extractor calls to a streaming job, restarting the job for each batch."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.database = Database.open(spark, folder.name, str(folder / "tables"))
        self.num_delivered = 0

    def deliver(self, job, *calls):
        self.num_delivered += 1
        write_dataset(
            self.folder / "inbox", "extraction_results", calls, str(self.num_delivered)
        )
        return self._run(job)

    def replay(self, job):
        """Replay the last micro-batch, simulating a crash between the output write and the checkpoint commit."""
        (
            self.folder
            / "tables/_progress/result/commits"
            / str(self.num_delivered - 1)
        ).unlink()
        (
            self.folder
            / "tables/_progress/result/commits"
            / f".{self.num_delivered - 1}.crc"
        ).unlink(missing_ok=True)
        return self._run(job)

    def _run(self, job):
        stream_df = stream_dataset(
            self.database.spark, str(self.folder / "inbox"), "extraction_results"
        )
        job(stream_df, self.database, "result")
        return self.database.table("result")


@pytest.fixture
def feed(spark, tmp_path):
    return IncrementalCallFeeder(spark, tmp_path)


def make_extraction_payload(*lines, charges=None):
    service_lines = [
        {"pay_type": pay_type, "line_subtotal": subtotal}
        for pay_type, subtotal in lines
    ]
    return {"total_charges": charges, "service_lines": service_lines}


def test_appends_only_records_from_new_documents(spark, database, tmp_path):
    def ingest_document(path):
        write_dataset(
            tmp_path,
            "parsed_documents",
            [document(path, [element(0, "RO 1"), element(1, path)])],
            path,
        )
        stream_df = stream_dataset(spark, str(tmp_path), "parsed_documents")
        chunk_new_documents(DocumentJob(REPAIR_ORDERS), stream_df, database)
        return database.table("ro_elements_chunked")

    initial_files = set(ingest_document("a").inputFiles())
    records_df = ingest_document("b")
    assert initial_files < set(records_df.inputFiles())
    assert collect_sorted_rows(records_df.drop("parsed_at")) == [
        ("a", "1", "RO 1\na"),
        ("b", "1", "RO 1\nb"),
    ]


def test_upsert_replaces_or_deletes_lines_and_ignores_stale_extractions(feed):
    def collect_lines():
        items_df = read_merged_items(
            REPAIR_ORDERS, "service_lines", feed.database, "result"
        )
        return collect_sorted_rows(
            items_df, "ro_number", "line_position", "call_id", "line_subtotal"
        )

    job = extractions.upsert_service_lines
    feed.deliver(
        job,
        make_extractor_call(1, "1", make_extraction_payload(("CUST", 1), ("CUST", 2))),
        make_extractor_call(2, "2", make_extraction_payload(("WARR", 3))),
    )
    assert collect_lines() == [("1", 1, 1, 1.0), ("1", 2, 1, 2.0), ("2", 1, 2, 3.0)]
    feed.deliver(
        job,
        make_extractor_call(3, "1", make_extraction_payload(("CUST", "4.5"))),
        make_extractor_call(4, "2", make_extraction_payload(), hours=2),
    )
    feed.replay(job)
    assert collect_lines() == [("1", 1, 3, 4.5)]
    feed.deliver(
        job,
        make_extractor_call(5, "2", make_extraction_payload(("WARR", 9)), hours=1),
        make_extractor_call(6, "1", '{"error_message": ""}', hours=9),
    )
    assert collect_lines() == [("1", 1, 3, 4.5)]


def test_work_mix_retracts_superseded_extractions(feed):
    job = extractions.track_work_mix
    first_call = make_extractor_call(
        1,
        "101",
        make_extraction_payload(("CUST", 1), ("CUST", 0.005), ("WARR", 7), (None, 5)),
    )
    assert collect_sorted_rows(
        feed.deliver(
            job,
            first_call,
            make_extractor_call(2, "102", make_extraction_payload((None, "N/A"))),
            make_extractor_call(3, "1", None),
        )
    ) == [
        (None, 2, 2, 5.0),
        ("CUST", 2, 1, 1.01),
        ("WARR", 1, 1, 7.0),
    ]
    late_call = make_extractor_call(
        5, "102", make_extraction_payload(("INTR", 1)), hours=-9000
    )
    expected = [(None, 1, 1, None), ("CUST", 1, 1, 2.0)]
    assert (
        collect_sorted_rows(
            feed.deliver(
                job,
                first_call,
                late_call,
                make_extractor_call(4, "101", make_extraction_payload(("CUST", 2))),
            )
        )
        == expected
    )
    assert collect_sorted_rows(feed.replay(job)) == expected


def test_work_mix_recovers_from_crash_between_totals_and_shares_writes(
    feed, monkeypatch
):
    job = extractions.track_work_mix
    original_insert = Database.insert

    def fail_on_shares_insert(self, table, *args, **kwargs):
        if table == "result_shares":
            raise ConnectionError
        original_insert(self, table, *args, **kwargs)

    assert collect_sorted_rows(
        feed.deliver(
            job,
            make_extractor_call(1, "1", make_extraction_payload(("CUST", 1e25))),
            make_extractor_call(2, "2", make_extraction_payload(("CUST", 5))),
        )
    ) == [("CUST", 2, 2, 1e25)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Database, "insert", fail_on_shares_insert)
        feed.deliver(
            job,
            make_extractor_call(
                3, "1", make_extraction_payload(("CUST", 1), ("CUST", 2))
            ),
        )
    assert collect_sorted_rows(
        feed.deliver(
            job, make_extractor_call(4, "3", make_extraction_payload(("CUST", 0.5)))
        )
    ) == [("CUST", 4, 3, 8.5)]


def test_failure_rates_count_calls_once_by_utc_day_including_late_data(spark, feed):
    job = extractions.track_failure_rates
    # The truncated payload is synthetic test data.
    duplicate_call = make_extractor_call(1, "1", '{"respo', hours=23.9)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        feed.deliver(
            job,
            duplicate_call,
            duplicate_call,
            make_extractor_call(2, "1", {}),
            make_extractor_call(3, "1", {}, hours=24 * 365),
        )
        feed.deliver(
            job,
            duplicate_call,
            make_extractor_call(4, "1", '{"error_message": ""}'),
            make_extractor_call(5, "1", None),
        )
        assert collect_sorted_rows(feed.replay(job)) == [
            (date(2024, 3, 1), 4, 2, 1, 0.75),
            (date(2025, 3, 1), 1, 0, 0, 0.0),
        ]


def test_each_call_alerts_at_most_once_and_only_above_the_tolerance(feed):
    job = extractions.raise_reconcile_alerts
    above_tolerance_call = make_extractor_call(
        1, "1", make_extraction_payload(("CUST", 0.1), ("CUST", "0.2"), charges=1.31)
    )
    feed.deliver(
        job,
        above_tolerance_call,
        make_extractor_call(
            2, "2", make_extraction_payload(("CUST", 0.1), ("CUST", 0.2), charges=1.3)
        ),
    )
    feed.deliver(
        job,
        above_tolerance_call,
        make_extractor_call(3, "1", make_extraction_payload(("CUST", 50))),
        make_extractor_call(
            4, "4", make_extraction_payload(("CUST", "$9"), charges=50)
        ),
    )
    assert collect_sorted_rows(feed.replay(job).drop("path", "ro_number")) == [
        (1, 1.31, 0.3, 1.01),
        (3, None, 50.0, None),
    ]


def test_streams_preserve_session_config_and_leave_no_active_queries(spark, feed):
    original_conf = spark.conf.getAll
    feed.deliver(extractions.raise_reconcile_alerts, make_extractor_call(1, "1", {}))
    assert spark.conf.getAll == original_conf and not spark.streams.active
