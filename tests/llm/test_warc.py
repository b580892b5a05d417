import gzip
import hashlib
from collections import Counter

import pytest

from docketry.llm import queries, warc
from docketry.llm.corpus import SCHEMAS, read_corpus
from tests.llm.support import to_multiset, with_clashing_columns
from tests.support import settings

REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def reference_report_rows(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(
        set(pages), key=lambda page: (page[0] is None, page[0])
    ):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    return rows


def record(kind: str, record_id: str, *concurrent_to: str, block: bytes = b"") -> bytes:
    """Build a synthetic WARC record with header formatting that other writers might use."""
    link_headers = "".join(
        f"warc-concurrent-to: <{linked_id}>\r\n" for linked_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID:<{record_id}>\r\n{link_headers}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_archived_corpus_pages_match_reference(spark, data_dir):
    pages = [tuple(page) for page in read_corpus(spark, data_dir, "pages").collect()]
    assert to_multiset(
        queries.archived_pages(spark, data_dir).select(REPORT_COLUMNS)
    ) == to_multiset(reference_report_rows(pages))


def test_handles_edge_case_pages_and_revisits(spark, tmp_path):
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 9
    payloads = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        warc_like_payload,
        warc_like_payload,
        "y" * 5_000_000,
        "\x00%s",
    ]
    urls = [
        None,
        "",
        "http://a.example/x y\r\nWARC-Type: evil",
        "https://user@b.example?q=%s#top",
    ]
    pages = [
        (50 - i, urls[i % 4], html)
        for i, html in enumerate(payloads + ["hot" * 40] * 30)
    ]
    pages += [pages[2], pages[3], (None, None, "é" * 50)]
    with_clashing_columns(spark.createDataFrame(pages, SCHEMAS["pages"])).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    captures_df = queries.archived_pages(spark, str(tmp_path))
    assert to_multiset(captures_df.select(REPORT_COLUMNS)) == to_multiset(
        reference_report_rows(pages)
    )
    assert captures_df.filter("page_id = 47").first().capture.requests == [
        "GET /?q=%s HTTP/1.1\r\nHost: b.example"
    ]


def test_small_input_writes_few_files_regardless_of_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    pages = [
        (i, f"http://a.example/{i}", f"<p>{i % 700}</p>" * 20) for i in range(1000)
    ]
    pages += pages[::3]
    spark.createDataFrame(pages, SCHEMAS["pages"]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    monkeypatch.setattr(
        "docketry.sources.scratch._shared_folder", lambda _: f"{tmp_path}/shared"
    )
    cores = spark.sparkContext.defaultParallelism
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": str(6 * cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_partitions_conf):
        queries.archived_pages(spark, str(tmp_path)).write.parquet(f"{tmp_path}/out")
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out").select(REPORT_COLUMNS)
    ) == to_multiset(reference_report_rows(pages))
    file_counts_by_dir = Counter(path.parent for path in tmp_path.rglob("part-*"))
    assert max(file_counts_by_dir.values()) <= 3 * cores


def test_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["pages"]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("compress", [True, False])
def test_writes_valid_warc_and_round_trips_payloads(spark, tmp_path, compress):
    pages_df = spark.createDataFrame(
        [(1, "http://a.example/", "<p>ü</p>\n")], SCHEMAS["pages"]
    ).coalesce(1)
    warc.write_archives(
        pages_df, f"{tmp_path}/out", queries.FETCHED_AT, compress=compress
    )
    content = b"".join(
        path.read_bytes() for path in sorted((tmp_path / "out").glob("part-*"))
    )
    content = gzip.decompress(content) if compress else content
    record_types = []
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and content[length : length + 4] == b"\r\n\r\n"
        record_types.append(fields["WARC-Type"])
        content = content[length + 4 :]
    assert record_types == ["response", "request", "metadata"]
    (capture,) = warc.assemble_captures(
        warc.read_archives(spark, f"{tmp_path}/out")
    ).collect()
    assert (capture.response.status, capture.response.payload) == (
        200,
        "<p>ü</p>\n".encode(),
    )


def test_joins_records_across_files_regardless_of_link_direction(spark, tmp_path):
    plain_records = [
        record("warcinfo", "info"),
        record("request", "q1"),
        record("metadata", "m2", "q2", "lost"),
    ]
    gzip_records = [
        record("response", "r1", "q1"),
        record("revisit", "r2"),
        record("request", "q2", "r2"),
    ]
    gzip_records += [
        record("metadata", "m1", "r1"),
        record("metadata", "m1", "r1"),
        record("request", "alone", "lost"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    captures_df = warc.assemble_captures(warc.read_archives(spark, str(tmp_path)))
    actual_df = captures_df.select(
        "capture_id", "response.record_type", "requests.record_id", "metadata.record_id"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("<alone>", None, ["<alone>"], []),
        ("<r1>", "response", ["<q1>"], ["<m1>"]),
        ("<r2>", "revisit", ["<q2>"], ["<m2>"]),
    ]


def test_truncated_file_yields_valid_records_then_error_row(spark, tmp_path):
    content = record("resource", "a", block=b"fine") + record(
        "resource", "b", block=b"x" * 100
    )
    (tmp_path / "cut.warc").write_bytes(content[:-50])
    rows = warc.read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    assert [(row.payload, row.error) for row in rows] == [
        (b"fine", None),
        (None, "the record is cut off"),
    ]
