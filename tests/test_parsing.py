import sys
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docketry.operators import parsing, queries
from docketry.operators.elements import explode_elements, summarize_documents
from docketry.operators.parsing import parse_documents, parse_text
from docketry.operators.pdf import read_text_layer
from docketry.quality.queries import unreadable_uploads
from tests import by_hand
from tests.support import (
    assert_same_rows,
    make_dataset_df,
    pdf,
    pdf_from_content,
    collect_sorted_rows,
    settings,
    write_dataset,
)


def files(spark, **contents):
    return make_dataset_df(
        spark,
        "source_files",
        [{"path": path, "content": data} for path, data in contents.items()],
    )


def test_parse_text_assigns_element_ids_types_and_pages(spark):
    parsed_df = parse_text(
        files(spark, a=" one \r\n \t\nPage 1\f\ftwo\rthree\nPage 2 \n".encode())
    )
    assert collect_sorted_rows(explode_elements(parsed_df).drop("path")) == [
        (0, "text", " one ", 0),
        (1, "page_footer", "Page 1", 0),
        (2, "text", "two\rthree", 2),
        (3, "text", "Page 2 ", 2),
    ]
    assert collect_sorted_rows(summarize_documents(parsed_df)) == [("a", False, 2, 4)]


def test_parse_errors_are_isolated_per_file(spark):
    # The corrupt files are synthetic test data.
    valid_pdf = pdf([["RO 1"]], compress=True)
    uploads_df = files(
        spark,
        good=valid_pdf,
        empty=b"",
        blank=b" \n\f",
        latin=b"caf\xe9",
        cut=valid_pdf[:-7],
        locked=pdf([["RO 1"]], trailer=b"/Encrypt 9 0 R"),
        scan=pdf_from_content([b"q /Im1 Do Q"]),
        garbled=valid_pdf.replace(b"x\x9c", b"xx"),
    )
    assert dict(
        collect_sorted_rows(parse_documents(uploads_df), "path", "parsed.error_message")
    ) == {
        "good": None,
        "blank": "file holds no text",
        "latin": "file is not valid UTF-8",
        "cut": "PDF is cut off",
        "locked": "PDF is encrypted",
        "scan": "file holds no text",
        "garbled": "PDF is damaged",
    }


@given(st.lists(st.lists(st.text(st.characters(codec="cp1252")))), st.booleans())
def test_text_round_trips_through_pdf(pages, compress):
    assert read_text_layer(pdf(pages, compress)) == pages


def test_pdf_syntax_inside_text_is_read_literally():
    pages = [["endstream endobj", "9 0 obj", "trailer /Encrypt", "% (x) Tj", "/Type0"]]
    assert read_text_layer(pdf(pages)) == pages


@pytest.mark.parametrize(
    ("content", "shown"),
    [
        (b"(a (b (c)) d) Tj", ["a (b (c)) d"]),
        (b"[(R) -20 (O 1]) <32>] TJ", ["RO 1]2"]),
        (b"<52 4F2> Tj", ["RO "]),
        (b"(a) ' 1 2 (b) \"", ["a", "b"]),
        (b"(a\\\nb\\t\\51\\q) Tj", ["ab\t)q"]),
        (b"% (hidden) Tj\n/P << /Alt (unseen) >> BDC (seen)Tj", ["seen"]),
    ],
)
def test_parses_text_showing_operators(content, shown):
    assert read_text_layer(pdf_from_content([content])) == [shown]


@given(st.data())
def test_corrupt_pdf_parses_or_raises_descriptive_error(data):
    valid_pdf = pdf(
        [["RO 1", "VIN: (x)"], ["Page 2"]], compress=data.draw(st.booleans())
    )
    start = data.draw(st.integers(0, len(valid_pdf)))
    corrupt_pdf = (
        valid_pdf[:start]
        + data.draw(st.binary(max_size=8))
        + valid_pdf[start + data.draw(st.integers(0, 40)) :]
    )
    try:
        assert isinstance(read_text_layer(corrupt_pdf), list)
    except ValueError as error:
        assert str(error).startswith("PDF")


def test_later_pdf_revision_replaces_page():
    revision = b"4 0 obj\n<< /Length 8 >>\nstream\n(new) Tj\nendstream\nendobj\ntrailer\n<< /Prev 9 >>\n%%EOF"
    assert read_text_layer(pdf([["old"], ["same"]]) + revision) == [["new"], ["same"]]


def test_large_page_is_parsed_with_bounded_memory():
    document = pdf_from_content(
        [b"(first) Tj" + b" " * (300 << 20) + b"(last) Tj"], compress=True
    )
    tracemalloc.start()
    try:
        assert read_text_layer(document) == [["first", "last"]]
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()


def test_task_memory_stays_bounded_across_pdfs(spark, monkeypatch):
    def read_with_memory_stats(data: bytes) -> list[list[str]]:
        return [
            [f"{sys.getallocatedblocks()} {pa.total_allocated_bytes()}"],
            *read_text_layer(data),
        ]

    monkeypatch.setattr(parsing, "read_text_layer", read_with_memory_stats)
    contents = {
        f"file {n}": pdf([[f"file {n}"], ["word " * 20] * 2000], compress=True)
        for n in range(100)
    }
    parsed_df = parse_documents(files(spark, **contents).repartition(1))
    rows = collect_sorted_rows(
        explode_elements(parsed_df).filter("element_id < 2"),
        "element_id",
        "path",
        "element_content",
    )
    assert rows[100:] == [(1, path, path) for path in sorted(contents)]
    allocated_blocks, arrow_bytes = zip(
        *(map(int, stats.split()) for _, _, stats in rows[:100])
    )
    assert max(allocated_blocks) - sorted(allocated_blocks)[1] < 20_000
    assert max(arrow_bytes) - min(arrow_bytes) < 8 << 20


@pytest.mark.parametrize(("own_limit", "largest"), [(None, 9 << 20), ("2m", 3 << 20)])
def test_unreadable_uploads_limits_arrow_batch_size(
    spark, tmp_path, monkeypatch, own_limit, largest
):
    def report_batch_size(batch: pa.Array) -> pa.Array:
        return pa.array(
            [{"error": str(batch.nbytes)}] * len(batch), parsing.ARROW_PAGES
        )

    # The truncated files are synthetic test data.
    write_dataset(
        tmp_path,
        "source_files",
        [{"path": str(n), "content": b"%PDF-" + bytes(300_000)} for n in range(80)],
    )
    original_arrow_udf = F.arrow_udf
    limit_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda _, return_type: original_arrow_udf(report_batch_size, return_type),
    )
    with settings(spark, {limit_key: own_limit or "64m"}):
        if not own_limit:
            spark.conf.unset(limit_key)
        batch_sizes = [
            int(reason)
            for _, reason in collect_sorted_rows(
                unreadable_uploads(spark, str(tmp_path))
            )
        ]
    assert len(batch_sizes) == 80 and max(batch_sizes) < largest


@pytest.mark.parametrize("piece_bytes", [1, 2, 3, 5, 7, 11])
def test_page_parsing_is_independent_of_chunk_boundaries(monkeypatch, piece_bytes):
    monkeypatch.setattr("docketry.operators.pdf.PIECE_BYTES", piece_bytes)
    content = b"/F1  12 Tf (a  (b) \\) c)   Tj % (no) Tj\n[(d) -3 <65 66>]\nTJ /P <</A (x)>> BDC (g)'(h)Tj"
    assert read_text_layer(pdf_from_content([content], compress=True)) == [
        ["a  (b) ) c", "def", "g", "h"]
    ]


def test_parses_deeply_nested_parentheses():
    nested = "(" * 5000 + "deep" + ")" * 5000
    assert read_text_layer(pdf_from_content([f"({nested}) Tj".encode()])) == [[nested]]


def append_pdf_revision(document: bytes, **objects: bytes) -> bytes:
    revision = b"".join(
        b"%s 0 obj\n%s\nendobj\n" % (name[1:].encode(), body)
        for name, body in objects.items()
    )
    return document + revision + b"%%EOF"


def test_resolves_indirect_kids_and_contents_arrays():
    document = append_pdf_revision(
        pdf([["RO 1"], ["RO 2"]]),
        n2=b"<< /Type /Pages /Kids [3 0 R 8 0 R] >>",
        n8=b"<< /Type /Pages /Kids 9 0 R >>",
        n9=b"[5 0 R]",
        n5=b"<< /Type /Page /Contents 10 0 R >>",
        n10=b"[6 0 R 4 0 R]",
    )
    assert read_text_layer(document) == [["RO 1"], ["RO 2", "RO 1"]]


@pytest.mark.parametrize(
    "damage",
    [
        {"n5": b"null"},
        {"n5": b"<< /Kids 7 >>"},
        {"n2": b"<< /Kids [3 0 R] /Count 2 >>"},
    ],
)
def test_missing_page_raises_error(damage):
    with pytest.raises(ValueError, match="page"):
        read_text_layer(append_pdf_revision(pdf([["RO 1"], ["RO 2"]]), **damage))


def test_composite_font_is_rejected_only_when_used():
    def make_pdf_with_fonts(content: bytes) -> bytes:
        return append_pdf_revision(
            pdf_from_content([content]),
            n2=b"<< /Kids [3 0 R] /Resources << /Font << /F1 << /Subtype /Type1 >> /F11 8 0 R >> >> >>",
            n8=b"<< /Type /Font /Subtype /Type0 >>",
            n9=b"<< /Title (About /Type0 and /ObjStm) >>",
        )

    assert read_text_layer(make_pdf_with_fonts(b"/F11 9 Tf /F1 9 Tf (fine) Tj")) == [
        ["fine"]
    ]
    with pytest.raises(ValueError, match="composite fonts"):
        read_text_layer(make_pdf_with_fonts(b"/F11 9 Tf <0041> Tj"))


def test_cyclic_page_tree_is_rejected():
    with pytest.raises(ValueError, match="loop"):
        read_text_layer(pdf([["a"]]).replace(b"/Kids [3 0 R]", b"/Kids [2 0 R]"))


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_parsing_matches_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    uploads = by_hand.uploads(data_dir)
    pdfs = {
        path: content
        for path, content in uploads.items()
        if content.startswith(b"%PDF-")
    }
    assert_same_rows(
        collect_sorted_rows(queries.parse_documents(spark, data_dir)),
        by_hand.build_element_rows(uploads),
    )
    assert_same_rows(
        collect_sorted_rows(queries.parse_pdf_documents(spark, data_dir)),
        by_hand.build_element_rows(pdfs),
    )
    errors_by_path = dict(collect_sorted_rows(unreadable_uploads(spark, data_dir)))
    assert set(errors_by_path) == {
        path for path, content in uploads.items() if not by_hand.parse_elements(content)
    }
