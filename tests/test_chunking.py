import random
from dataclasses import replace

from pyspark.sql import functions as F

from docketry.operators import archive
from docketry.operators.chunking import chunk_records, compare_boundaries
from docketry.operators.elements import explode_elements
from docketry.operators.html_tables import extract_table_rows
from docketry.operators.parsing import PARSED, parse_text
from docketry.presets.repair_orders import LENIENT_HEADING_PATTERN, REPAIR_ORDERS
from docketry.schema import RecordBoundary
from tests.support import make_dataset_df, document, element, collect_sorted_rows

BOUNDARY = REPAIR_ORDERS.boundary


def documents(spark, **elements):
    rows = [document(path, doc_elements) for path, doc_elements in elements.items()]
    return make_dataset_df(spark, "parsed_documents", rows).drop("parsed_at")


def texts(*contents):
    return [element(index, content) for index, content in enumerate(contents)]


def test_only_text_elements_starting_with_heading_are_markers(spark):
    non_markers = [
        *texts("ro 1", "RO #1", "see RO 1", "x\nRO 1"),
        element(9, "RO 1", "table"),
    ]
    records_df = chunk_records(
        documents(spark, a=texts("preamble", "RO 007", "RO 12x"), b=non_markers),
        BOUNDARY,
    )
    assert collect_sorted_rows(records_df) == [
        ("a", "007", "RO 007"),
        ("a", "12", "RO 12x"),
    ]


def test_repeated_key_continues_record_only_within_same_file(spark):
    records_df = chunk_records(
        documents(
            spark, a=texts("RO 1", "x", "RO 2", "RO 1", "y"), b=texts("z", "RO 1")
        ),
        BOUNDARY,
    )
    assert collect_sorted_rows(records_df) == [
        ("a", "1", "RO 1\nx\nRO 1\ny"),
        ("a", "2", "RO 2"),
        ("b", "1", "RO 1"),
    ]


def test_text_is_ordered_by_id_and_excludes_footers_untyped_elements_and_nulls(spark):
    unordered_elements = [
        element(5, "z", "table"),
        element(5, "a"),
        element(4, ""),
        element(3, None),
        element(2, "Page 1", "page_footer"),
        element(1, "untyped", None),
        element(0, "RO 1"),
        element(None, "sorts first"),
    ]
    assert collect_sorted_rows(
        chunk_records(documents(spark, a=unordered_elements), BOUNDARY), "ro_content"
    ) == [("RO 1\n\nz\na",)]


def test_pattern_marker_type_and_dropped_types_are_configurable(spark):
    claim_boundary = RecordBoundary(
        r"Claim (\w+)", "claim", "body", marker_type="title", dropped_types=()
    )
    elements = [
        element(0, "Claim X"),
        element(1, "Re: Claim Y", "title"),
        element(2, "Page 1", "page_footer"),
    ]
    records_df = chunk_records(documents(spark, a=elements), claim_boundary)
    assert collect_sorted_rows(records_df, "claim", "body") == [
        ("Y", "Re: Claim Y\nPage 1")
    ]


def test_json_variant_and_struct_payloads_give_the_same_records(spark):
    json_df = documents(spark, a=texts("RO 1", "x", "RO 2"))
    for payload in (F.parse_json("parsed"), F.from_json("parsed", PARSED)):
        converted_df = json_df.withColumn("parsed", payload)
        assert collect_sorted_rows(chunk_records(converted_df, BOUNDARY)) == [
            ("a", "1", "RO 1\nx"),
            ("a", "2", "RO 2"),
        ]


def test_element_rows_and_whole_documents_give_the_same_records(spark):
    rng = random.Random(3)
    contents = [None, "", "x", "y", "z", "RO 1", "RO 2", "RO 3"]
    elements_by_path = {
        path: [
            element(
                element_id,
                rng.choice(contents),
                rng.choice(["text", "text", "page_footer", None]),
            )
            for element_id in rng.sample(range(100_000), 300)
        ]
        for path in "abc"
    }
    parsed_df = documents(spark, **elements_by_path)
    elements_df = explode_elements(parsed_df)
    assembled_df = archive.assemble_records(
        elements_df.union(elements_df).repartition(5), BOUNDARY
    )
    assert collect_sorted_rows(
        assembled_df, "path", "ro_number", "ro_content"
    ) == collect_sorted_rows(chunk_records(parsed_df, BOUNDARY))


def test_large_file_is_chunked_without_losing_records(spark):
    content = "".join(
        f"RO {number}\nVIN: {number}\nPage 1\n\f" for number in range(60_000)
    ).encode()
    records_df = chunk_records(
        parse_text(
            make_dataset_df(spark, "source_files", [{"path": "a", "content": content}])
        ),
        BOUNDARY,
    )
    assert (
        records_df.filter(
            "ro_content = concat('RO ', ro_number, '\\nVIN: ', ro_number)"
        ).count()
        == 60_000
    )


def test_compare_boundaries_reports_change_type_per_record(spark):
    parsed_df = documents(spark, a=texts("RO 1", "RO 2", "x", "ro #3", "y"))
    lenient_boundary = replace(BOUNDARY, pattern=LENIENT_HEADING_PATTERN)
    assert collect_sorted_rows(
        compare_boundaries(parsed_df, BOUNDARY, lenient_boundary).drop("path")
    ) == [
        ("1", 1, 1, "unchanged"),
        ("2", 4, 2, "changed"),
        ("3", 0, 2, "added"),
    ]
    assert collect_sorted_rows(
        compare_boundaries(parsed_df, lenient_boundary, BOUNDARY)
    )[-1] == ("a", "3", 2, 0, "removed")


def test_table_continued_on_later_page_keeps_its_service_line(spark):
    def make_html_table(part_number):
        cells = "".join(
            f"<td>{cell}</td>" for cell in (part_number, "a &amp; b", "2", "", "$1,000")
        )
        return f'<table><tr class="x">{cells}</tr></table>'

    elements = [
        element(0, "RO 1"),
        element(1, make_html_table("P0"), "table"),
        element(2, "#4", "section_header"),
        element(3, make_html_table("P1"), "table"),
        element(4, "RO 2", page=1),
        element(5, "#9", page=1),
        element(6, "RO 1 (continued)", page=2),
        element(7, make_html_table("P2"), "table", page=2),
    ]
    parts_df = extract_table_rows(
        documents(spark, a=elements), REPAIR_ORDERS, ["service_lines", "parts"]
    )
    assert collect_sorted_rows(parts_df.drop("path")) == [
        ("1", 1, None, 0, "P0", "a & b", 2, None, 1000.0),
        ("1", 2, 4, 0, "P1", "a & b", 2, None, 1000.0),
        ("1", 3, 4, 2, "P2", "a & b", 2, None, 1000.0),
    ]
