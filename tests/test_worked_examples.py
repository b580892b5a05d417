"""Test reports and quality checks on small, hand-verifiable datasets. All values, even malformed ones, are synthetic."""

import json
import math

import pytest

from docketry.functions import json_text
from docketry.plans import queries as plans
from docketry.quality import queries as quality
from docketry.reports import queries as reports
from tests.support import (
    make_extractor_call,
    document,
    element,
    collect_sorted_rows,
    write_dataset,
)

PAYMENT_COLUMNS = "ro_number pay_type line_subtotal"


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that writes the given datasets, runs a query and collects its sorted rows."""

    def run_query(query, *columns, **datasets):
        for name, rows in datasets.items():
            write_dataset(tmp_path, name, rows)
        return collect_sorted_rows(query(spark, str(tmp_path)), *columns)

    return run_query


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def invoice(number: int, supplier: str, total: int, *amounts: int | str) -> str:
    items = "".join(f"Item: nut\nAmount: {amount}\n" for amount in amounts)
    return f"INVOICE AP-{number}\nSupplier: {supplier}\n{items}Invoice Total: {total}\n"


def make_file_rows(**texts: str) -> list[dict]:
    return [{"path": path, "content": text.encode()} for path, text in texts.items()]


def test_warranty_share_by_model(ask):
    headers = [
        ("1", "a", "Old"),
        ("1", "b", "Kia"),
        ("2", "a", "Kia"),
        ("3", "a", "Ram"),
    ]
    orders = table("ro_number source_file make", *headers)
    lines = [("1", "CUST", 30)] * 2 + [
        ("1", "cust", 9),
        ("2", "WARR", 10),
        ("3", "INTR", None),
        ("9", "WARR", 1),
    ]
    actual = ask(
        reports.warranty_share_by_model,
        ro_headers=orders,
        ro_lines=table(PAYMENT_COLUMNS, *lines),
    )
    assert actual == [
        ("Kia", None, None, 2, 30.0, 0.0, 10.0, 0.25),
        ("Ram", None, None, 1, 0.0, 0.0, 0.0, None),
    ]


def test_zero_due_work_value(ask):
    orders = table(
        "ro_number source_file total_due",
        ("1", "a", 0),
        ("2", "a", 0),
        ("2", "b", 5),
        ("3", "a", 0),
    )
    lines = [
        ("1", "WARR", 8),
        ("1", "WARR", 8),
        ("1", "INTR", 4),
        ("1", None, 2),
        ("1", "CUST", 1),
        ("2", "WARR", 7),
    ]
    actual = ask(
        reports.zero_due_work_value,
        ro_headers=orders,
        ro_lines=table(PAYMENT_COLUMNS, *lines),
    )
    assert actual == [("1", None, 4, 8.0, 4.0, 3.0, 15.0)]


def test_repeat_repairs(ask):
    visits = [
        ("1", "v", 100),
        ("2", " V", 1100),
        ("3", "V", 2101),
        ("4", "", 100),
        ("5", "", 200),
        ("6", "V", 500),
    ]
    orders = table(
        "ro_number vin miles_in source_file", *((*visit, "a") for visit in visits)
    )
    lines = table(
        "ro_number op_code",
        *((ro_number, "OIL") for ro_number in "112345"),
        ("6", "TYRE"),
    )
    assert ask(reports.repeat_repairs, ro_headers=orders, ro_lines=lines) == [
        ("V", "OIL", "2", "1", 1000)
    ]


def test_service_line_facts(ask):
    orders = table("ro_number source_file make", ("1", "a", "Old"), ("1", "b", "Kia"))
    lines = table("ro_number line_number", ("1", 1), ("1", 1), ("1", None), ("2", 1))
    parts = [("1", 1, 0.1, 1), ("1", 1, 0.1, 1), ("1", 1, 0.2, None), ("1", None, 9, 9)]
    columns = [
        "ro_number",
        "line_number",
        "make",
        "num_parts",
        "parts_cost",
        "parts_sale",
    ]
    parts = table("ro_number line_number part_cost part_sale", *parts)
    assert ask(
        reports.service_line_facts,
        *columns,
        ro_headers=orders,
        ro_lines=lines,
        ro_parts=parts,
    ) == [
        ("1", None, "Kia", 0, 0.0, 0.0),
        ("1", 1, "Kia", 2, 0.3, 1.0),
        ("2", 1, None, 0, 0.0, 0.0),
    ]


def test_carried_over_totals(ask):
    order_keys = [("9", "a"), ("10", "a"), ("11", "a"), ("12", "b")]
    orders = table(
        "ro_number source_file total_charges total_due",
        *((*key, 50, 55) for key in order_keys),
    )
    lines = table("ro_number line_subtotal", ("10", 20), ("11", 49), ("12", 1))
    assert ask(quality.carried_over_totals, ro_headers=orders, ro_lines=lines) == [
        ("a", "10", "9", 50.0, 20.0)
    ]


def test_relationship_audit(ask):
    orders = table(
        "ro_number source_file",
        ("fine", "a"),
        ("twice", "a"),
        ("twice", "b"),
        ("stray", "a"),
    )
    lines = table(
        "ro_number line_number",
        ("fine", 1),
        ("headless", 1),
        ("headless", 1),
        ("stray", None),
    )
    parts = table("ro_number line_number", ("fine", 1), ("stray", None), ("stray", 2))
    assert ask(
        quality.relationship_audit, ro_headers=orders, ro_lines=lines, ro_parts=parts
    ) == [
        ("headless", 0, 2, 0, 1, 0),
        ("stray", 1, 1, 2, 0, 2),
        ("twice", 2, 0, 0, 0, 0),
    ]


def test_missing_pages(ask):
    footers = [
        (1, "Page 1", 0),
        (2, "Page 3", 2),
        (3, "Page 7", 3),
        (4, "Page x", 4),
        (5, "Page 1", 5),
    ]
    duplicated_footers = (("a", "page_footer", *footer) for footer in footers * 2)
    elements = table(
        "path element_type element_id element_content page_id", *duplicated_footers
    )
    assert ask(quality.missing_pages, layout_elements=elements) == [
        ("a", 3, 3, 3, 7, 3)
    ]


def test_payload_field_profile(ask):
    calls = [
        make_extractor_call(1, "1", {"vin": ""}),
        make_extractor_call(
            2, "2", {"vin": None, "service_lines": [{"bay": 1}, {}]}, hours=5
        ),
    ]
    profile = ask(
        quality.payload_field_profile,
        extraction_results=[*calls, calls[0], make_extractor_call(3, "3", "{cut")],
    )
    assert [row[:-1] for row in profile] == [
        ("line", "bay", 1, 0, 0, 0, 1),
        ("order", "vin", 0, 0, 1, 1, 0),
    ]
    assert (profile[0][-1] - profile[1][-1]).total_seconds() == 5 * 3600


def test_validate_payload_types(ask):
    order = {
        "year": 2020.5,
        "miles_in": "12",
        "total_due": "$5",
        "service_lines": [{"parts": [{"quantity": 2**31}]}],
    }
    actual = ask(
        quality.validate_payload_types,
        extraction_results=[
            make_extractor_call(1, "1", order),
            make_extractor_call(2, "2", {"year": None}),
        ],
    )
    assert actual == [
        (1, None, None, "total_due", "not_a_number"),
        (1, None, None, "year", "fraction"),
        (1, 1, 1, "quantity", "overflow"),
    ]


def test_consensus_readings(ask):
    extracted_values = [("A", 1), ("B", 1), ("A", 1)]
    calls = [
        make_extractor_call(i, "1", {"vin": vin, "year": year}, hours=i)
        for i, (vin, year) in enumerate(extracted_values)
    ]
    calls += [calls[1], calls[1], make_extractor_call(9, "2", {"vin": "C"})]
    assert ask(quality.consensus_readings, extraction_results=calls) == [
        ("a.pdf", "1", "vin", "A", None, 2, 3)
    ]


def test_reconcile_invoices(ask):
    multipage_invoice = invoice(1, "Acme", 3, 1, 2).replace(
        "Invoice Total", "\fINVOICE AP-1 (continued)\nInvoice Total"
    )
    files = make_file_rows(a=multipage_invoice * 2 + invoice(2, "Acme", 9, 4, "N/A"))
    assert ask(quality.reconcile_invoices, invoice_files=files) == [
        ("a", "AP-2", 1, "Acme", 2, 1, 9.0, 4.0, 5.0)
    ]


def test_duplicate_invoices(ask):
    files = make_file_rows(
        a=invoice(1, "Acme", 5) + invoice(2, "Acme", 7) * 2 + invoice(3, "Bolt", 4),
        b=invoice(1, "Bolt", 5) + invoice(3, "", 6),
        c=invoice(1, "", 5),
    )
    assert ask(quality.duplicate_invoices, invoice_files=files) == [
        ("AP-2", "Acme", 2, "a", "a", True, 7.0),
        ("AP-3", "Bolt", 2, "a", "b", False, 4.0),
    ]


def test_undeclared_labels(ask):
    texts = [
        "VIN: 1\n vin: 2\nDate of last oil change: 10:30\n2nd Tech: Al\n2nd Tech: Bo",
        "2nd Tech:\n: x\nno label",
    ]
    records = table("ro_number ro_content", *zip("12", texts))
    assert ask(quality.undeclared_labels, record_texts=records) == [
        (" vin", 1, "VIN"),
        ("2nd Tech", 2, None),
        ("Date of last oil change", 1, None),
    ]


def test_amounts_exceeding_decimal_range_are_summed_and_flagged(ask):
    columns = "ro_number total_charges total_labor total_parts total_misc"
    orders = table(
        columns,
        ("1", 5, 5, 0, 0),
        ("2", 1e21, 5, 0, 0),
        ("3", 1e21, 1e21, 0, 0),
        ("4", 1, 1, 0, math.inf),
    )
    lines = table(
        "ro_number line_subtotal",
        ("1", 1e21),
        ("1", 5),
        ("2", 1e21),
        ("3", 1e21),
        ("3", 2),
    )
    datasets = {"ro_headers": orders, "ro_lines": lines}
    assert ask(quality.reconcile_totals, **datasets) == [
        ("1", 5.0, 1e21, -1e21),
        ("3", 1e21, 1e21, -2.0),
    ]
    assert ("charges_add_up", 2, 2, 0) in ask(quality.order_expectations)
    assert ask(reports.work_mix_by_pay_type, "total_value") == [(3e21,)]


@pytest.mark.parametrize(
    ("edit", "is_valid"),
    [
        (" {} \n", True),
        ("{} trailing", False),
        ("{0}{0}", False),
        ("{0},{0}", False),
        ('{},{{"_end":0}}]', False),
        ("{}]", False),
        ("", False),
    ],
)
def test_json_validation_requires_single_complete_value_and_allows_duplicate_keys(
    ask, edit, is_valid
):
    payload = '{"response": {"vin": {"value": "first"}, "vin": {"value": "last"}}}'
    calls = [make_extractor_call(1, "1", edit.format(payload))]
    expected_status = "kept" if is_valid else "invalid"
    assert ask(plans.drop_failed_extractions, "status", extraction_results=calls) == [
        (expected_status,)
    ]
    assert ask(plans.repair_orders, "vin") == [("last",)] * is_valid

    document_json = '{"version": 1, "version": 2, "document": %s}' % json.dumps(
        {"elements": [element(0, "RO 1")]}
    )
    documents = [{"path": "a", "parsed": edit.format(document_json)}]
    assert (
        ask(plans.chunk_records, "ro_number", parsed_documents=documents)
        == [("1",)] * is_valid
    )


def test_valid_payload_exceeding_variant_size_limit_gets_error_status(ask):
    oversized_payload = json.dumps({"notes": ["x" * 10**7] * 14})
    actual = ask(
        plans.drop_failed_extractions,
        "status",
        "error_message",
        extraction_results=[make_extractor_call(1, "1", oversized_payload)],
    )
    assert actual == [("error", json_text.PAYLOAD_TOO_LARGE_ERROR)]


def test_parts_in_multipage_table_are_assigned_to_same_service_line(ask):
    def make_parts_table(*rows: str, heading: str = "") -> str:
        html_rows = (
            "".join(f"<td>{cell}</td>" for cell in row.split("|")) for row in rows
        )
        return (
            f"<table>{heading}"
            + "\n".join(f"<tr>{row}</tr>" for row in html_rows)
            + "</table>"
        )

    element_specs = [
        ("RO 7", "text"),
        (make_parts_table("early|before any line|1|1|1"), "table"),
        ("#1\nOp Code: OIL\nTechnician: Al", "text"),
        (
            make_parts_table(
                "P1| nuts &amp; bolts |2|$1,000.50|", heading="<tr><th>Number</th></tr>"
            ),
            "table",
        ),
        ("Page 1", "page_footer"),
        ("RO 7 (continued)", "text"),
        (make_parts_table("P2|seal|1.5|2|3", "too|few"), "figure"),
        ("#1\nOp Code: TYRE\nPart: valve\nQuantity: 4", "text"),
    ]
    documents = [
        document(
            "a",
            [
                element(element_id, *spec)
                for element_id, spec in enumerate(element_specs)
            ],
        )
    ]
    assert ask(plans.parsed_documents_to_parts, parsed_documents=documents) == [
        ("a", "7", 1, "OIL", "Al", "P1", "nuts & bolts", 2, 1000.5, None),
        ("a", "7", 1, "OIL", "Al", "P2", "seal", None, 2.0, 3.0),
        ("a", "7", 1, "TYRE", None, None, "valve", 4, None, None),
    ]
