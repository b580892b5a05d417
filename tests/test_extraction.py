import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from docketry.operators import expected_sql
from docketry.operators.extraction import extract_fields, extract_items, extract_records
from docketry.operators.normalize import build_output_rows, with_status
from docketry.plans import queries
from docketry.presets import REPAIR_ORDERS
from docketry.schema import Field, Section
from docketry.sources.datasets import read_dataset
from tests.support import (
    assert_same_rows,
    make_extractor_call,
    make_dataset_df,
    collect_sorted_rows,
    run_sql,
)


def records(spark, *contents):
    rows = [
        {"path": "a", "ro_number": str(index), "ro_content": text}
        for index, text in enumerate(contents)
    ]
    return make_dataset_df(spark, "record_texts", rows)


def test_field_is_extracted_from_first_line_starting_with_its_label(spark):
    text = " Make: indented\nmake: lower\nsee Make: inline\nMake\nMake:  A: B \nMake: second\nVIN:\nColor: red"
    fields_df = extract_fields(records(spark, text), REPAIR_ORDERS)
    assert collect_sorted_rows(fields_df, "make", "vin", "model", "failed") == [
        ("A: B", "", None, False)
    ]


def test_malformed_numbers_are_null(spark):
    raw_values = ["-$1,234", "2.7", "", "N/A", "1O", "2147483648", "1e3"]
    fields_df = extract_fields(
        records(spark, *(f"Year: {text}\nTotal Due: {text}" for text in raw_values)),
        REPAIR_ORDERS,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(fields_df, "ro_number", "year", "total_due")
    ] == [
        (-1234, -1234.0),
        (None, 2.7),
        (None, None),
        (None, None),
        (None, None),
        (None, 2147483648.0),
        (None, None),
    ]


def test_record_fails_only_if_nothing_is_recognized(spark):
    records_df = records(
        spark, "RO 0\n[unreadable]", "RO 1\n#1", "RO 2\nYear: N/A", "RO 3\nPart: stray"
    )
    expected = [("0", True), ("1", False), ("2", False), ("3", True)]
    assert (
        collect_sorted_rows(
            extract_fields(records_df, REPAIR_ORDERS), "ro_number", "failed"
        )
        == expected
    )
    status_df = with_status(extract_records(records_df, REPAIR_ORDERS))
    assert (
        collect_sorted_rows(status_df.select("ro_number", F.col("status") == "error"))
        == expected
    )


def test_values_do_not_leak_between_adjacent_items(spark):
    text = "Part: too early\n#1\nPart: a\nPart: b\nRO 0 (continued)\nQuantity: 2\n#1\nQuantity: 3\nCause: x"
    parts_df = extract_items(
        records(spark, text), REPAIR_ORDERS, ["service_lines", "parts"], carry=["cause"]
    )
    assert collect_sorted_rows(
        parts_df,
        "line_position",
        "part_position",
        "cause",
        "part_description",
        "quantity",
    ) == [
        (1, 1, None, "a", None),
        (1, 2, None, "b", 2),
    ]


def test_field_can_be_extracted_by_regex(spark):
    schema = Section(
        "note",
        (
            Field("owed", "number", pattern=r"owes (\S+)"),
            Field("mood", description="No rule"),
        ),
    )
    kind = replace(REPAIR_ORDERS, schema=schema, outputs=())
    fields_df = extract_fields(
        records(spark, "x\nthe fleet owes $1,200.50 now", "nothing"), kind
    )
    assert collect_sorted_rows(fields_df.drop("path")) == [
        ("0", 1200.5, None, False),
        ("1", None, None, True),
    ]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_stored_payloads_contain_all_order_line_and_part_values(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    def get_field_values(node):
        return [field["value"] for field in node.values() if isinstance(field, dict)]

    orders, lines, parts = [], [], []
    for row in queries.extract_records(spark, data_dir).collect():
        payload = json.loads(row.extracted)
        assert bool(payload["error_message"]) == row.failed
        service_lines = [] if row.failed else payload["response"]["service_lines"]
        assert (row.num_lines, row.num_parts) == (
            len(service_lines),
            sum(len(line["parts"]) for line in service_lines),
        )
        if not row.failed:
            orders.append((row.path, *get_field_values(payload["response"]), False))
        for position, line in enumerate(service_lines, 1):
            line_key = (row.path, row.ro_number, position)
            lines.append((*line_key, *get_field_values(line)))
            parts += [
                (*line_key, index, get_field_values(line)[0], *get_field_values(part))
                for index, part in enumerate(line["parts"], 1)
            ]

    for actual, sql in (
        (orders, f"FROM ({expected_sql.EXTRACT_FIELDS}) WHERE NOT failed"),
        (lines, expected_sql.EXTRACT_SERVICE_LINES),
        (parts, expected_sql.EXTRACT_PARTS),
    ):
        assert_same_rows(
            actual, [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
        )


@pytest.mark.parametrize(
    "output", REPAIR_ORDERS.outputs, ids=lambda output: output.name
)
def test_struct_variant_and_json_payloads_publish_the_same_rows(
    spark, awkward_dir, output
):
    struct_df = extract_records(
        read_dataset(spark, awkward_dir, "record_texts"), REPAIR_ORDERS
    )
    expected = collect_sorted_rows(build_output_rows(struct_df, REPAIR_ORDERS, output))
    for payload in (F.to_variant_object("extracted"), F.to_json("extracted")):
        assert (
            collect_sorted_rows(
                build_output_rows(
                    struct_df.withColumn("extracted", payload), REPAIR_ORDERS, output
                )
            )
            == expected
        )


def test_output_excludes_orders_with_errors_and_uses_key_from_heading(spark):
    # The malformed payloads in this test are synthetic.
    payloads = [
        {"ro_number": "99"},
        '{"error_message": null}',
        None,
        '{"error_message": ""}',
        '{"response": {',
    ]
    calls_df = make_dataset_df(
        spark,
        "extraction_results",
        [make_extractor_call(n, str(n), payload) for n, payload in enumerate(payloads)],
    )
    orders_df = build_output_rows(
        calls_df, REPAIR_ORDERS, REPAIR_ORDERS.output("repair_orders")
    )
    assert collect_sorted_rows(orders_df, "ro_number") == [("0",), ("1",), ("2",)]


def test_keep_failed_retains_failed_records_with_null_values(spark):
    failed_payload = (
        '{"error_message": "cut short", "response": {"vin": {"value": "B"}}}'
    )
    calls_df = make_dataset_df(
        spark,
        "extraction_results",
        [
            make_extractor_call(1, "1", {"vin": "A"}),
            make_extractor_call(2, "2", failed_payload),
        ],
    )
    output = replace(REPAIR_ORDERS.output("repair_orders"), keep_failed=True)
    assert collect_sorted_rows(
        build_output_rows(calls_df, REPAIR_ORDERS, output), "ro_number", "vin"
    ) == [("1", "A"), ("2", None)]
