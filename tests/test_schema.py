from dataclasses import replace

import pytest

from docketry.presets import REPAIR_ORDERS
from docketry.schema import Field, OutputTable, Section


def test_repair_order_schema_has_37_fields_across_three_levels():
    levels = [
        REPAIR_ORDERS.schema,
        *REPAIR_ORDERS.schema.descend(["service_lines", "parts"]),
    ]
    assert [len(section.fields) for section in levels] == [17, 15, 5]


def test_schema_round_trips_through_dict():
    schema_dict = REPAIR_ORDERS.schema.to_dict()
    assert Section.from_dict(schema_dict).to_dict() == schema_dict


@pytest.mark.parametrize(
    "declare",
    [
        lambda: Field("a.b"),
        lambda: Field("a", "date"),
        lambda: Field("path"),
        lambda: Field("a", label="Time: in"),
        lambda: Section("s", ()),
        lambda: Section("s", (Field("a"), Field("a"))),
        lambda: replace(
            REPAIR_ORDERS,
            outputs=(OutputTable("t", "", ("service_lines",), carry=("quantity",)),),
        ),
    ],
)
def test_invalid_definitions_are_rejected_at_construction(declare):
    with pytest.raises(ValueError):
        declare()


def test_output_table_must_reference_existing_section():
    with pytest.raises(KeyError, match="no section 'parts'"):
        replace(REPAIR_ORDERS, outputs=(OutputTable("t", "", ("parts",)),))
