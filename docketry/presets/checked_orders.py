"""Repair order preset that enforces data quality expectations before publishing and reconciles totals."""

from dataclasses import replace

from docketry.functions.money import total_matches_condition
from docketry.presets.repair_orders import PAY_TYPES, REPAIR_ORDERS
from docketry.schema import Expectation, Reconciliation

ORDER_EXPECTATIONS = (
    Expectation("charges_present", "total_charges IS NOT NULL"),
    Expectation("vin_length", "length(nullif(vin, '')) = 17"),
    Expectation("year_range", "vehicle_year BETWEEN 1900 AND 2100"),
    Expectation("miles_order", "miles_out >= miles_in"),
    Expectation(
        "charges_add_up",
        total_matches_condition(
            "total_charges", ["total_labor", "total_parts", "total_misc"]
        ),
    ),
    Expectation(
        "due_adds_up",
        total_matches_condition(
            "total_due", ["total_charges", "sales_tax"], ["total_discounts"]
        ),
    ),
)

LINE_EXPECTATIONS = (
    Expectation("line_numbered", "line_number IS NOT NULL AND line_number >= 1"),
    Expectation("pay_type_known", f"pay_type IS NOT NULL AND pay_type IN {PAY_TYPES}"),
    Expectation("hours_range", "labor_hours BETWEEN 0 AND 24"),
    Expectation(
        "subtotal_adds_up",
        total_matches_condition(
            "line_subtotal",
            ["labor_subtotal", "parts_total", "misc_charges"],
            ["labor_discount"],
        ),
    ),
)

CHARGES_MATCH_LINES = Reconciliation(
    "total_charges", "service_lines", "line_subtotal", tolerance=1
)

_orders, _lines, _parts = REPAIR_ORDERS.with_source_files().outputs
CHECKED_ORDERS = replace(
    REPAIR_ORDERS,
    outputs=(
        replace(_orders, expectations=ORDER_EXPECTATIONS, review=CHARGES_MATCH_LINES),
        replace(_lines, expectations=LINE_EXPECTATIONS, positions=True),
        _parts,
    ),
)
