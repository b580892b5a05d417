"""Presets that extract workshop scheduling fields from the same repair order documents used for billing."""

from dataclasses import replace

from docketry.presets.repair_orders import ORDER, REPAIR_ORDERS, SERVICE_LINES
from docketry.schema import Field, OutputTable, Section

BAY = Field("bay", "integer", "Bay", "Where the job was done")

BOOKINGS = replace(
    SERVICE_LINES,
    fields=(
        Field("op_code", "string", "Op Code", "The job's code in the labor catalogue"),
        Field("technician", "string", "Technician", "Who did the job"),
        BAY,
    ),
    sections=(),
)

VISIT = Section(
    "order",
    fields=(
        Field("opened", "string", "Opened", "The day the order was opened, as printed"),
        Field("tag", "string", "Tag", "The number on the key tag"),
    ),
    sections=(BOOKINGS,),
)

SCHEDULING = replace(
    REPAIR_ORDERS,
    prefix="schedule",
    schema=VISIT,
    outputs=(
        OutputTable(
            "bay_bookings",
            "Who did each job, and in which bay",
            ("service_lines",),
            carry=("opened", "tag"),
            positions=True,
            source_file=True,
        ),
    ),
)

# Extends the billing tables with the scheduling fields, plus source file and position columns.
SCHEDULED_ORDERS = replace(
    REPAIR_ORDERS,
    schema=ORDER.changed([], VISIT.fields).changed(["service_lines"], [BAY]),
    outputs=tuple(
        replace(output, positions=True, source_file=True)
        for output in REPAIR_ORDERS.outputs
    ),
)
