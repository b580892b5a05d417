"""Vehicle repair order presets: a header with totals, numbered service lines, and the parts used on each line."""

from dataclasses import replace

from docketry.schema import RecordBoundary, DocumentKind, Field, OutputTable, Section

# Pay type codes, which identify who pays for a service line.
CUSTOMER, INTERNAL, WARRANTY = PAY_TYPES = ("CUST", "INTR", "WARR")

HEADING_PATTERN = r"^RO ([0-9]+)"
# Also matches headings with OCR errors, such as "ro 12", "RO #12" and "R0: 12".
LENIENT_HEADING_PATTERN = r"^ *[Rr][Oo0][ #:]+([0-9]+)"
LINE_HEADING_PATTERN = r"^#([0-9]+)\z"

PARTS = Section(
    "parts",
    description="The spares fitted during this operation",
    item_start="^Part:",
    position="part_position",
    fields=(
        Field("part_number", "string", "Part Number", "Stock number"),
        Field(
            "description",
            "string",
            "Part",
            "What the spare is",
            column="part_description",
        ),
        Field("quantity", "integer", "Quantity", "Units used; negative for a return"),
        Field(
            "part_cost",
            "number",
            "Part Cost",
            "What the workshop paid for the whole quantity",
        ),
        Field(
            "part_sale", "number", "Part Sale", "What was billed for the whole quantity"
        ),
    ),
)

SERVICE_LINES = Section(
    "service_lines",
    description="The jobs done, in printed order",
    item_start=LINE_HEADING_PATTERN,
    position="line_position",
    fields=(
        Field(
            "line_number",
            "integer",
            description="The number printed above the job",
            from_heading=True,
        ),
        Field(
            "pay_type",
            "string",
            "Pay Type",
            "CUST if the owner pays, INTR the workshop, WARR the maker",
        ),
        Field("op_code", "string", "Op Code", "The job's code in the labor catalogue"),
        Field("operation_description", "string", "Operation", "The job's title"),
        Field("complaint", "string", "Complaint", "The symptom reported"),
        Field("cause", "string", "Cause", "The fault found"),
        Field("correction", "string", "Correction", "The remedy applied"),
        Field("technician", "string", "Technician", "Who did the job"),
        Field("labor_hours", "number", "Labor Hours", "Hours booked"),
        Field("labor_subtotal", "number", "Labor Subtotal", "Labor billed"),
        Field("labor_cost", "number", "Labor Cost", "What the labor cost the workshop"),
        Field("parts_total", "number", "Parts Total", "Spares billed on this job"),
        Field("labor_discount", "number", "Labor Discount", "Reduction given on labor"),
        Field("misc_charges", "number", "Line Misc", "Sundries billed on this job"),
        Field(
            "line_subtotal",
            "number",
            "Line Subtotal",
            "Labor, spares and sundries, less the reduction",
        ),
    ),
    sections=(PARTS,),
)

ORDER = Section(
    "order",
    fields=(
        Field(
            "ro_number",
            "string",
            description="The digits of the heading",
            from_heading=True,
        ),
        Field("vin", "string", "VIN", "The 17-character chassis number"),
        Field(
            "year",
            "integer",
            "Year",
            "The year the vehicle was built for",
            column="vehicle_year",
        ),
        Field("make", "string", "Make", "The vehicle's brand"),
        Field("model", "string", "Model", "The vehicle's model name"),
        Field("color", "string", "Color", "Paint color"),
        Field("license_plate", "string", "License Plate", "Registration mark"),
        Field("miles_in", "integer", "Miles In", "Odometer at drop-off"),
        Field("miles_out", "integer", "Miles Out", "Odometer at pick-up"),
        Field("service_advisor", "string", "Service Advisor", "Who wrote up the order"),
        Field("total_labor", "number", "Labor Amount", "Labor billed over all jobs"),
        Field("total_parts", "number", "Parts Amount", "Spares billed over all jobs"),
        Field("total_misc", "number", "Misc Charges", "Sundries billed over all jobs"),
        Field(
            "total_charges",
            "number",
            "Total Charges",
            "Labor, spares and sundries together",
        ),
        Field(
            "total_discounts", "number", "Less discounts", "Reductions over all jobs"
        ),
        Field("sales_tax", "number", "Sales Tax", "Tax charged"),
        Field("total_due", "number", "Total Due", "What is left to pay"),
    ),
    sections=(SERVICE_LINES,),
)

REPAIR_ORDERS = DocumentKind(
    prefix="ro",
    boundary=RecordBoundary(HEADING_PATTERN, key="ro_number", content="ro_content"),
    schema=ORDER,
    outputs=(
        OutputTable(
            "repair_orders",
            "Vehicle, advisor and totals of each order",
            source_file=True,
        ),
        OutputTable(
            "service_lines",
            "The jobs of each order, with hours and amounts",
            ("service_lines",),
        ),
        OutputTable(
            "parts_detail",
            "The spares fitted in each job",
            ("service_lines", "parts"),
            carry=("line_number", "op_code", "technician"),
        ),
    ),
    instructions=(
        "The text is one workshop order, possibly printed on several pages. Report every job and every "
        "spare, also where a page break interrupts them. Copy values as printed and leave out absent ones."
    ),
)

# Variant for layout parser output, where parts are represented as tables.
SCANNED_ORDERS = replace(
    REPAIR_ORDERS, schema=ORDER.changed(["service_lines", "parts"], in_tables=True)
)
