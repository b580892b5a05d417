"""Supplier invoice presets: a header with a total, and the billed line items."""

from dataclasses import replace

from docketry.schema import RecordBoundary, DocumentKind, Field, OutputTable, Section

HEADING_PATTERN = r"^INVOICE ([A-Z]{2}-[0-9]+)"

ITEMS = Section(
    "items",
    description="The goods billed, in printed order",
    item_start="^Item:",
    position="item_position",
    fields=(
        Field("description", "string", "Item", "What was supplied"),
        Field("sku", "string", "SKU", "Stock number"),
        Field(
            "quantity", "integer", "Quantity", "Units supplied; negative for a credit"
        ),
        Field("amount", "number", "Amount", "Price of the whole quantity"),
    ),
)

INVOICE = Section(
    "invoice",
    fields=(
        Field(
            "invoice_number",
            "string",
            description="The number in the heading",
            from_heading=True,
        ),
        Field("supplier", "string", "Supplier", "Who sent the invoice"),
        Field("invoice_date", "string", "Invoice Date", "The date as printed"),
        Field("invoice_total", "number", "Invoice Total", "The amount to pay"),
    ),
    sections=(ITEMS,),
)

INVOICES = DocumentKind(
    prefix="invoice",
    boundary=RecordBoundary(
        HEADING_PATTERN, key="invoice_number", content="invoice_content"
    ),
    schema=INVOICE,
    outputs=(
        # Keep a row for invoices that fail extraction, since they are still payable.
        OutputTable(
            "invoices",
            "Supplier, date and total of each invoice",
            source_file=True,
            keep_failed=True,
        ),
        OutputTable(
            "invoice_items",
            "The goods on each invoice",
            ("items",),
            positions=True,
            source_file=True,
        ),
    ),
    instructions="The text is one supplier invoice, possibly printed on several pages. Report every item.",
)

COPIES = replace(
    INVOICE,
    name="copies",
    description="Each time that the invoice is printed in the file",
    item_start=rf"{HEADING_PATTERN}(?!.*(?i:continued))",
    position="copy_position",
)

# Variant of `INVOICES` with one row per copy, so duplicate invoices within a file are not merged.
INVOICE_COPIES = replace(
    INVOICES,
    prefix="invoice_copy",
    schema=Section("invoice", fields=(), sections=(COPIES,)),
    outputs=(
        OutputTable(
            "invoice_copies",
            "Each copy of an invoice",
            ("copies",),
            positions=True,
            source_file=True,
        ),
        OutputTable(
            "invoice_copy_items",
            "The goods on each copy",
            ("copies", "items"),
            positions=True,
            source_file=True,
        ),
    ),
)
