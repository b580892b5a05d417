"""Extract rows from the HTML tables that layout parsers emit as elements of type `table`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.arrays import let, split_before
from docketry.functions.text import first_match, parse_printed_value
from docketry.operators.chunking import split_records
from docketry.schema import DocumentKind, Section

TABLE_ROW_PATTERN = r"(?is)<tr(?:\s[^>]*)?>(.*?)</tr>"
DATA_CELL_PATTERN = r"(?is)<td(?:\s[^>]*)?>(.*?)</td>"
# The ampersand comes last, so that "&amp;lt;" is decoded only once.
HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&amp;": "&"}


def extract_table_rows(
    documents: DataFrame, kind: DocumentKind, section_path: Sequence[str]
) -> DataFrame:
    """Extract the items of the section at `section_path` from table rows with one cell per field.

    Each row inherits the number of the latest parent section heading in its record, even from an earlier page.
    A table that spans a page break therefore stays with its service line, whether or not it repeats its
    header row. `row_position` numbers a record's rows across all of its tables.
    """
    *_, parent, section = kind.schema.descend(section_path)
    number_field = next(field for field in parent.fields if field.from_heading)

    def extract_heading(element: Column) -> Column:
        return first_match(element["content"], parent.item_start)

    def parse_table_rows(table: Column, heading_number: Column) -> Column:
        rows = F.transform(
            F.regexp_extract_all(table["content"], F.lit(TABLE_ROW_PATTERN)),
            lambda row: F.struct(
                heading_number.alias("number"),
                table["page_id"].alias("page_id"),
                F.regexp_extract_all(row, F.lit(DATA_CELL_PATTERN)).alias("cells"),
            ),
        )
        return F.filter(
            rows, lambda row: F.array_size(row["cells"]) == len(section.fields)
        )

    def parse_block_rows(block: Column) -> Column:
        tables = F.filter(
            block,
            lambda element: (element["type"] == "table")
            & element["content"].isNotNull(),
        )
        return let(
            extract_heading(F.get(block, 0)),
            lambda heading_number: F.flatten(
                F.transform(
                    tables, lambda table: parse_table_rows(table, heading_number)
                )
            ),
        )

    blocks = split_before(
        F.col("elements"),
        lambda element, index: (index == 0) | extract_heading(element).isNotNull(),
    )
    key = kind.boundary.key
    exploded = split_records(documents, kind.boundary).select(
        "path",
        key,
        F.posexplode(F.flatten(F.transform(blocks, parse_block_rows))).alias(
            "index", "row"
        ),
    )
    return exploded.select(
        "path",
        key,
        (F.col("index") + 1).alias("row_position"),
        parse_printed_value(F.col("row.number"), number_field.type).alias(
            number_field.column_name
        ),
        "row.page_id",
        *(
            parse_printed_value(
                _clean_cell_text(F.get("row.cells", index)), field.type
            ).alias(field.column_name)
            for index, field in enumerate(section.fields)
        ),
    )


def parse_table_items(text: Column, section: Section) -> Column:
    """Parse the table rows in `text` into payload items, keeping only rows with one cell per section field."""

    def build_item(cells: Column) -> Column:
        values = (
            parse_printed_value(_clean_cell_text(F.get(cells, i)), field.type)
            for i, field in enumerate(section.fields)
        )
        return F.struct(
            *(
                F.struct(v.alias("value")).alias(field.name)
                for v, field in zip(values, section.fields)
            )
        )

    rows = F.regexp_extract_all(text, F.lit(TABLE_ROW_PATTERN))
    cells_by_row = F.transform(
        rows, lambda row: F.regexp_extract_all(row, F.lit(DATA_CELL_PATTERN))
    )
    return F.transform(
        F.filter(
            cells_by_row, lambda cells: F.array_size(cells) == len(section.fields)
        ),
        build_item,
    )


def _clean_cell_text(cell: Column) -> Column:
    for entity, character in HTML_ENTITIES.items():
        cell = F.replace(cell, F.lit(entity), F.lit(character))
    return F.nullif(F.trim(cell), F.lit(""))
