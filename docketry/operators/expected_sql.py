"""DuckDB reference queries that compute the expected results for the operator tests.

The queries favour simplicity, using whole-file windows and one row per text line, and share no logic or
declarations with the Spark code.
"""

# Each document field as (column, label, SQL type).
ORDER_FIELDS = [
    ("vin", "VIN", "VARCHAR"),
    ("year", "Year", "INTEGER"),
    ("make", "Make", "VARCHAR"),
    ("model", "Model", "VARCHAR"),
    ("color", "Color", "VARCHAR"),
    ("license_plate", "License Plate", "VARCHAR"),
    ("miles_in", "Miles In", "INTEGER"),
    ("miles_out", "Miles Out", "INTEGER"),
    ("service_advisor", "Service Advisor", "VARCHAR"),
    ("total_labor", "Labor Amount", "DOUBLE"),
    ("total_parts", "Parts Amount", "DOUBLE"),
    ("total_misc", "Misc Charges", "DOUBLE"),
    ("total_charges", "Total Charges", "DOUBLE"),
    ("total_discounts", "Less discounts", "DOUBLE"),
    ("sales_tax", "Sales Tax", "DOUBLE"),
    ("total_due", "Total Due", "DOUBLE"),
]
LINE_FIELDS = [
    ("pay_type", "Pay Type", "VARCHAR"),
    ("op_code", "Op Code", "VARCHAR"),
    ("operation_description", "Operation", "VARCHAR"),
    ("complaint", "Complaint", "VARCHAR"),
    ("cause", "Cause", "VARCHAR"),
    ("correction", "Correction", "VARCHAR"),
    ("technician", "Technician", "VARCHAR"),
    ("labor_hours", "Labor Hours", "DOUBLE"),
    ("labor_subtotal", "Labor Subtotal", "DOUBLE"),
    ("labor_cost", "Labor Cost", "DOUBLE"),
    ("parts_total", "Parts Total", "DOUBLE"),
    ("labor_discount", "Labor Discount", "DOUBLE"),
    ("misc_charges", "Line Misc", "DOUBLE"),
    ("line_subtotal", "Line Subtotal", "DOUBLE"),
]
PART_FIELDS = [
    ("part_number", "Part Number", "VARCHAR"),
    ("part_description", "Part", "VARCHAR"),
    ("quantity", "Quantity", "INTEGER"),
    ("part_cost", "Part Cost", "DOUBLE"),
    ("part_sale", "Part Sale", "DOUBLE"),
]

MARKER = "CASE WHEN element_type = 'text' THEN nullif(regexp_extract(element_content, '^RO ([0-9]+)', 1), '') END"


def printed(text_expr: str, sql_type: str) -> str:
    """Build a SQL expression that parses document text as `sql_type`."""
    if sql_type == "VARCHAR":
        return text_expr
    pattern = "^-?[0-9]+$" if sql_type == "INTEGER" else "^-?[0-9]+([.][0-9]+)?$"
    return f"try_cast(regexp_extract(regexp_replace({text_expr}, '[$,]', '', 'g'), '{pattern}') AS {sql_type})"


def first_values_sql(fields: list[tuple[str, str, str]]) -> str:
    """Build aggregate expressions that extract each field from the first text line with its label."""

    def build_value_sql(label: str) -> str:
        return f"trim(arg_min(line[{len(label) + 2}:], n) FILTER (starts_with(line, '{label}:')), ' ')"

    return ", ".join(
        f'{printed(build_value_sql(label), sql_type)} AS "{name}"'
        for name, label, sql_type in fields
    )


def text_elements_sql(files: str) -> str:
    """Build a query that parses the UTF-8 files in the `files` relation into elements."""
    return rf"""
        SELECT path, row_number() OVER (PARTITION BY path ORDER BY page_number, n) - 1 AS element_id,
               CASE WHEN regexp_full_match(line, 'Page [0-9]+') THEN 'page_footer' ELSE 'text' END
                   AS element_type,
               line AS element_content, page_number - 1 AS page_id
        FROM (SELECT path, page_number, unnest(lines) AS line, generate_subscripts(lines, 1) AS n
              FROM (SELECT path, generate_subscripts(pages, 1) AS page_number,
                           regexp_split_to_array(unnest(pages), '\r?\n') AS lines
                    FROM (SELECT path, string_split(try(decode(content)), chr(12)) AS pages FROM {files})))
        WHERE regexp_matches(line, '[^ \t]')"""


def text_lines_sql(records: str) -> str:
    """Build a query with one row per text line of each order in `records`, tagged with its service line and part."""
    return f"""
        SELECT *, (count(*) FILTER (starts_with(line, 'Part:'))
                   OVER (PARTITION BY path, ro_number, line_position ORDER BY n))::INTEGER AS part_position,
               try_cast(first(line[2:]) OVER (PARTITION BY path, ro_number, line_position ORDER BY n)
                        AS INTEGER) AS line_number
        FROM (SELECT *, (count(*) FILTER (regexp_full_match(line, '#[0-9]+'))
                         OVER (PARTITION BY path, ro_number ORDER BY n))::INTEGER AS line_position
              FROM (SELECT path, ro_number, unnest(lines) AS line, generate_subscripts(lines, 1) AS n
                    FROM (SELECT path, ro_number, string_split(ro_content, chr(10)) AS lines FROM {records})))"""


def order_fields_sql(records: str) -> str:
    has_known_label = " OR ".join(
        f"starts_with(line, '{label}:')" for _, label, _ in ORDER_FIELDS
    )
    return f"""
        SELECT path, ro_number, {first_values_sql(ORDER_FIELDS)}, NOT bool_or({has_known_label} OR line_position > 0) AS failed
        FROM ({text_lines_sql(records)}) GROUP BY path, ro_number"""


def line_fields_sql(records: str) -> str:
    return f"""
        SELECT path, ro_number, line_position, line_number, {first_values_sql(LINE_FIELDS)}
        FROM ({text_lines_sql(records)}) WHERE line_position > 0 GROUP BY 1, 2, 3, 4"""


def part_fields_sql(records: str) -> str:
    return f"""
        SELECT path, ro_number, line_position, part_position, line_number, {first_values_sql(PART_FIELDS)}
        FROM ({text_lines_sql(records)}) WHERE line_position > 0 AND part_position > 0 GROUP BY 1, 2, 3, 4, 5"""


PARSE_TEXT_DOCUMENTS = f"""
    WITH files AS (FROM source_files WHERE octet_length(content) > 0 AND content[1:5] <> '%PDF-'::BLOB)
    SELECT path, element_id, element_type, element_content, page_id, element_id IS NULL AS failed
    FROM files LEFT JOIN ({text_elements_sql("files")}) USING (path)"""

STORED_ELEMENTS = """
    SELECT path, position, (item ->> 'id')::BIGINT AS element_id, item ->> 'type' AS element_type,
           item ->> 'content' AS element_content, (item ->> '$.bbox[0].page_id')::BIGINT AS page_id
    FROM (SELECT path, unnest(items) AS item, generate_subscripts(items, 1) AS position
          FROM (SELECT path, json_extract(try_cast(parsed AS JSON), '$.document.elements[*]') AS items
                FROM parsed_documents))"""

READING_ORDER_WINDOW = "(PARTITION BY path ORDER BY element_id NULLS FIRST, position)"

ASSIGNED_ELEMENTS = f"""
    SELECT *, last_value({MARKER} IGNORE NULLS) OVER {READING_ORDER_WINDOW} AS ro_number FROM ({STORED_ELEMENTS})"""

EXPLODE_ELEMENTS = f"SELECT * EXCLUDE (position) FROM ({STORED_ELEMENTS})"

CHANGE_RECORD_BOUNDARY = f"""
    WITH both_rules AS (
        SELECT *, last_value(CASE WHEN element_type = 'text' THEN
                      nullif(regexp_extract(element_content, '(?i)^ *r[o0][ #:]+([0-9]+)', 1), '') END
                      IGNORE NULLS) OVER {READING_ORDER_WINDOW} AS new_number
        FROM ({ASSIGNED_ELEMENTS}) QUALIFY element_type <> 'page_footer'),
    members AS (
        SELECT path, ro_number AS old_number, new_number, unnest(list_distinct([ro_number, new_number])) AS number
        FROM both_rules)
    SELECT path, number AS ro_number, count(*) FILTER (old_number = number) AS old_elements,
           count(*) FILTER (new_number = number) AS new_elements,
           CASE WHEN old_elements = 0 THEN 'added'
                WHEN bool_and(old_number IS NOT DISTINCT FROM new_number) THEN 'unchanged'
                ELSE 'changed' END AS status
    FROM members GROUP BY path, number"""

CELLS = """[nullif(trim(replace(replace(replace(cell, '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), ' '), '')
            FOR cell IN regexp_extract_all(table_row, '(?s)<td>(.*?)</td>', 1)]"""
CELL_VALUES = ", ".join(
    printed(f"cells[{index}]", sql_type) + f" AS {name}"
    for index, (name, _, sql_type) in enumerate(PART_FIELDS, 1)
)

EXTRACT_CARRIED_TABLES = f"""
    WITH numbered AS (
        SELECT *, last_value(CASE WHEN regexp_full_match(element_content, '#[0-9]+') THEN element_content[2:] END
                             IGNORE NULLS)
                  OVER (PARTITION BY path, ro_number ORDER BY element_id NULLS FIRST, position) AS heading,
               regexp_extract_all(element_content, '(?s)<tr>(.*?)</tr>', 1) AS table_rows
        FROM ({ASSIGNED_ELEMENTS}) WHERE ro_number IS NOT NULL AND element_type <> 'page_footer'),
    celled AS (
        SELECT *, {CELLS} AS cells
        FROM (SELECT path, ro_number, element_id, position, heading, page_id,
                     unnest(table_rows) AS table_row, generate_subscripts(table_rows, 1) AS n
              FROM numbered WHERE element_type = 'table'))
    SELECT path, ro_number,
           (row_number() OVER (PARTITION BY path, ro_number ORDER BY element_id NULLS FIRST, position, n))::INTEGER
               AS row_position,
           try_cast(heading AS INTEGER) AS line_number, page_id, {CELL_VALUES}
    FROM celled WHERE len(cells) = 5"""

FILLED_ARCHIVE = f"""
    SELECT *, last_value(marker IGNORE NULLS) OVER (PARTITION BY path ORDER BY element_id) AS ro_number
    FROM (SELECT DISTINCT *, {MARKER} AS marker FROM layout_elements)"""

DETECT_RECORD_MARKERS = f"""
    SELECT path, element_id, page_id, ro_number,
           row_number() OVER (PARTITION BY path, ro_number ORDER BY element_id) AS occurrence
    FROM ({FILLED_ARCHIVE}) WHERE marker IS NOT NULL"""

FORWARD_FILL = (
    f"SELECT path, element_id, element_type, marker, ro_number FROM ({FILLED_ARCHIVE})"
)

DROP_PREAMBLE = f"{FORWARD_FILL} WHERE ro_number IS NOT NULL"

DROP_FOOTERS = (
    "SELECT * EXCLUDE (coord) FROM layout_elements WHERE element_type <> 'page_footer'"
)

ASSEMBLE_RECORD_TEXT = f"""
    SELECT path, ro_number, string_agg(element_content, chr(10) ORDER BY element_id) AS ro_content,
           count(*) AS num_elements, min(page_id) AS first_page, max(page_id) AS last_page
    FROM ({FILLED_ARCHIVE}) WHERE ro_number IS NOT NULL AND element_type <> 'page_footer' GROUP BY ALL"""

EXTRACT_FIELDS = order_fields_sql("record_texts")

EXTRACT_SERVICE_LINES = line_fields_sql("record_texts")

EXTRACT_PARTS = part_fields_sql("record_texts")

EXTRACT_NESTED = f"""
    SELECT path, ro_number, line_position, part_position, line.line_number, op_code, line_subtotal,
           part_number, part_description, quantity, part_cost, part_sale
    FROM record_texts
    LEFT JOIN ({EXTRACT_SERVICE_LINES}) line USING (path, ro_number)
    LEFT JOIN ({EXTRACT_PARTS}) USING (path, ro_number, line_position)"""
