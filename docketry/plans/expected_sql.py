"""DuckDB reference queries that define the expected output of the batch jobs in tests."""

from docketry.operators.expected_sql import (
    ASSIGNED_ELEMENTS,
    CELL_VALUES,
    CELLS,
    LINE_FIELDS,
    ORDER_FIELDS,
    PART_FIELDS,
    first_values_sql,
    line_fields_sql,
    order_fields_sql,
    part_fields_sql,
    text_elements_sql,
    text_lines_sql,
)

DECIMAL_PATTERN = "-?[0-9]+([.][0-9]+)?"


def unwrap_value(node: str, name: str, sql_type: str) -> str:
    """Build SQL that unwraps a payload value and casts it to `sql_type`, yielding null if it is invalid."""
    text = f"({node} ->> '$.{name}.value')"
    json_type = f"json_type({node}, '$.{name}.value')"
    if sql_type == "VARCHAR":
        return text
    is_number = f"{json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match({text}, '{DECIMAL_PATTERN}')"
    if sql_type != "INTEGER":
        return f"CASE WHEN {is_number} THEN try_cast({text} AS {sql_type}) END"
    number = unwrap_value(node, name, "DOUBLE")
    return f"CASE WHEN {number} % 1 = 0 THEN try_cast({number} AS INTEGER) END"


PARSED_CALLS = """
    SELECT *, try_cast(extracted AS JSON) AS payload, payload ->> 'error_message' AS message,
           payload -> 'response' AS response, payload IS NOT NULL AND message IS NULL AS succeeded,
           json_extract(response, '$.service_lines[*]') AS lines
    FROM extraction_results"""

ORDER_COLUMNS = ", ".join(
    f"{unwrap_value('response', name, sql_type)} AS {'vehicle_year' if name == 'year' else name}"
    for name, _, sql_type in ORDER_FIELDS
)
LINE_COLUMNS = ", ".join(
    f"{unwrap_value('line', name, sql_type)} AS {name}"
    for name, _, sql_type in [("line_number", "", "INTEGER"), *LINE_FIELDS]
)
PART_COLUMNS = ", ".join(
    f"{unwrap_value('part', 'description' if name == 'part_description' else name, sql_type)} AS {name}"
    for name, _, sql_type in PART_FIELDS
)

REPAIR_ORDERS = f"""
    SELECT ro_number, {ORDER_COLUMNS}, path AS source_file FROM ({PARSED_CALLS}) WHERE succeeded OR extracted IS NULL"""

EXTRACTED_LINES = (
    f"SELECT ro_number, unnest(lines) AS line FROM ({PARSED_CALLS}) WHERE succeeded"
)

SERVICE_LINES = f"SELECT ro_number, {LINE_COLUMNS} FROM ({EXTRACTED_LINES})"

PARTS_DETAIL = f"""
    SELECT ro_number, line_number, op_code, technician, {PART_COLUMNS}
    FROM (SELECT ro_number, {LINE_COLUMNS}, unnest(json_extract(line, '$.parts[*]')) AS part FROM ({EXTRACTED_LINES}))"""

DROP_FAILED_EXTRACTIONS = f"""
    SELECT call_id, path, ro_number,
           CASE WHEN NOT json_valid(extracted) THEN 'invalid' WHEN message IS NULL THEN 'kept' ELSE 'error' END
               AS status,
           message AS error_message
    FROM ({PARSED_CALLS})"""

CHUNK_RECORDS = f"""
    SELECT path, ro_number,
           string_agg(element_content, chr(10) ORDER BY element_id NULLS FIRST, position) AS ro_content
    FROM ({ASSIGNED_ELEMENTS}) WHERE element_type <> 'page_footer' AND ro_number IS NOT NULL GROUP BY ALL"""

PARSED_DOCUMENTS_TO_TABLES = f"""
    WITH records AS MATERIALIZED ({CHUNK_RECORDS}),
    totals AS (
        SELECT path, ro_number, count(*) AS lines, sum(line_subtotal::DECIMAL(38, 9))::DOUBLE AS total
        FROM ({line_fields_sql("records")}) GROUP BY ALL)
    SELECT header.* EXCLUDE (path, failed) RENAME ("year" AS vehicle_year), path AS source_file,
           coalesce(lines, 0) AS num_lines, total AS sum_line_subtotal
    FROM ({order_fields_sql("records")}) header LEFT JOIN totals USING (path, ro_number) WHERE NOT failed"""

PARSED_DOCUMENTS_TO_PARTS = f"""
    WITH records AS MATERIALIZED ({CHUNK_RECORDS}),
    table_rows AS (
        SELECT path, ro_number, line_position,
               unnest(regexp_extract_all(string_agg(line, chr(10) ORDER BY n), '(?s)<tr>(.*?)</tr>', 1)) AS table_row
        FROM ({text_lines_sql("records")}) GROUP BY 1, 2, 3),
    parts AS (
        SELECT path, ro_number, line_position, {CELL_VALUES}
        FROM (SELECT *, {CELLS} AS cells FROM table_rows) WHERE len(cells) = 5
        UNION ALL SELECT * EXCLUDE (part_position, line_number) FROM ({part_fields_sql("records")}))
    SELECT path AS source_file, ro_number, line_number, op_code, technician,
           part_number, part_description, quantity, part_cost, part_sale
    FROM parts JOIN ({line_fields_sql("records")}) USING (path, ro_number, line_position)"""

VISIT_FIELDS = [("opened", "Opened", "VARCHAR"), ("tag", "Tag", "VARCHAR")]
BOOKING_FIELDS = [
    ("op_code", "Op Code", "VARCHAR"),
    ("technician", "Technician", "VARCHAR"),
    ("bay", "Bay", "INTEGER"),
]

CHANGE_EXTRACTION_SCHEMA = f"""
    WITH lines AS MATERIALIZED ({text_lines_sql("record_texts")})
    SELECT path, ro_number, line_position, opened, tag, op_code, technician, bay
    FROM (SELECT path, ro_number, {first_values_sql(VISIT_FIELDS)} FROM lines GROUP BY 1, 2)
    JOIN (SELECT path, ro_number, line_position, {first_values_sql(BOOKING_FIELDS)} FROM lines GROUP BY 1, 2, 3)
    USING (path, ro_number) WHERE line_position > 0"""

INVOICE_FIELDS = [
    ("supplier", "Supplier", "VARCHAR"),
    ("invoice_date", "Invoice Date", "VARCHAR"),
    ("invoice_total", "Invoice Total", "DOUBLE"),
]
ITEM_FIELDS = [
    ("description", "Item", "VARCHAR"),
    ("sku", "SKU", "VARCHAR"),
    ("quantity", "Quantity", "INTEGER"),
    ("amount", "Amount", "DOUBLE"),
]

INVOICE_LINES = f"""
    SELECT path, element_id AS n, element_content AS line,
           last_value(nullif(regexp_extract(line, '^INVOICE ([A-Z][A-Z]-[0-9]+)', 1), '') IGNORE NULLS)
           OVER (PARTITION BY path ORDER BY element_id) AS invoice_number
    FROM ({text_elements_sql("invoice_files")}) QUALIFY invoice_number IS NOT NULL"""

INVOICES_TO_TABLES = f"""
    WITH lines AS (
        SELECT *, (count(*) FILTER (starts_with(line, 'Item:'))
                   OVER (PARTITION BY path, invoice_number ORDER BY n))::INTEGER AS item_position
        FROM ({INVOICE_LINES}))
    SELECT path, invoice_number, item_position, supplier, invoice_date, invoice_total,
           description, sku, quantity, amount
    FROM (SELECT path, invoice_number, {first_values_sql(INVOICE_FIELDS)} FROM lines GROUP BY 1, 2)
    LEFT JOIN (SELECT path, invoice_number, item_position, {first_values_sql(ITEM_FIELDS)}
               FROM lines WHERE item_position > 0 GROUP BY 1, 2, 3) USING (path, invoice_number)"""

PARSE_WITH_BACKEND = """
    SELECT path, CASE WHEN text IS NULL THEN 'unsupported file' END AS error_message,
           coalesce(len([page FOR page IN string_split(text, chr(12)) IF page <> '']), 0) AS num_elements,
           coalesce(length(replace(text, chr(12), '')), 0) AS num_chars,
           CASE WHEN text IS NOT NULL THEN '2.0' END AS version
    FROM (SELECT path, CASE WHEN content[1:5] <> '%PDF-'::BLOB THEN try(decode(content)) END AS text
          FROM source_files WHERE octet_length(content) > 0)"""

EXTRACT_WITH_BACKEND = """
    SELECT path, ro_number,
           CASE WHEN length(ro_content) > 4000 THEN 'input too long'
                WHEN contains(ro_content, '[unreadable]') THEN 'unreadable' END AS error_message,
           CASE WHEN error_message IS NULL THEN len(regexp_extract_all(ro_content, '(?m)^#[0-9]+$')) END
               AS num_lines,
           CASE WHEN error_message IS NULL THEN
               replace(regexp_extract_all(ro_content, '[$]([0-9][0-9,]*[.][0-9][0-9])', 1)[-1], ',', '')::DOUBLE
           END AS total_due
    FROM record_texts"""

PARSE_WITH_FILE_OPTIONS = f"""
    SELECT * REPLACE (if(version IS NOT NULL AND path LIKE '%.txt', '2.1', version) AS version)
    FROM ({PARSE_WITH_BACKEND})"""

EXTRACT_WITH_FALLBACK = f"""
    SELECT path, ro_number, failed AS used_fallback, if(failed, error_message, NULL) AS error_message,
           if(failed, num_lines, len(regexp_extract_all(ro_content, '(?m)^#[0-9]+$'))) AS num_lines,
           if(failed, skimmed.total_due, ruled.total_due) AS total_due
    FROM record_texts
    JOIN ({order_fields_sql("record_texts")}) ruled USING (path, ro_number)
    JOIN ({EXTRACT_WITH_BACKEND}) skimmed USING (path, ro_number)"""
