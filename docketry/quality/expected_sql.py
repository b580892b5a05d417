"""DuckDB reference queries that give the expected results of the quality checks in tests."""

from docketry.operators.expected_sql import (
    ASSIGNED_ELEMENTS,
    FILLED_ARCHIVE,
    LINE_FIELDS,
    ORDER_FIELDS,
    PART_FIELDS,
    first_values_sql,
    text_lines_sql,
)
from docketry.plans.expected_sql import (
    PARSED_CALLS,
    INVOICE_FIELDS,
    INVOICE_LINES,
    ITEM_FIELDS,
    DECIMAL_PATTERN,
    unwrap_value,
)
from docketry.reports.expected_sql import DISTINCT_LINES, LINE_VALUE, exact, total

ORDER_EXPECTATIONS = f"""
    SELECT expectation, count(*) FILTER (met) AS passed, count(*) FILTER (NOT met) AS failed,
           count(*) FILTER (met IS NULL) AS skipped
    FROM (SELECT total_charges IS NOT NULL AS charges_present,
                 CASE WHEN vin <> '' THEN length(vin) = 17 END AS vin_length,
                 vehicle_year BETWEEN 1900 AND 2100 AS year_range,
                 miles_out >= miles_in AS miles_order,
                 abs({exact("total_labor")} + {exact("total_parts")} + {exact("total_misc")}
                     - {exact("total_charges")}) <= 1 AS charges_add_up,
                 abs({exact("total_charges")} - {exact("total_discounts")} + {exact("sales_tax")}
                     - {exact("total_due")}) <= 1 AS due_adds_up
          FROM ro_headers)
    UNPIVOT INCLUDE NULLS (met FOR expectation IN (COLUMNS(*))) GROUP BY ALL"""

LINE_EXPECTATIONS = f"""
    SELECT ro_number, line_number, op_code, expectation
    FROM (SELECT ro_number, line_number, op_code, coalesce(line_number, 0) < 1 AS line_numbered,
                 coalesce(pay_type, '') NOT IN ('CUST', 'INTR', 'WARR') AS pay_type_known,
                 labor_hours < 0 OR labor_hours > 24 AS hours_range,
                 abs({exact("labor_subtotal")} + {exact("parts_total")} + {exact("misc_charges")}
                     - {exact("labor_discount")} - {exact("line_subtotal")}) > 1 AS subtotal_adds_up
          FROM ro_lines)
    UNPIVOT (fails FOR expectation IN (line_numbered, pay_type_known, hours_range, subtotal_adds_up))
    WHERE fails"""

RECONCILE_TOTALS = f"""
    SELECT ro_number, total_charges AS header_charges, round(billed, 2)::DOUBLE AS sum_line_subtotal,
           round({exact("total_charges")} - billed, 2)::DOUBLE AS delta
    FROM (SELECT ro_number, total_charges, {LINE_VALUE} AS billed
          FROM ro_headers JOIN ro_lines USING (ro_number) GROUP BY ALL)
    WHERE abs({exact("coalesce(total_charges, 0)")} - billed) > 1 ORDER BY abs(delta) DESC NULLS LAST"""

RECONCILE_LINE_PARTS = f"""
    SELECT ro_number, line_number, coalesce(lines, 0) AS num_lines, coalesce(parts, 0) AS num_parts,
           coalesce(stated, 0)::DOUBLE AS stated_total, coalesce(listed, 0)::DOUBLE AS listed_total,
           (coalesce(stated, 0) - coalesce(listed, 0))::DOUBLE AS delta
    FROM (SELECT ro_number, line_number, count(*) AS lines, {total("parts_total")} AS stated
          FROM ro_lines GROUP BY ALL)
    FULL JOIN (SELECT ro_number, line_number, count(*) AS parts, {total("part_sale")} AS listed
               FROM ro_parts GROUP BY ALL) USING (ro_number, line_number)
    WHERE line_number IS NOT NULL AND abs(coalesce(stated, 0) - coalesce(listed, 0)) > 1"""

RELATIONSHIP_AUDIT = """
    FROM (
        SELECT ro_number,
               (SELECT count(*) FROM ro_headers h WHERE h.ro_number = n.ro_number) AS num_headers,
               (SELECT count(*) FROM ro_lines l WHERE l.ro_number = n.ro_number) AS num_lines,
               (SELECT count(*) FROM ro_parts p WHERE p.ro_number = n.ro_number) AS num_parts,
               (SELECT count(line_number)
                FROM (SELECT ro_number, line_number FROM ro_lines GROUP BY ALL HAVING count(*) > 1) r
                WHERE r.ro_number = n.ro_number) AS repeated_line_numbers,
               (SELECT count(*) FROM (FROM ro_parts ANTI JOIN ro_lines USING (ro_number, line_number)) o
                WHERE o.ro_number = n.ro_number) AS orphan_parts
        FROM (SELECT ro_number FROM ro_headers UNION SELECT ro_number FROM ro_lines
              UNION SELECT ro_number FROM ro_parts) n)
    WHERE num_headers <> 1 OR repeated_line_numbers > 0 OR orphan_parts > 0"""

CARRIED_OVER_TOTALS = f"""
    SELECT source_file, ro_number, lag(ro_number) OVER in_file AS previous_ro_number, total_charges,
           coalesce(billed, 0)::DOUBLE AS own_line_total
    FROM ro_headers
    LEFT JOIN (SELECT ro_number, {LINE_VALUE} AS billed FROM {DISTINCT_LINES} GROUP BY ALL) USING (ro_number)
    WINDOW in_file AS (PARTITION BY source_file ORDER BY length(ro_number), ro_number)
    QUALIFY total_charges = lag(total_charges) OVER in_file AND total_due = lag(total_due) OVER in_file
        AND total_charges <> 0 AND abs({exact("total_charges")} - coalesce(billed, 0)) > 1"""

DUPLICATE_UPLOADS = """
    SELECT path, first(path) OVER (PARTITION BY content ORDER BY modified_at, path) AS original_path,
           count(*) OVER (PARTITION BY content) AS num_copies, octet_length(content) AS size_bytes
    FROM source_files WHERE octet_length(content) > 0 QUALIFY path <> original_path"""

DUPLICATE_ORDER_NUMBERS = """
    SELECT ro_number, count(*) AS num_files, min(source_file) AS first_file, max(source_file) AS last_file,
           any_value(versions) AS num_versions, min(total_due) AS min_total_due, max(total_due) AS max_total_due
    FROM ro_headers
    JOIN (SELECT ro_number, count(*) AS versions
          FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM ro_headers) GROUP BY ALL) USING (ro_number)
    GROUP BY ro_number HAVING count(*) > 1"""

ORDER_NUMBER_GAPS = """
    SELECT number + 1 AS gap_start, lead(number) OVER (ORDER BY number) - 1 AS gap_end,
           gap_end - number AS num_missing
    FROM (SELECT DISTINCT ro_number::BIGINT AS number FROM ro_headers
          WHERE regexp_full_match(ro_number, '[0-9]{1,18}'))
    QUALIFY num_missing > 0"""

REVIEW_SAMPLE = """
    SELECT service_advisor,
           (row_number() OVER (PARTITION BY service_advisor
                               ORDER BY sha256(source_file || '|' || ro_number), source_file))::INTEGER AS sample_rank,
           source_file, ro_number, total_due, count(*) OVER (PARTITION BY service_advisor) AS group_size
    FROM ro_headers QUALIFY sample_rank <= 5"""

LOW_CONFIDENCE_PAGES = """
    SELECT path, page_id, count(*) AS num_scored, count(*) FILTER (confidence < 0.8) AS num_low,
           avg(confidence) AS mean_confidence
    FROM (SELECT DISTINCT * FROM layout_elements) WHERE page_id IS NOT NULL AND confidence IS NOT NULL
    GROUP BY ALL HAVING num_low > num_scored / 2"""

MISSING_PAGES = """
    SELECT path, element_id, page_id, lag(printed) OVER in_file AS printed_before, printed AS printed_after,
           printed - printed_before - (page_id - lag(page_id) OVER in_file) AS num_missing
    FROM (SELECT DISTINCT path, element_id, page_id, element_content[6:]::BIGINT AS printed FROM layout_elements
          WHERE element_type = 'page_footer' AND page_id IS NOT NULL
            AND regexp_full_match(element_content, 'Page [0-9]{1,18}'))
    WINDOW in_file AS (PARTITION BY path ORDER BY element_id) QUALIFY num_missing > 0"""

MISSED_RECORD_MARKERS = rf"""
    SELECT path, element_id, element_type,
           regexp_extract(chr(10) || element_content, '(?i)\n *r[o0][ #:]+([0-9]+)', 1) AS suspected_number,
           ro_number AS absorbed_by
    FROM ({FILLED_ARCHIVE})
    WHERE marker IS NULL AND suspected_number <> '' AND suspected_number IS DISTINCT FROM ro_number"""

DROPPED_CONTENT_AUDIT = f"""
    SELECT path,
           CASE WHEN count(position) = 0 THEN 'no_elements' WHEN count(ro_number) = 0 THEN 'no_marker'
                ELSE 'ok' END AS status,
           count(position) AS num_elements, count(DISTINCT ro_number) AS num_records,
           count(position) - count(ro_number) AS num_preamble,
           count(ro_number) FILTER (element_type IS NULL) AS num_untyped,
           count(ro_number) FILTER (element_type = 'page_footer') AS num_footers,
           count(ro_number) FILTER (element_type <> 'page_footer') AS num_kept
    FROM parsed_documents LEFT JOIN ({ASSIGNED_ELEMENTS}) USING (path) GROUP BY path"""

RECORD_SIZE_CHECK = """
    SELECT [1::BIGINT << bits FOR bits IN range(8, 33) IF 1::BIGINT << bits >= size][1] AS size_limit,
           count(*) AS num_records, sum(size)::BIGINT AS total_chars, max(size) AS max_chars,
           sum(count(*)) OVER (ORDER BY max(size)) / sum(count(*)) OVER () AS share_within
    FROM (SELECT length(ro_content) AS size FROM record_texts) GROUP BY 1"""

DISTINCT_CALLS = f"(SELECT DISTINCT ON (call_id) * FROM ({PARSED_CALLS}))"

EXTRACTION_RETRY_QUEUE = f"""
    SELECT path, ro_number, count(*) AS attempts, min(extracted_at) AS first_attempt_at,
           max(extracted_at) AS last_attempt_at, last(message ORDER BY extracted_at, call_id) AS last_error
    FROM {DISTINCT_CALLS} GROUP BY ALL HAVING NOT bool_or(succeeded)"""

MARKER_NUMBER_MISMATCHES = f"""
    SELECT call_id, path, ro_number, response ->> '$.ro_number.value' AS extracted_number,
           CASE WHEN NOT regexp_matches(coalesce(extracted_number, ''), '[0-9]') THEN 'missing'
                WHEN ltrim(regexp_replace(extracted_number, '[^0-9]', '', 'g'), '0')
                   = ltrim(regexp_replace(ro_number, '[^0-9]', '', 'g'), '0') THEN 'format'
                ELSE 'different' END AS kind
    FROM {DISTINCT_CALLS} WHERE succeeded AND extracted_number IS DISTINCT FROM ro_number"""

EXTRACTED_VALUES = ", ".join(
    f"['{name}', ({unwrap_value('response', name, 'VARCHAR' if sql_type == 'VARCHAR' else 'DOUBLE')})::VARCHAR]"
    for name, _, sql_type in ORDER_FIELDS
)

EXTRACTION_AGREEMENT = f"""
    SELECT field_name, count(*) FILTER (calls > 1) AS num_records, count(*) FILTER (readings > 1) AS num_disagreeing,
           num_disagreeing / nullif(num_records, 0) AS disagreement_rate
    FROM (SELECT path, ro_number, reading[1] AS field_name, count(*) AS calls, count(DISTINCT reading) AS readings
          FROM (SELECT path, ro_number, unnest([{EXTRACTED_VALUES}]) AS reading FROM {DISTINCT_CALLS} WHERE succeeded)
          GROUP BY ALL)
    GROUP BY field_name"""

PAYLOAD_OBJECTS = f"""
    WITH orders AS MATERIALIZED (FROM {DISTINCT_CALLS} WHERE succeeded AND json_type(response) = 'OBJECT'),
    lines AS (
        SELECT call_id, extracted_at, generate_subscripts(lines, 1)::INTEGER AS line_position, unnest(lines) AS node
        FROM orders)
    SELECT 'order' AS level, call_id, extracted_at, response AS node FROM orders
    UNION ALL BY NAME SELECT 'line' AS level, * FROM lines
    UNION ALL BY NAME
    SELECT 'part' AS level, call_id, extracted_at, line_position,
           generate_subscripts(parts, 1)::INTEGER AS part_position, unnest(parts) AS node
    FROM (SELECT * EXCLUDE (node), json_extract(node, '$.parts[*]') AS parts FROM lines)"""

PAYLOAD_MEMBERS = f"""
    SELECT * EXCLUDE (node), node -> field_name AS wrapper, wrapper ->> '$.value' AS text
    FROM (SELECT *, unnest(json_keys(node)) AS field_name
          FROM (SELECT *, count(*) OVER (PARTITION BY level) AS num_objects FROM ({PAYLOAD_OBJECTS})))"""

PAYLOAD_FIELD_PROFILE = f"""
    SELECT level, field_name, any_value(num_objects) - count(*) AS num_absent,
           count(*) FILTER (json_type(wrapper) IS DISTINCT FROM 'OBJECT') AS num_unwrapped,
           count(*) FILTER (json_type(wrapper) = 'OBJECT' AND text IS NULL) AS num_null,
           count(*) FILTER (text = '') AS num_blank, count(*) FILTER (text <> '') AS num_filled,
           min(extracted_at) AS first_seen
    FROM ({PAYLOAD_MEMBERS}) WHERE field_name NOT IN ('service_lines', 'parts') GROUP BY ALL"""

DECLARED_TYPES = ", ".join(
    f"('{level}', '{name}', '{sql_type}')"
    for level, fields in {
        "order": ORDER_FIELDS,
        "line": LINE_FIELDS,
        "part": PART_FIELDS,
    }.items()
    for name, _, sql_type in fields
)

VALIDATE_PAYLOAD_TYPES = f"""
    SELECT call_id, line_position, part_position, field_name,
           CASE WHEN json_type(wrapper, '$.value') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND NOT regexp_full_match(text, '{DECIMAL_PATTERN}') THEN 'not_a_number'
                WHEN kind = 'INTEGER' AND try_cast(text AS DOUBLE) % 1 <> 0 THEN 'fraction'
                WHEN kind = 'INTEGER' AND try_cast(text AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647
                THEN 'overflow' END AS reason
    FROM ({PAYLOAD_MEMBERS})
    JOIN (VALUES ('line', 'line_number', 'INTEGER'), {DECLARED_TYPES}) declared (level, field_name, kind)
    USING (level, field_name)
    WHERE kind <> 'VARCHAR' AND text IS NOT NULL AND reason IS NOT NULL"""

VOTES = " UNION ALL BY NAME ".join(
    f"SELECT *, '{name}' AS field_name, {unwrap_value('response', name, sql_type)}"
    + (" AS text_value" if sql_type == "VARCHAR" else "::DOUBLE AS number_value")
    + " FROM readings"
    for name, _, sql_type in ORDER_FIELDS
)

CONSENSUS_READINGS = f"""
    WITH readings AS MATERIALIZED (FROM {DISTINCT_CALLS} WHERE succeeded)
    SELECT path, ro_number, field_name, text_value, number_value, count(*) AS num_votes,
           (sum(count(*)) OVER question)::BIGINT AS num_readings
    FROM ({VOTES}) WHERE text_value <> '' OR number_value IS NOT NULL GROUP BY 1, 2, 3, 4, 5
    WINDOW question AS (PARTITION BY path, ro_number, field_name)
    QUALIFY count(*) OVER question > 1
        AND row_number() OVER (question ORDER BY count(*) DESC, max((extracted_at, call_id)) DESC) = 1"""

DECLARED_LABELS = [label for _, label, _ in (*ORDER_FIELDS, *LINE_FIELDS, *PART_FIELDS)]

UNDECLARED_LABELS = f"""
    SELECT label, count(DISTINCT (path, ro_number)) AS num_records,
           [name FOR name IN {DECLARED_LABELS} IF lower(name) = lower(trim(label, ' '))][1] AS resembles
    FROM (SELECT *, split_part(line, ':', 1) AS label FROM ({text_lines_sql("record_texts")}) WHERE contains(line, ':'))
    WHERE label <> '' AND label NOT IN {DECLARED_LABELS}
    GROUP BY label"""

COPY_LINES = f"""
    SELECT *, count(*) FILTER (starts_with(line, 'Item:'))
              OVER (PARTITION BY path, invoice_number, copy_position ORDER BY n) AS item
    FROM (SELECT path, invoice_number, n, line,
                 (count(*) FILTER (regexp_matches(line, '^INVOICE [A-Z]{{2}}-[0-9]+') AND line NOT ILIKE '%continued%')
                  OVER (PARTITION BY path, invoice_number ORDER BY n))::INTEGER AS copy_position
          FROM ({INVOICE_LINES}))
    WHERE copy_position > 0"""

COPIES = f"""
    SELECT path, invoice_number, copy_position, {first_values_sql(INVOICE_FIELDS)} FROM ({COPY_LINES}) GROUP BY 1, 2, 3"""

RECONCILE_INVOICES = f"""
    SELECT path AS source_file, invoice_number, copy_position, supplier, count(item) AS num_items,
           count(item) - count(amount) AS num_unpriced, invoice_total,
           coalesce({total("amount")}, 0)::DOUBLE AS items_total,
           ({exact("invoice_total")} - coalesce({total("amount")}, 0))::DOUBLE AS delta
    FROM ({COPIES})
    LEFT JOIN (SELECT path, invoice_number, copy_position, item, {first_values_sql(ITEM_FIELDS)}
               FROM ({COPY_LINES}) WHERE item > 0 GROUP BY 1, 2, 3, 4) USING (path, invoice_number, copy_position)
    GROUP BY 1, 2, 3, 4, 7 HAVING delta IS DISTINCT FROM 0"""

DUPLICATE_INVOICES = f"""
    SELECT invoice_number, max(supplier) AS supplier, count(*) AS num_copies, min(path) AS first_file,
           max(path) AS last_file, nullif(count(DISTINCT invoice_total), 0) = 1 AS totals_agree,
           ({total("invoice_total")} - {exact("max(invoice_total)")})::DOUBLE AS amount_at_risk
    FROM (SELECT *, list_distinct(list(sender) OVER (PARTITION BY invoice_number)) AS senders
          FROM (SELECT *, nullif(upper(supplier), '') AS sender FROM ({COPIES})))
    GROUP BY invoice_number, CASE WHEN len(senders) = 1 THEN senders[1] ELSE sender END HAVING num_copies > 1"""
