"""DuckDB reference queries that produce the expected report results for tests."""


def exact(amount: str) -> str:
    """Return SQL that casts a double to a decimal via its string representation."""
    return f"({amount})::VARCHAR::DECIMAL(30, 9)"


def total(amount: str, condition: str = "true") -> str:
    return f"sum({exact(amount)}) FILTER ({condition})"


DEDUPLICATED_HEADERS = "(FROM ro_headers QUALIFY source_file = max(source_file) OVER (PARTITION BY ro_number))"
DISTINCT_LINES = "(SELECT DISTINCT * FROM ro_lines)"
LINE_VALUE = total("line_subtotal")
CUSTOMER_VALUE = total("line_subtotal", "pay_type = 'CUST'")
INTERNAL_VALUE = total("line_subtotal", "pay_type = 'INTR'")
WARRANTY_VALUE = total("line_subtotal", "pay_type = 'WARR'")
OTHER_VALUE = total("line_subtotal", "coalesce(pay_type, '') NOT IN ('WARR', 'INTR')")

ALL_ORDERS = "SELECT * FROM ro_headers ORDER BY ro_number, source_file"

ORDER_SUMMARY = f"""
    SELECT ro_number, vehicle_year, make, model, service_advisor, total_charges, total_due FROM ({ALL_ORDERS})"""

LINES_BY_PAY_TYPE = "SELECT * FROM ro_lines WHERE pay_type = 'CUST'"

JOIN_ORDERS_LINES = "SELECT * FROM ro_headers JOIN ro_lines USING (ro_number)"

SERVICE_LINE_FACTS = f"""
    SELECT ro_number, line_number, pay_type, op_code, technician, labor_hours, line_subtotal,
           vehicle_year, make, model, service_advisor, coalesce(parts, 0) AS num_parts,
           coalesce(cost, 0)::DOUBLE AS parts_cost, coalesce(sale, 0)::DOUBLE AS parts_sale
    FROM {DISTINCT_LINES}
    LEFT JOIN {DEDUPLICATED_HEADERS} USING (ro_number)
    LEFT JOIN (SELECT ro_number, line_number, count(*) AS parts,
                      {total("part_cost")} AS cost, {total("part_sale")} AS sale
               FROM (SELECT DISTINCT * FROM ro_parts) GROUP BY ALL) USING (ro_number, line_number)"""

REVENUE_BY_ADVISOR = f"""
    SELECT service_advisor, count(DISTINCT ro_number) AS num_ros, round({LINE_VALUE}, 2)::DOUBLE AS customer_revenue
    FROM ({JOIN_ORDERS_LINES}) WHERE pay_type = 'CUST' GROUP BY ALL ORDER BY 3 DESC NULLS LAST"""

WORK_MIX_BY_PAY_TYPE = f"""
    SELECT pay_type, count(*) AS num_lines, count(DISTINCT ro_number) AS num_ros,
           round({LINE_VALUE}, 2)::DOUBLE AS total_value
    FROM ro_lines GROUP BY ALL ORDER BY 4 DESC NULLS LAST"""

REVENUE_ROLLUP = f"""
    SELECT (3 - bit_count(grouping(make, model, vehicle_year)))::INTEGER AS level, make, model, vehicle_year,
           count(*) AS num_ros, {total("total_charges")}::DOUBLE AS total_charges,
           {total("total_due")}::DOUBLE AS total_due
    FROM {DEDUPLICATED_HEADERS} GROUP BY ROLLUP (make, model, vehicle_year)"""

WARRANTY_SHARE_BY_MODEL = f"""
    SELECT make, model, vehicle_year, count(DISTINCT ro_number) AS num_ros,
           coalesce({CUSTOMER_VALUE}, 0)::DOUBLE AS customer_value,
           coalesce({INTERNAL_VALUE}, 0)::DOUBLE AS internal_value,
           coalesce({WARRANTY_VALUE}, 0)::DOUBLE AS warranty_value,
           warranty_value / nullif({LINE_VALUE}, 0) AS warranty_share
    FROM {DISTINCT_LINES} JOIN {DEDUPLICATED_HEADERS} USING (ro_number)
    WHERE pay_type IN ('CUST', 'INTR', 'WARR') GROUP BY make, model, vehicle_year"""

ZERO_DUE_WORK_VALUE = f"""
    SELECT ro_number, service_advisor, count(*) AS num_lines,
           coalesce({WARRANTY_VALUE}, 0)::DOUBLE AS warranty_value,
           coalesce({INTERNAL_VALUE}, 0)::DOUBLE AS internal_value,
           coalesce({OTHER_VALUE}, 0)::DOUBLE AS other_value, coalesce({LINE_VALUE}, 0)::DOUBLE AS work_value
    FROM {DISTINCT_LINES} JOIN {DEDUPLICATED_HEADERS} USING (ro_number) WHERE total_due = 0 GROUP BY ALL"""

TECHNICIAN_PRODUCTIVITY = f"""
    SELECT technician, count(*) AS num_operations, round({total("labor_hours")}, 1)::DOUBLE AS total_hours
    FROM ro_lines GROUP BY ALL HAVING technician IS NOT NULL ORDER BY 3 DESC NULLS LAST"""

LABOR_MARGIN_BY_OPERATION = f"""
    SELECT op_code, pay_type, count(*) AS num_lines, {total("labor_hours")}::DOUBLE AS total_hours,
           sum(net)::DOUBLE AS net_labor, (sum(net) - {total("labor_cost")})::DOUBLE AS margin,
           net_labor / nullif(total_hours, 0) AS effective_rate
    FROM (SELECT *, {exact("labor_subtotal")} - {exact("coalesce(labor_discount, 0)")} AS net FROM ro_lines)
    WHERE labor_hours + labor_subtotal + labor_cost IS NOT NULL GROUP BY op_code, pay_type"""

LABOR_HOURS_OUTLIERS = """
    SELECT ro_number, line_number, op_code, technician, labor_hours,
           quantile_disc(labor_hours, 0.5) OVER (PARTITION BY op_code) AS median_hours,
           count(*) OVER (PARTITION BY op_code) AS num_peers
    FROM ro_lines WHERE labor_hours > 0 AND op_code <> ''
    QUALIFY num_peers >= 10 AND labor_hours > 4 * median_hours"""

IDENTIFIED_PARTS = "SELECT * FROM ro_parts WHERE part_number IS NOT NULL"

TOP_PARTS = f"""
    SELECT part_number, part_description, sum(quantity)::BIGINT AS total_qty,
           round({total("part_sale")}, 2)::DOUBLE AS total_sale
    FROM ({IDENTIFIED_PARTS}) GROUP BY ALL ORDER BY 3 DESC NULLS LAST, 1, 2 NULLS FIRST LIMIT 20"""

PARTS_MARGIN = f"""
    SELECT part_number, count(*) AS num_uses, {total("part_cost")}::DOUBLE AS total_cost,
           {total("part_sale")}::DOUBLE AS total_sale,
           ({total("part_sale")} - {total("part_cost")})::DOUBLE AS margin,
           margin / nullif(total_sale, 0) AS margin_rate,
           count(*) FILTER (part_cost > 0 AND part_sale < part_cost) AS num_below_cost
    FROM ro_parts WHERE part_number <> '' AND part_cost + part_sale IS NOT NULL GROUP BY part_number"""

TOP_PARTS_PER_MODEL = f"""
    SELECT make, model,
           (row_number() OVER (PARTITION BY make, model ORDER BY sum(quantity) DESC, part_number))::INTEGER
               AS part_rank,
           part_number, sum(quantity)::BIGINT AS total_qty, count(DISTINCT ro_number) AS num_ros
    FROM ro_parts JOIN {DEDUPLICATED_HEADERS} USING (ro_number) WHERE quantity IS NOT NULL AND part_number <> ''
    GROUP BY make, model, part_number QUALIFY part_rank <= 5"""

VISITS = f"""(
    SELECT upper(trim(vin, ' ')) AS vin, ro_number, miles_in, total_due
    FROM {DEDUPLICATED_HEADERS} WHERE trim(vin, ' ') <> '' AND miles_in IS NOT NULL)"""

VEHICLE_SERVICE_HISTORY = f"""
    SELECT vin, ro_number, row_number() OVER visits AS visit_number, miles_in,
           miles_in::BIGINT - lag(miles_in) OVER visits AS miles_since_last,
           (sum({exact("coalesce(total_due, 0)")}) OVER visits)::DOUBLE AS running_due
    FROM {VISITS} WINDOW visits AS (PARTITION BY vin ORDER BY miles_in, ro_number)"""

REPEAT_REPAIRS = f"""
    SELECT vin, op_code, ro_number, lag(ro_number) OVER repairs AS previous_ro_number,
           miles_in::BIGINT - lag(miles_in) OVER repairs AS miles_between
    FROM {VISITS} JOIN (SELECT DISTINCT ro_number, op_code FROM ro_lines WHERE op_code <> '') USING (ro_number)
    WINDOW repairs AS (PARTITION BY vin, op_code ORDER BY miles_in, ro_number) QUALIFY miles_between <= 1000"""

VALUE_BY_OPERATION = f"""
    SELECT op_code, pay_type, round({LINE_VALUE}, 2)::DOUBLE AS total_value FROM ro_lines GROUP BY ALL"""

ORDERS_PER_FILE = "SELECT source_file, count(*) AS num_ros FROM ro_headers GROUP BY ALL"

ORDERS_PER_TECHNICIAN = """
    SELECT technician, count(*) AS num_lines, count(DISTINCT ro_number) AS num_ros FROM ro_lines GROUP BY ALL"""

ORDERS_OVER_A_WORKING_DAY = f"""
    SELECT ro_number, {total("labor_hours")}::DOUBLE AS total_hours FROM ro_lines GROUP BY ALL HAVING total_hours > 8"""

ORDERS_BY_AMOUNT_DUE = "SELECT ro_number, source_file, total_due FROM ro_headers ORDER BY 3 DESC NULLS LAST, 1, 2"

LARGEST_ORDERS = f"{ORDERS_BY_AMOUNT_DUE} LIMIT 20"

MALFORMED_VINS = """
    SELECT ro_number, source_file, vin FROM ro_headers
    WHERE length(vin) NOT IN (0, 17) OR regexp_matches(vin, '[^0-9A-Z]|[IOQ]')"""

ORDERS_PER_WORKSHOP = """
    SELECT regexp_extract('/' || source_file, '/(s[0-9]+)_', 1) AS workshop, count(*) AS num_ros
    FROM ro_headers GROUP BY ALL"""

LINE_STORIES = "SELECT ro_number, line_number, concat_ws(' / ', complaint, cause, correction) AS story FROM ro_lines"

LINE_PAYERS = """
    SELECT ro_number, line_number,
           CASE pay_type WHEN 'CUST' THEN if(line_subtotal = 0, 'nobody', 'customer')
                WHEN 'WARR' THEN 'manufacturer' WHEN 'INTR' THEN 'workshop' ELSE 'unknown' END AS payer
    FROM ro_lines"""

TOTALS_FOR_EXPORT = """
    SELECT ro_number, source_file, coalesce(total_charges, 0) AS total_charges,
           coalesce(total_discounts, 0) AS total_discounts, coalesce(sales_tax, 0) AS sales_tax,
           coalesce(total_due, 0) AS total_due
    FROM ro_headers"""

AMOUNTS_IN_WHOLE_DOLLARS = f"""
    SELECT ro_number, source_file, total_due, round({exact("total_due")})::DOUBLE AS dollars_due FROM ro_headers"""

ODOMETER_CHANGES = "SELECT ro_number, source_file, abs(miles_out::BIGINT - miles_in) AS miles_apart FROM ro_headers"

VEHICLES_AS_EXTRACTED = """
    SELECT call_id, response ->> '$.vin.value' AS vin, response ->> '$.make.value' AS make,
           response ->> '$.model.value' AS model
    FROM (SELECT call_id, try_cast(extracted AS JSON) -> 'response' AS response FROM extraction_results)"""

FIRST_OPERATIONS = """
    SELECT call_id, ro_number,
           try_cast(extracted AS JSON) ->> '$.response.service_lines[0].op_code.value' AS first_op_code
    FROM extraction_results"""

ELEMENT_TYPES_PER_FILE = """
    SELECT path, item ->> 'type' AS element_type, count(*) AS num_elements
    FROM (SELECT path, unnest(json_extract(try_cast(parsed AS JSON), '$.document.elements[*]')) AS item
          FROM parsed_documents)
    GROUP BY ALL"""

PRINTED_PAGE_COUNTS = """
    SELECT path, max(try_cast(element_content[6:] AS INTEGER)) AS last_printed_page FROM layout_elements
    WHERE element_type = 'page_footer' AND regexp_full_match(element_content, 'Page [0-9]+') GROUP BY ALL"""

ELEMENT_SIZES = """
    SELECT element_type, max(coord[3] - coord[1]) AS max_width, max(coord[4] - coord[2]) AS max_height
    FROM layout_elements GROUP BY ALL"""
