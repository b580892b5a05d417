"""DuckDB reference queries that give the expected table contents for tests."""

MATERIALIZE_TABLE = """
    SELECT op_code, count(*) AS num_lines, sum(line_subtotal::DECIMAL(38, 9))::DOUBLE AS total_value,
           'One row per operation code' AS table_comment
    FROM ro_lines GROUP BY op_code"""

SCAN_TABLE = "SELECT * FROM ro_headers"
