"""Brute-force DuckDB reference queries that produce the expected results for the mining job tests."""

LINK_VEHICLES = """
    WITH RECURSIVE visits AS (
        SELECT [ro_number, source_file] AS visit, nullif(upper(trim(vin, ' ')), '') AS vin,
               nullif(upper(trim(license_plate, ' ')), '') AS plate
        FROM ro_headers),
    marks AS (
        SELECT visit, 'vin ' || vin AS mark FROM visits
        UNION ALL
        SELECT visit, 'plate ' || plate FROM visits QUALIFY count(DISTINCT vin) OVER (PARTITION BY plate) <= 10),
    links AS MATERIALIZED (SELECT DISTINCT a.visit, b.visit AS other FROM marks a JOIN marks b USING (mark)),
    reached AS (
        SELECT visit, visit AS other FROM visits
        UNION SELECT reached.visit, links.other FROM reached JOIN links ON links.visit = reached.other)
    SELECT visit[1] AS ro_number, visit[2] AS source_file, min(other)[1] AS vehicle_ro_number,
           min(other)[2] AS vehicle_source_file, count(*) AS num_orders
    FROM reached GROUP BY visit"""

CLUSTER_TECHNICIAN_NAMES = """
    WITH RECURSIVE names AS (
        SELECT lower(trim(technician, ' ')) AS name, count(*) AS num_lines FROM ro_lines
        WHERE name <> '' GROUP BY name),
    shortened AS (
        SELECT name, place, left(name, place - 1) || substr(name, place + 1) AS rest
        FROM (SELECT name, unnest(range(1, length(name) + 1)) AS place FROM names)),
    edits AS (
        SELECT a.name, b.name AS other FROM shortened a JOIN shortened b USING (place, rest)
        UNION SELECT a.name, b.name FROM shortened a JOIN names b ON a.rest = b.name),
    links AS MATERIALIZED (FROM edits UNION SELECT other, name FROM edits),
    reached AS (
        SELECT name, name AS other FROM names
        UNION SELECT reached.name, links.other FROM reached JOIN links ON links.name = reached.other)
    SELECT own.name, own.num_lines, first(peer.name ORDER BY peer.num_lines DESC, peer.name) AS canonical_name,
           sum(peer.num_lines)::BIGINT AS cluster_lines
    FROM names own JOIN reached USING (name) JOIN names peer ON peer.name = reached.other GROUP BY ALL"""

FREQUENT_OPERATION_BUNDLES = """
    WITH RECURSIVE members AS MATERIALIZED (SELECT DISTINCT ro_number, op_code FROM ro_lines WHERE op_code <> ''),
    size AS MATERIALIZED (SELECT count(DISTINCT ro_number) AS n FROM members),
    held AS (
        SELECT ro_number, [op_code] AS codes FROM members
        UNION ALL
        SELECT ro_number, list_append(codes, op_code) FROM held JOIN members USING (ro_number)
        WHERE op_code > codes[-1]
        QUALIFY count(*) OVER (PARTITION BY codes, op_code) * 200 >= greatest(1600, (FROM size)))
    SELECT array_to_string(codes, '+') AS bundle, len(codes)::INTEGER AS bundle_size, count(*) AS num_ros,
           count(*) / (FROM size) AS support
    FROM held WHERE len(codes) > 1 GROUP BY codes"""

PARTS_USED_TOGETHER = """
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY part_number) AS ros
        FROM (SELECT DISTINCT ro_number, part_number FROM ro_parts WHERE part_number <> ''))
    SELECT a.part_number AS part_a, b.part_number AS part_b, count(*) AS num_ros, a.ros AS ros_a, b.ros AS ros_b,
           count(*) * (SELECT count(DISTINCT ro_number) FROM members) / (a.ros * b.ros) AS lift
    FROM members a JOIN members b ON a.ro_number = b.ro_number AND a.part_number < b.part_number
    GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3"""
