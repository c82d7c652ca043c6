-- Identifier values held by several rows, and NULL identifiers.
SELECT 'fleet' AS table_name, CAST(aircraft_reg_code AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT x) AS BIGINT) AS distinct_rows
FROM (SELECT aircraft_reg_code, to_json(t) AS x FROM fleet t) GROUP BY aircraft_reg_code HAVING count(*) >= 2 OR aircraft_reg_code IS NULL
UNION ALL
SELECT 'airframe_masters' AS table_name, CAST(manufacturer_serial_number AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT x) AS BIGINT) AS distinct_rows
FROM (SELECT manufacturer_serial_number, to_json(t) AS x FROM airframe_masters t) GROUP BY manufacturer_serial_number HAVING count(*) >= 2 OR manufacturer_serial_number IS NULL
UNION ALL
SELECT 'flights' AS table_name, CAST(flight_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT x) AS BIGINT) AS distinct_rows
FROM (SELECT flight_id, to_json(t) AS x FROM flights t) GROUP BY flight_id HAVING count(*) >= 2 OR flight_id IS NULL
UNION ALL
SELECT 'maintenance_events' AS table_name, CAST(maintenance_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT x) AS BIGINT) AS distinct_rows
FROM (SELECT maintenance_id, to_json(t) AS x FROM maintenance_events t) GROUP BY maintenance_id HAVING count(*) >= 2 OR maintenance_id IS NULL
UNION ALL
SELECT 'operation_interruptions' AS table_name, CAST(maintenance_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT x) AS BIGINT) AS distinct_rows
FROM (SELECT maintenance_id, to_json(t) AS x FROM operation_interruptions t) GROUP BY maintenance_id HAVING count(*) >= 2 OR maintenance_id IS NULL
UNION ALL
SELECT 'logbook_orders' AS table_name, CAST(work_order_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT x) AS BIGINT) AS distinct_rows
FROM (SELECT work_order_id, to_json(t) AS x FROM logbook_orders t) GROUP BY work_order_id HAVING count(*) >= 2 OR work_order_id IS NULL
UNION ALL
SELECT 'forecasted_orders' AS table_name, CAST(work_order_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT x) AS BIGINT) AS distinct_rows
FROM (SELECT work_order_id, to_json(t) AS x FROM forecasted_orders t) GROUP BY work_order_id HAVING count(*) >= 2 OR work_order_id IS NULL
UNION ALL
SELECT 'work_packages' AS table_name, CAST(work_package_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT x) AS BIGINT) AS distinct_rows
FROM (SELECT work_package_id, to_json(t) AS x FROM work_packages t) GROUP BY work_package_id HAVING count(*) >= 2 OR work_package_id IS NULL
