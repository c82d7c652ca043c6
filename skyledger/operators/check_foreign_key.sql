-- Referencing values absent from the referenced column.
SELECT 'flights' AS child_table, 'aircraft_registration' AS child_column, CAST(aircraft_registration AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM flights WHERE aircraft_registration IS NOT NULL AND aircraft_registration NOT IN (SELECT aircraft_reg_code FROM fleet WHERE aircraft_reg_code IS NOT NULL) GROUP BY aircraft_registration
UNION ALL
SELECT 'slots' AS child_table, 'aircraft_registration' AS child_column, CAST(aircraft_registration AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM slots WHERE aircraft_registration IS NOT NULL AND aircraft_registration NOT IN (SELECT aircraft_reg_code FROM fleet WHERE aircraft_reg_code IS NOT NULL) GROUP BY aircraft_registration
UNION ALL
SELECT 'maintenance_slots' AS child_table, 'aircraft_registration' AS child_column, CAST(aircraft_registration AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM maintenance_slots WHERE aircraft_registration IS NOT NULL AND aircraft_registration NOT IN (SELECT aircraft_reg_code FROM fleet WHERE aircraft_reg_code IS NOT NULL) GROUP BY aircraft_registration
UNION ALL
SELECT 'maintenance_events' AS child_table, 'aircraft_registration' AS child_column, CAST(aircraft_registration AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM maintenance_events WHERE aircraft_registration IS NOT NULL AND aircraft_registration NOT IN (SELECT aircraft_reg_code FROM fleet WHERE aircraft_reg_code IS NOT NULL) GROUP BY aircraft_registration
UNION ALL
SELECT 'operation_interruptions' AS child_table, 'aircraft_registration' AS child_column, CAST(aircraft_registration AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM operation_interruptions WHERE aircraft_registration IS NOT NULL AND aircraft_registration NOT IN (SELECT aircraft_reg_code FROM fleet WHERE aircraft_reg_code IS NOT NULL) GROUP BY aircraft_registration
UNION ALL
SELECT 'logbook_orders' AS child_table, 'aircraft_registration' AS child_column, CAST(aircraft_registration AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM logbook_orders WHERE aircraft_registration IS NOT NULL AND aircraft_registration NOT IN (SELECT aircraft_reg_code FROM fleet WHERE aircraft_reg_code IS NOT NULL) GROUP BY aircraft_registration
UNION ALL
SELECT 'forecasted_orders' AS child_table, 'aircraft_registration' AS child_column, CAST(aircraft_registration AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM forecasted_orders WHERE aircraft_registration IS NOT NULL AND aircraft_registration NOT IN (SELECT aircraft_reg_code FROM fleet WHERE aircraft_reg_code IS NOT NULL) GROUP BY aircraft_registration
UNION ALL
SELECT 'operation_interruptions' AS child_table, 'flight_id' AS child_column, CAST(flight_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM operation_interruptions WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM flights WHERE flight_id IS NOT NULL) GROUP BY flight_id
UNION ALL
SELECT 'logbook_orders' AS child_table, 'work_package' AS child_column, CAST(work_package AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM logbook_orders WHERE work_package IS NOT NULL AND work_package NOT IN (SELECT work_package_id FROM work_packages WHERE work_package_id IS NOT NULL) GROUP BY work_package
UNION ALL
SELECT 'forecasted_orders' AS child_table, 'work_package' AS child_column, CAST(work_package AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM forecasted_orders WHERE work_package IS NOT NULL AND work_package NOT IN (SELECT work_package_id FROM work_packages WHERE work_package_id IS NOT NULL) GROUP BY work_package
