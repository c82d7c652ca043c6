-- Values too long for the declared widths, and delays beyond NUMBER(5,2) minutes.
SELECT 'fleet' AS table_name, 'aircraft_reg_code' AS column_name, aircraft_reg_code AS value, CAST(count(*) AS BIGINT) AS rows
FROM fleet WHERE length(rtrim(aircraft_reg_code)) > 6 GROUP BY aircraft_reg_code
UNION ALL
SELECT 'fleet' AS table_name, 'aircraft_model' AS column_name, aircraft_model AS value, CAST(count(*) AS BIGINT) AS rows
FROM fleet WHERE length(rtrim(aircraft_model)) > 15 GROUP BY aircraft_model
UNION ALL
SELECT 'fleet' AS table_name, 'manufacturer' AS column_name, manufacturer AS value, CAST(count(*) AS BIGINT) AS rows
FROM fleet WHERE length(rtrim(manufacturer)) > 10 GROUP BY manufacturer
UNION ALL
SELECT 'flights' AS table_name, 'aircraft_registration' AS column_name, aircraft_registration AS value, CAST(count(*) AS BIGINT) AS rows
FROM flights WHERE length(rtrim(aircraft_registration)) > 6 GROUP BY aircraft_registration
UNION ALL
SELECT 'flights' AS table_name, 'flight_id' AS column_name, flight_id AS value, CAST(count(*) AS BIGINT) AS rows
FROM flights WHERE length(rtrim(flight_id)) > 26 GROUP BY flight_id
UNION ALL
SELECT 'flights' AS table_name, 'departure_airport' AS column_name, departure_airport AS value, CAST(count(*) AS BIGINT) AS rows
FROM flights WHERE length(rtrim(departure_airport)) > 3 GROUP BY departure_airport
UNION ALL
SELECT 'flights' AS table_name, 'arrival_airport' AS column_name, arrival_airport AS value, CAST(count(*) AS BIGINT) AS rows
FROM flights WHERE length(rtrim(arrival_airport)) > 3 GROUP BY arrival_airport
UNION ALL
SELECT 'flights' AS table_name, 'delay_code' AS column_name, delay_code AS value, CAST(count(*) AS BIGINT) AS rows
FROM flights WHERE length(rtrim(delay_code)) > 2 GROUP BY delay_code
UNION ALL
SELECT 'maintenance_events' AS table_name, 'aircraft_registration' AS column_name, aircraft_registration AS value, CAST(count(*) AS BIGINT) AS rows
FROM maintenance_events WHERE length(rtrim(aircraft_registration)) > 6 GROUP BY aircraft_registration
UNION ALL
SELECT 'maintenance_events' AS table_name, 'airport' AS column_name, airport AS value, CAST(count(*) AS BIGINT) AS rows
FROM maintenance_events WHERE length(rtrim(airport)) > 3 GROUP BY airport
UNION ALL
SELECT 'maintenance_events' AS table_name, 'subsystem' AS column_name, subsystem AS value, CAST(count(*) AS BIGINT) AS rows
FROM maintenance_events WHERE length(rtrim(subsystem)) > 4 GROUP BY subsystem
UNION ALL
SELECT 'maintenance_events' AS table_name, 'maintenance_id' AS column_name, maintenance_id AS value, CAST(count(*) AS BIGINT) AS rows
FROM maintenance_events WHERE length(rtrim(maintenance_id)) > 30 GROUP BY maintenance_id
UNION ALL
SELECT 'operation_interruptions' AS table_name, 'aircraft_registration' AS column_name, aircraft_registration AS value, CAST(count(*) AS BIGINT) AS rows
FROM operation_interruptions WHERE length(rtrim(aircraft_registration)) > 6 GROUP BY aircraft_registration
UNION ALL
SELECT 'operation_interruptions' AS table_name, 'airport' AS column_name, airport AS value, CAST(count(*) AS BIGINT) AS rows
FROM operation_interruptions WHERE length(rtrim(airport)) > 3 GROUP BY airport
UNION ALL
SELECT 'operation_interruptions' AS table_name, 'subsystem' AS column_name, subsystem AS value, CAST(count(*) AS BIGINT) AS rows
FROM operation_interruptions WHERE length(rtrim(subsystem)) > 4 GROUP BY subsystem
UNION ALL
SELECT 'operation_interruptions' AS table_name, 'maintenance_id' AS column_name, maintenance_id AS value, CAST(count(*) AS BIGINT) AS rows
FROM operation_interruptions WHERE length(rtrim(maintenance_id)) > 30 GROUP BY maintenance_id
UNION ALL
SELECT 'operation_interruptions' AS table_name, 'flight_id' AS column_name, flight_id AS value, CAST(count(*) AS BIGINT) AS rows
FROM operation_interruptions WHERE length(rtrim(flight_id)) > 26 GROUP BY flight_id
UNION ALL
SELECT 'operation_interruptions' AS table_name, 'delay_code' AS column_name, delay_code AS value, CAST(count(*) AS BIGINT) AS rows
FROM operation_interruptions WHERE length(rtrim(delay_code)) > 2 GROUP BY delay_code
UNION ALL
SELECT 'logbook_orders' AS table_name, 'aircraft_registration' AS column_name, aircraft_registration AS value, CAST(count(*) AS BIGINT) AS rows
FROM logbook_orders WHERE length(rtrim(aircraft_registration)) > 6 GROUP BY aircraft_registration
UNION ALL
SELECT 'logbook_orders' AS table_name, 'execution_place' AS column_name, execution_place AS value, CAST(count(*) AS BIGINT) AS rows
FROM logbook_orders WHERE length(rtrim(execution_place)) > 3 GROUP BY execution_place
UNION ALL
SELECT 'flights', 'delay_minutes', flight_id, CAST(count(*) AS BIGINT)
FROM flights WHERE abs(date_diff('second', scheduled_departure, actual_departure) / 60.0) > 999.99 GROUP BY flight_id
