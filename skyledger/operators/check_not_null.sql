-- NULL counts of the columns the warehouse load depends on.
SELECT 'fleet' AS table_name, c AS column_name, CAST(n AS BIGINT) AS null_rows, CAST(t AS BIGINT) AS total_rows FROM (
    SELECT count(*) - count(manufacturer_serial_number) AS manufacturer_serial_number,
           count(*) - count(aircraft_model) AS aircraft_model, count(*) - count(manufacturer) AS manufacturer,
           count(*) AS t FROM fleet) UNPIVOT (n FOR c IN (manufacturer_serial_number, aircraft_model, manufacturer))
UNION ALL
SELECT 'flights', c, n, t FROM (
    SELECT count(*) - count(cancelled) AS cancelled, count(*) - count(actual_departure) AS actual_departure,
           count(*) - count(actual_arrival) AS actual_arrival, count(*) AS t FROM flights)
    UNPIVOT (n FOR c IN (cancelled, actual_departure, actual_arrival))
UNION ALL
SELECT 'maintenance_events', c, n, t FROM (
    SELECT count(*) - count(maintenance_id) AS maintenance_id, count(*) - count(airport) AS airport,
           count(*) - count(start_time) AS start_time, count(*) - count(duration_seconds) AS duration_seconds,
           count(*) AS t FROM maintenance_events)
    UNPIVOT (n FOR c IN (maintenance_id, airport, start_time, duration_seconds))
UNION ALL
SELECT 'operation_interruptions', c, n, t FROM (
    SELECT count(*) - count(maintenance_id) AS maintenance_id, count(*) - count(airport) AS airport,
           count(*) - count(start_time) AS start_time, count(*) - count(duration_seconds) AS duration_seconds,
           count(*) AS t FROM operation_interruptions)
    UNPIVOT (n FOR c IN (maintenance_id, airport, start_time, duration_seconds))
UNION ALL
SELECT 'logbook_orders', c, n, t FROM (
    SELECT count(*) - count(work_order_id) AS work_order_id, count(*) - count(execution_place) AS execution_place,
           count(*) AS t FROM logbook_orders)
    UNPIVOT (n FOR c IN (work_order_id, execution_place))
