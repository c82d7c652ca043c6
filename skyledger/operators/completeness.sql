-- Present values per column and whole rows without NULL, for every source table.
SELECT table_name, column_name, non_null, total, CAST(non_null AS DOUBLE) / nullif(total, 0) AS completeness FROM (
SELECT 'fleet' AS table_name, '*' AS column_name, CAST(count(*) FILTER (WHERE aircraft_reg_code IS NOT NULL AND manufacturer_serial_number IS NOT NULL AND aircraft_model IS NOT NULL AND manufacturer IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total FROM fleet
UNION ALL
SELECT 'fleet', 'aircraft_reg_code', CAST(count(aircraft_reg_code) AS BIGINT), CAST(count(*) AS BIGINT) FROM fleet
UNION ALL
SELECT 'fleet', 'manufacturer_serial_number', CAST(count(manufacturer_serial_number) AS BIGINT), CAST(count(*) AS BIGINT) FROM fleet
UNION ALL
SELECT 'fleet', 'aircraft_model', CAST(count(aircraft_model) AS BIGINT), CAST(count(*) AS BIGINT) FROM fleet
UNION ALL
SELECT 'fleet', 'manufacturer', CAST(count(manufacturer) AS BIGINT), CAST(count(*) AS BIGINT) FROM fleet
UNION ALL
SELECT 'airframe_masters' AS table_name, '*' AS column_name, CAST(count(*) FILTER (WHERE manufacturer_serial_number IS NOT NULL AND aircraft_model IS NOT NULL AND source_file IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total FROM airframe_masters
UNION ALL
SELECT 'airframe_masters', 'manufacturer_serial_number', CAST(count(manufacturer_serial_number) AS BIGINT), CAST(count(*) AS BIGINT) FROM airframe_masters
UNION ALL
SELECT 'airframe_masters', 'aircraft_model', CAST(count(aircraft_model) AS BIGINT), CAST(count(*) AS BIGINT) FROM airframe_masters
UNION ALL
SELECT 'airframe_masters', 'source_file', CAST(count(source_file) AS BIGINT), CAST(count(*) AS BIGINT) FROM airframe_masters
UNION ALL
SELECT 'slots' AS table_name, '*' AS column_name, CAST(count(*) FILTER (WHERE aircraft_registration IS NOT NULL AND scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL AND kind IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total FROM slots
UNION ALL
SELECT 'slots', 'aircraft_registration', CAST(count(aircraft_registration) AS BIGINT), CAST(count(*) AS BIGINT) FROM slots
UNION ALL
SELECT 'slots', 'scheduled_departure', CAST(count(scheduled_departure) AS BIGINT), CAST(count(*) AS BIGINT) FROM slots
UNION ALL
SELECT 'slots', 'scheduled_arrival', CAST(count(scheduled_arrival) AS BIGINT), CAST(count(*) AS BIGINT) FROM slots
UNION ALL
SELECT 'slots', 'kind', CAST(count(kind) AS BIGINT), CAST(count(*) AS BIGINT) FROM slots
UNION ALL
SELECT 'maintenance_slots' AS table_name, '*' AS column_name, CAST(count(*) FILTER (WHERE aircraft_registration IS NOT NULL AND scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL AND kind IS NOT NULL AND programmed IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total FROM maintenance_slots
UNION ALL
SELECT 'maintenance_slots', 'aircraft_registration', CAST(count(aircraft_registration) AS BIGINT), CAST(count(*) AS BIGINT) FROM maintenance_slots
UNION ALL
SELECT 'maintenance_slots', 'scheduled_departure', CAST(count(scheduled_departure) AS BIGINT), CAST(count(*) AS BIGINT) FROM maintenance_slots
UNION ALL
SELECT 'maintenance_slots', 'scheduled_arrival', CAST(count(scheduled_arrival) AS BIGINT), CAST(count(*) AS BIGINT) FROM maintenance_slots
UNION ALL
SELECT 'maintenance_slots', 'kind', CAST(count(kind) AS BIGINT), CAST(count(*) AS BIGINT) FROM maintenance_slots
UNION ALL
SELECT 'maintenance_slots', 'programmed', CAST(count(programmed) AS BIGINT), CAST(count(*) AS BIGINT) FROM maintenance_slots
UNION ALL
SELECT 'flights' AS table_name, '*' AS column_name, CAST(count(*) FILTER (WHERE flight_id IS NOT NULL AND aircraft_registration IS NOT NULL AND scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL AND kind IS NOT NULL AND departure_airport IS NOT NULL AND arrival_airport IS NOT NULL AND actual_departure IS NOT NULL AND actual_arrival IS NOT NULL AND cancelled IS NOT NULL AND delay_code IS NOT NULL AND passengers IS NOT NULL AND cabin_crew IS NOT NULL AND flight_crew IS NOT NULL AND loaded_at IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total FROM flights
UNION ALL
SELECT 'flights', 'flight_id', CAST(count(flight_id) AS BIGINT), CAST(count(*) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'aircraft_registration', CAST(count(aircraft_registration) AS BIGINT), CAST(count(*) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'scheduled_departure', CAST(count(scheduled_departure) AS BIGINT), CAST(count(*) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'scheduled_arrival', CAST(count(scheduled_arrival) AS BIGINT), CAST(count(*) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'kind', CAST(count(kind) AS BIGINT), CAST(count(*) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'departure_airport', CAST(count(departure_airport) AS BIGINT), CAST(count(*) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'arrival_airport', CAST(count(arrival_airport) AS BIGINT), CAST(count(*) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'actual_departure', CAST(count(actual_departure) AS BIGINT), CAST(count(*) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'actual_arrival', CAST(count(actual_arrival) AS BIGINT), CAST(count(*) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'cancelled', CAST(count(cancelled) AS BIGINT), CAST(count(*) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'delay_code', CAST(count(delay_code) AS BIGINT), CAST(count(*) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'passengers', CAST(count(passengers) AS BIGINT), CAST(count(*) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'cabin_crew', CAST(count(cabin_crew) AS BIGINT), CAST(count(*) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'flight_crew', CAST(count(flight_crew) AS BIGINT), CAST(count(*) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'loaded_at', CAST(count(loaded_at) AS BIGINT), CAST(count(*) AS BIGINT) FROM flights
UNION ALL
SELECT 'maintenance_events' AS table_name, '*' AS column_name, CAST(count(*) FILTER (WHERE maintenance_id IS NOT NULL AND aircraft_registration IS NOT NULL AND airport IS NOT NULL AND subsystem IS NOT NULL AND start_time IS NOT NULL AND duration_seconds IS NOT NULL AND kind IS NOT NULL AND loaded_at IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total FROM maintenance_events
UNION ALL
SELECT 'maintenance_events', 'maintenance_id', CAST(count(maintenance_id) AS BIGINT), CAST(count(*) AS BIGINT) FROM maintenance_events
UNION ALL
SELECT 'maintenance_events', 'aircraft_registration', CAST(count(aircraft_registration) AS BIGINT), CAST(count(*) AS BIGINT) FROM maintenance_events
UNION ALL
SELECT 'maintenance_events', 'airport', CAST(count(airport) AS BIGINT), CAST(count(*) AS BIGINT) FROM maintenance_events
UNION ALL
SELECT 'maintenance_events', 'subsystem', CAST(count(subsystem) AS BIGINT), CAST(count(*) AS BIGINT) FROM maintenance_events
UNION ALL
SELECT 'maintenance_events', 'start_time', CAST(count(start_time) AS BIGINT), CAST(count(*) AS BIGINT) FROM maintenance_events
UNION ALL
SELECT 'maintenance_events', 'duration_seconds', CAST(count(duration_seconds) AS BIGINT), CAST(count(*) AS BIGINT) FROM maintenance_events
UNION ALL
SELECT 'maintenance_events', 'kind', CAST(count(kind) AS BIGINT), CAST(count(*) AS BIGINT) FROM maintenance_events
UNION ALL
SELECT 'maintenance_events', 'loaded_at', CAST(count(loaded_at) AS BIGINT), CAST(count(*) AS BIGINT) FROM maintenance_events
UNION ALL
SELECT 'operation_interruptions' AS table_name, '*' AS column_name, CAST(count(*) FILTER (WHERE maintenance_id IS NOT NULL AND aircraft_registration IS NOT NULL AND airport IS NOT NULL AND subsystem IS NOT NULL AND start_time IS NOT NULL AND duration_seconds IS NOT NULL AND kind IS NOT NULL AND loaded_at IS NOT NULL AND flight_id IS NOT NULL AND departure IS NOT NULL AND delay_code IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total FROM operation_interruptions
UNION ALL
SELECT 'operation_interruptions', 'maintenance_id', CAST(count(maintenance_id) AS BIGINT), CAST(count(*) AS BIGINT) FROM operation_interruptions
UNION ALL
SELECT 'operation_interruptions', 'aircraft_registration', CAST(count(aircraft_registration) AS BIGINT), CAST(count(*) AS BIGINT) FROM operation_interruptions
UNION ALL
SELECT 'operation_interruptions', 'airport', CAST(count(airport) AS BIGINT), CAST(count(*) AS BIGINT) FROM operation_interruptions
UNION ALL
SELECT 'operation_interruptions', 'subsystem', CAST(count(subsystem) AS BIGINT), CAST(count(*) AS BIGINT) FROM operation_interruptions
UNION ALL
SELECT 'operation_interruptions', 'start_time', CAST(count(start_time) AS BIGINT), CAST(count(*) AS BIGINT) FROM operation_interruptions
UNION ALL
SELECT 'operation_interruptions', 'duration_seconds', CAST(count(duration_seconds) AS BIGINT), CAST(count(*) AS BIGINT) FROM operation_interruptions
UNION ALL
SELECT 'operation_interruptions', 'kind', CAST(count(kind) AS BIGINT), CAST(count(*) AS BIGINT) FROM operation_interruptions
UNION ALL
SELECT 'operation_interruptions', 'loaded_at', CAST(count(loaded_at) AS BIGINT), CAST(count(*) AS BIGINT) FROM operation_interruptions
UNION ALL
SELECT 'operation_interruptions', 'flight_id', CAST(count(flight_id) AS BIGINT), CAST(count(*) AS BIGINT) FROM operation_interruptions
UNION ALL
SELECT 'operation_interruptions', 'departure', CAST(count(departure) AS BIGINT), CAST(count(*) AS BIGINT) FROM operation_interruptions
UNION ALL
SELECT 'operation_interruptions', 'delay_code', CAST(count(delay_code) AS BIGINT), CAST(count(*) AS BIGINT) FROM operation_interruptions
UNION ALL
SELECT 'logbook_orders' AS table_name, '*' AS column_name, CAST(count(*) FILTER (WHERE work_order_id IS NOT NULL AND aircraft_registration IS NOT NULL AND execution_date IS NOT NULL AND execution_place IS NOT NULL AND work_package IS NOT NULL AND kind IS NOT NULL AND reporter_class IS NOT NULL AND reporter_id IS NOT NULL AND reporting_date IS NOT NULL AND due IS NOT NULL AND deferred IS NOT NULL AND mel IS NOT NULL AND loaded_at IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total FROM logbook_orders
UNION ALL
SELECT 'logbook_orders', 'work_order_id', CAST(count(work_order_id) AS BIGINT), CAST(count(*) AS BIGINT) FROM logbook_orders
UNION ALL
SELECT 'logbook_orders', 'aircraft_registration', CAST(count(aircraft_registration) AS BIGINT), CAST(count(*) AS BIGINT) FROM logbook_orders
UNION ALL
SELECT 'logbook_orders', 'execution_date', CAST(count(execution_date) AS BIGINT), CAST(count(*) AS BIGINT) FROM logbook_orders
UNION ALL
SELECT 'logbook_orders', 'execution_place', CAST(count(execution_place) AS BIGINT), CAST(count(*) AS BIGINT) FROM logbook_orders
UNION ALL
SELECT 'logbook_orders', 'work_package', CAST(count(work_package) AS BIGINT), CAST(count(*) AS BIGINT) FROM logbook_orders
UNION ALL
SELECT 'logbook_orders', 'kind', CAST(count(kind) AS BIGINT), CAST(count(*) AS BIGINT) FROM logbook_orders
UNION ALL
SELECT 'logbook_orders', 'reporter_class', CAST(count(reporter_class) AS BIGINT), CAST(count(*) AS BIGINT) FROM logbook_orders
UNION ALL
SELECT 'logbook_orders', 'reporter_id', CAST(count(reporter_id) AS BIGINT), CAST(count(*) AS BIGINT) FROM logbook_orders
UNION ALL
SELECT 'logbook_orders', 'reporting_date', CAST(count(reporting_date) AS BIGINT), CAST(count(*) AS BIGINT) FROM logbook_orders
UNION ALL
SELECT 'logbook_orders', 'due', CAST(count(due) AS BIGINT), CAST(count(*) AS BIGINT) FROM logbook_orders
UNION ALL
SELECT 'logbook_orders', 'deferred', CAST(count(deferred) AS BIGINT), CAST(count(*) AS BIGINT) FROM logbook_orders
UNION ALL
SELECT 'logbook_orders', 'mel', CAST(count(mel) AS BIGINT), CAST(count(*) AS BIGINT) FROM logbook_orders
UNION ALL
SELECT 'logbook_orders', 'loaded_at', CAST(count(loaded_at) AS BIGINT), CAST(count(*) AS BIGINT) FROM logbook_orders
UNION ALL
SELECT 'forecasted_orders' AS table_name, '*' AS column_name, CAST(count(*) FILTER (WHERE work_order_id IS NOT NULL AND aircraft_registration IS NOT NULL AND execution_date IS NOT NULL AND execution_place IS NOT NULL AND work_package IS NOT NULL AND kind IS NOT NULL AND deadline IS NOT NULL AND planned IS NOT NULL AND frequency IS NOT NULL AND frequency_units IS NOT NULL AND forecasted_man_hours IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total FROM forecasted_orders
UNION ALL
SELECT 'forecasted_orders', 'work_order_id', CAST(count(work_order_id) AS BIGINT), CAST(count(*) AS BIGINT) FROM forecasted_orders
UNION ALL
SELECT 'forecasted_orders', 'aircraft_registration', CAST(count(aircraft_registration) AS BIGINT), CAST(count(*) AS BIGINT) FROM forecasted_orders
UNION ALL
SELECT 'forecasted_orders', 'execution_date', CAST(count(execution_date) AS BIGINT), CAST(count(*) AS BIGINT) FROM forecasted_orders
UNION ALL
SELECT 'forecasted_orders', 'execution_place', CAST(count(execution_place) AS BIGINT), CAST(count(*) AS BIGINT) FROM forecasted_orders
UNION ALL
SELECT 'forecasted_orders', 'work_package', CAST(count(work_package) AS BIGINT), CAST(count(*) AS BIGINT) FROM forecasted_orders
UNION ALL
SELECT 'forecasted_orders', 'kind', CAST(count(kind) AS BIGINT), CAST(count(*) AS BIGINT) FROM forecasted_orders
UNION ALL
SELECT 'forecasted_orders', 'deadline', CAST(count(deadline) AS BIGINT), CAST(count(*) AS BIGINT) FROM forecasted_orders
UNION ALL
SELECT 'forecasted_orders', 'planned', CAST(count(planned) AS BIGINT), CAST(count(*) AS BIGINT) FROM forecasted_orders
UNION ALL
SELECT 'forecasted_orders', 'frequency', CAST(count(frequency) AS BIGINT), CAST(count(*) AS BIGINT) FROM forecasted_orders
UNION ALL
SELECT 'forecasted_orders', 'frequency_units', CAST(count(frequency_units) AS BIGINT), CAST(count(*) AS BIGINT) FROM forecasted_orders
UNION ALL
SELECT 'forecasted_orders', 'forecasted_man_hours', CAST(count(forecasted_man_hours) AS BIGINT), CAST(count(*) AS BIGINT) FROM forecasted_orders
UNION ALL
SELECT 'work_packages' AS table_name, '*' AS column_name, CAST(count(*) FILTER (WHERE work_package_id IS NOT NULL AND execution_date IS NOT NULL AND execution_place IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total FROM work_packages
UNION ALL
SELECT 'work_packages', 'work_package_id', CAST(count(work_package_id) AS BIGINT), CAST(count(*) AS BIGINT) FROM work_packages
UNION ALL
SELECT 'work_packages', 'execution_date', CAST(count(execution_date) AS BIGINT), CAST(count(*) AS BIGINT) FROM work_packages
UNION ALL
SELECT 'work_packages', 'execution_place', CAST(count(execution_place) AS BIGINT), CAST(count(*) AS BIGINT) FROM work_packages
)
