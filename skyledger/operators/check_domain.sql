-- Values outside the declared enumerations and code formats.
SELECT 'slots' AS table_name, 'kind' AS column_name, CAST(kind AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM slots WHERE kind IS NOT NULL AND NOT (kind IN ('Flight', 'Maintenance', 'Buffer', 'Spare')) GROUP BY kind
UNION ALL
SELECT 'flights' AS table_name, 'kind' AS column_name, CAST(kind AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM flights WHERE kind IS NOT NULL AND NOT (kind IN ('Flight', 'Maintenance', 'Buffer', 'Spare')) GROUP BY kind
UNION ALL
SELECT 'maintenance_slots' AS table_name, 'kind' AS column_name, CAST(kind AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM maintenance_slots WHERE kind IS NOT NULL AND NOT (kind IN ('Flight', 'Maintenance', 'Buffer', 'Spare')) GROUP BY kind
UNION ALL
SELECT 'maintenance_events' AS table_name, 'kind' AS column_name, CAST(kind AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM maintenance_events WHERE kind IS NOT NULL AND NOT (kind IN ('Delay', 'Safety', 'AircraftOnGround', 'Maintenance', 'Revision')) GROUP BY kind
UNION ALL
SELECT 'operation_interruptions' AS table_name, 'kind' AS column_name, CAST(kind AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM operation_interruptions WHERE kind IS NOT NULL AND NOT (kind IN ('Delay', 'Safety', 'AircraftOnGround', 'Maintenance', 'Revision')) GROUP BY kind
UNION ALL
SELECT 'logbook_orders' AS table_name, 'kind' AS column_name, CAST(kind AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM logbook_orders WHERE kind IS NOT NULL AND NOT (kind IN ('Forecast', 'TechnicalLogBook')) GROUP BY kind
UNION ALL
SELECT 'forecasted_orders' AS table_name, 'kind' AS column_name, CAST(kind AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM forecasted_orders WHERE kind IS NOT NULL AND NOT (kind IN ('Forecast', 'TechnicalLogBook')) GROUP BY kind
UNION ALL
SELECT 'logbook_orders' AS table_name, 'reporter_class' AS column_name, CAST(reporter_class AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM logbook_orders WHERE reporter_class IS NOT NULL AND NOT (reporter_class IN ('PIREP', 'MAREP')) GROUP BY reporter_class
UNION ALL
SELECT 'logbook_orders' AS table_name, 'mel' AS column_name, CAST(mel AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM logbook_orders WHERE mel IS NOT NULL AND NOT (mel IN ('A', 'B', 'C', 'D')) GROUP BY mel
UNION ALL
SELECT 'forecasted_orders' AS table_name, 'frequency_units' AS column_name, CAST(frequency_units AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM forecasted_orders WHERE frequency_units IS NOT NULL AND NOT (frequency_units IN ('Flights', 'Days', 'Miles')) GROUP BY frequency_units
UNION ALL
SELECT 'flights' AS table_name, 'delay_code' AS column_name, CAST(delay_code AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM flights WHERE delay_code IS NOT NULL AND NOT (delay_code SIMILAR TO '[0-9][0-9]') GROUP BY delay_code
UNION ALL
SELECT 'operation_interruptions' AS table_name, 'delay_code' AS column_name, CAST(delay_code AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM operation_interruptions WHERE delay_code IS NOT NULL AND NOT (delay_code SIMILAR TO '[0-9][0-9]') GROUP BY delay_code
