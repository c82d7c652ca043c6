-- Row counts of the stored star tables.
SELECT 'dim_aircraft' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({{dim_aircraft}})
UNION ALL SELECT 'dim_time', count(*) FROM ({{activity_days}})
UNION ALL SELECT 'fact_flight', count(*) FROM flights
UNION ALL SELECT 'fact_logbook', count(*) FROM logbook_orders
UNION ALL SELECT 'fact_maintenance', count(*) FROM ({{fact_maintenance}})
