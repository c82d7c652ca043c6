-- Row counts of the stored snowflake tables.
SELECT 'dim_month' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({{dim_month}})
UNION ALL SELECT 'dim_day', count(*) FROM ({{activity_days}})
UNION ALL SELECT 'dim_aircraft_from_masters', count(*) FROM ({{dim_aircraft_from_masters}})
UNION ALL SELECT 'dim_people', count(*) FROM ({{dim_people}})
UNION ALL SELECT 'fact_aircraft_utilization', count(*) FROM ({{fact_aircraft_utilization}})
UNION ALL SELECT 'fact_logbook_reporting', count(*) FROM ({{fact_logbook_reporting}})
