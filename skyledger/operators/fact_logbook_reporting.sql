-- Reports per known aircraft, month and person.
WITH dim AS ({{dim_aircraft}})
SELECT aircraft_registration, strftime(reporting_date, '%Y-%m') AS month_id,
       lpad(CAST(reporter_id AS VARCHAR), 6, '0') AS person_id, CAST(count(*) AS BIGINT) AS counter
FROM logbook_orders WHERE aircraft_registration IN (SELECT aircraft_registration FROM dim)
GROUP BY 1, 2, 3
