-- Logbook-reporting counts as of 2024-07-01 against a rebuild, bag difference both ways.
WITH dim AS ({{dim_aircraft}}), old AS (
    SELECT aircraft_registration, strftime(reporting_date, '%Y-%m') AS month_id,
           lpad(CAST(reporter_id AS VARCHAR), 6, '0') AS person_id, CAST(count(*) AS BIGINT) AS counter
    FROM logbook_orders
    WHERE aircraft_registration IN (SELECT aircraft_registration FROM dim) AND loaded_at < TIMESTAMP '2024-07-01 00:00:00'
    GROUP BY 1, 2, 3
), new AS ({{fact_logbook_reporting}})
SELECT 'only_in_first' AS side, * FROM (SELECT * FROM old EXCEPT ALL SELECT * FROM new)
UNION ALL
SELECT 'only_in_second', * FROM (SELECT * FROM new EXCEPT ALL SELECT * FROM old)
