-- Flight hours and cycles (both rules) per known aircraft and day.
WITH dim AS ({{dim_aircraft}})
SELECT f.aircraft_registration, CAST(scheduled_departure AS DATE) AS date,
       CAST(sum(date_diff('second', actual_departure, actual_arrival)) AS DOUBLE) / 3600 AS fh,
       CAST(count(CASE WHEN NOT cancelled THEN 1 END) AS BIGINT) AS cycles,
       CAST(count(actual_departure) AS BIGINT) AS cycles_departed
FROM flights f JOIN dim ON f.aircraft_registration = dim.aircraft_registration
GROUP BY 1, 2
