-- Daily summary per aircraft and scheduled departure day, straight from the
-- raw flights and fleet tables (DuckDB dialect).
WITH pairs AS (
    SELECT nullif(trim(aircraft_reg_code), '') AS reg, nullif(trim(aircraft_model), '') AS model,
           nullif(trim(manufacturer), '') AS manu, count(*) AS n
    FROM fleet GROUP BY 1, 2, 3
), dim AS (
    SELECT reg AS aircraft_registration, model FROM (
        SELECT *, row_number() OVER (PARTITION BY reg ORDER BY n DESC, model ASC NULLS LAST, manu ASC NULLS LAST) AS rk
        FROM pairs) WHERE rk = 1
), f AS (
    SELECT aircraft_registration, CAST(scheduled_departure AS DATE) AS d,
           date_diff('second', actual_departure, actual_arrival) AS fs,
           date_diff('second', scheduled_departure, actual_departure) AS ds, cancelled
    FROM flights
)
SELECT f.aircraft_registration, dim.model,
       CAST(year(d) AS SMALLINT) AS year, CAST(month(d) AS SMALLINT) AS month, CAST(day(d) AS SMALLINT) AS day,
       CAST(sum(fs) AS DOUBLE) / 3600 AS flight_hours,
       CAST(count(CASE WHEN NOT cancelled THEN 1 END) AS BIGINT) AS total_operations,
       CAST(count(CASE WHEN cancelled THEN 1 END) AS BIGINT) AS cn,
       CAST(count(CASE WHEN ds BETWEEN 900 AND 21600 THEN 1 END) AS BIGINT) AS dy,
       CAST(coalesce(sum(CASE WHEN ds BETWEEN 900 AND 21600 THEN ds END), 0) AS DOUBLE) / 60 AS tdd
FROM f JOIN dim ON f.aircraft_registration = dim.aircraft_registration
GROUP BY f.aircraft_registration, dim.model, d
