-- Maintenance reports per reporter and aircraft against lifetime totals.
WITH pairs AS (
    SELECT nullif(trim(aircraft_reg_code), '') AS reg, nullif(trim(aircraft_model), '') AS model,
           nullif(trim(manufacturer), '') AS manu, count(*) AS n
    FROM fleet GROUP BY 1, 2, 3
), dim AS (
    SELECT reg AS aircraft_registration, model FROM (
        SELECT *, row_number() OVER (PARTITION BY reg ORDER BY n DESC, model ASC NULLS LAST, manu ASC NULLS LAST) AS rk
        FROM pairs) WHERE rk = 1
), totals AS (
    SELECT f.aircraft_registration, dim.model,
           CAST(sum(date_diff('second', actual_departure, actual_arrival)) AS DOUBLE) / 3600 AS fh,
           count(CASE WHEN NOT cancelled THEN 1 END) AS deps
    FROM flights f JOIN dim ON f.aircraft_registration = dim.aircraft_registration
    GROUP BY 1, 2
), counts AS (
    SELECT reporter_id, aircraft_registration, count(*) AS n
    FROM logbook_orders WHERE reporter_class = 'MAREP' GROUP BY 1, 2
)
SELECT c.reporter_id, c.aircraft_registration, t.model, CAST(c.n AS BIGINT) AS maintenance_logbook_count,
       t.fh AS total_flight_hours, CAST(t.deps AS BIGINT) AS total_departures,
       1000.0 * c.n / nullif(t.fh, 0) AS mrrh, 100.0 * c.n / nullif(t.deps, 0) AS mrrc
FROM counts c JOIN totals t ON c.aircraft_registration = t.aircraft_registration
