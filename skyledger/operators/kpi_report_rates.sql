-- Logbook and pilot report rates per 1,000 hours and per 100 cycles.
WITH ms AS ({{monthly_summary}}), f AS (
    SELECT aircraft_registration, year, month, coalesce(flight_hours, 0) AS fh, coalesce(total_operations, 0) AS ops,
           coalesce(total_logbook_count, 0) AS n, coalesce(pilot_logbook_count, 0) AS p
    FROM ms
)
SELECT aircraft_registration, year, month, 1000.0 * n / nullif(fh, 0) AS rrh, 100.0 * n / nullif(ops, 0) AS rrc,
       1000.0 * p / nullif(fh, 0) AS prrh, 100.0 * p / nullif(ops, 0) AS prrc
FROM f
