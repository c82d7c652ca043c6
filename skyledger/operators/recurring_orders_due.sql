WITH latest AS (
  SELECT DISTINCT ON (flight_id) aircraft_registration, scheduled_departure::DATE AS day, cancelled
  FROM flights ORDER BY flight_id, loaded_at DESC
), measured AS (
  SELECT o.*, coalesce(execution_date < DATE '2025-01-01', false) AS executed,
         CASE WHEN NOT coalesce(execution_date < DATE '2025-01-01', false) THEN NULL
              WHEN frequency_units = 'Days' THEN date_diff('day', execution_date, DATE '2025-01-01')
              WHEN frequency_units = 'Flights' THEN
                (SELECT count(*) FROM latest l WHERE l.aircraft_registration = o.aircraft_registration
                 AND NOT l.cancelled AND l.day > o.execution_date AND l.day < DATE '2025-01-01') END AS used
  FROM forecasted_orders o
)
SELECT work_order_id, aircraft_registration, frequency, frequency_units, forecasted_man_hours, used, frequency - used AS remaining,
       CASE WHEN executed THEN frequency - used <= 0 ELSE coalesce(deadline < DATE '2025-01-01', false) END AS due
FROM measured
