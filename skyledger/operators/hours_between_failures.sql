-- Each failure joined to the flights since the one before.
WITH events AS (SELECT * FROM maintenance_events UNION ALL BY NAME SELECT * FROM operation_interruptions),
counting AS (
    SELECT * FROM events e
    WHERE maintenance_id IS NULL OR loaded_at = (SELECT max(loaded_at) FROM events o WHERE o.maintenance_id = e.maintenance_id)
), failed AS (
    SELECT DISTINCT aircraft_registration, rtrim(subsystem) AS subsystem, start_time FROM counting
    WHERE kind IN ('Delay', 'Safety', 'AircraftOnGround') AND start_time IS NOT NULL AND rtrim(subsystem) <> ''
), paired AS (
    SELECT *, lag(start_time) OVER (PARTITION BY aircraft_registration, subsystem ORDER BY start_time) AS previous_start FROM failed
), legs AS (
    SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) = 1
), flown AS (
    SELECT p.*, coalesce(sum(date_diff('second', l.actual_departure, l.actual_arrival)), 0) AS seconds, count(CASE WHEN NOT l.cancelled THEN 1 END) AS cycles
    FROM paired p LEFT JOIN legs l
      ON l.aircraft_registration = p.aircraft_registration AND l.scheduled_departure >= p.previous_start AND l.scheduled_departure < p.start_time
    GROUP BY p.aircraft_registration, p.subsystem, p.start_time, p.previous_start
)
SELECT aircraft_registration, subsystem, start_time, previous_start,
       CASE WHEN previous_start IS NOT NULL THEN seconds / 3600.0 END AS hours_between,
       CASE WHEN previous_start IS NOT NULL THEN cycles END AS cycles_between
FROM flown
