-- Each event's seconds per calendar day it touches (end exclusive).
WITH ev AS (
    SELECT maintenance_id, aircraft_registration, kind, start_time, duration_seconds FROM maintenance_events
    UNION ALL
    SELECT maintenance_id, aircraft_registration, kind, start_time, duration_seconds FROM operation_interruptions
), v AS (
    SELECT *, start_time + to_seconds(duration_seconds) AS end_time FROM ev
    WHERE start_time IS NOT NULL AND duration_seconds > 0
), d AS (
    SELECT v.*, CAST(g.generate_series AS DATE) AS date
    FROM v, generate_series(CAST(CAST(start_time AS DATE) AS TIMESTAMP),
                            CAST(CAST(end_time - INTERVAL 1 SECOND AS DATE) AS TIMESTAMP), INTERVAL 1 DAY) AS g
)
SELECT maintenance_id, aircraft_registration, kind, date,
       date_diff('second', greatest(start_time, CAST(date AS TIMESTAMP)),
                 least(end_time, CAST(date AS TIMESTAMP) + INTERVAL 1 DAY)) AS seconds
FROM d
