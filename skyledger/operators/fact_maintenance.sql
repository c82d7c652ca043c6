-- One row per event (both event tables) with a start, booked to its start day.
WITH ev AS (
    SELECT maintenance_id, aircraft_registration, airport, start_time, duration_seconds, kind FROM maintenance_events
    UNION ALL
    SELECT maintenance_id, aircraft_registration, airport, start_time, duration_seconds, kind FROM operation_interruptions
)
SELECT maintenance_id, aircraft_registration, CAST(strftime(CAST(start_time AS DATE), '%Y%m%d') AS INTEGER) AS time_id,
       rtrim(airport) AS airport_id, kind,
       CASE WHEN kind IN ('Maintenance', 'Revision') THEN true
            WHEN kind IN ('Delay', 'Safety', 'AircraftOnGround') THEN false END AS scheduled,
       duration_seconds AS out_of_service_seconds
FROM ev WHERE start_time IS NOT NULL
