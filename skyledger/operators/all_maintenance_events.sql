-- Parent scan of maintenance events including interruptions.
SELECT maintenance_id, aircraft_registration, airport, subsystem, start_time, duration_seconds, kind, loaded_at,
       false AS is_interruption FROM maintenance_events
UNION ALL
SELECT maintenance_id, aircraft_registration, airport, subsystem, start_time, duration_seconds, kind, loaded_at,
       true FROM operation_interruptions
