-- Current state of events: latest load per id, rows without an id kept as they are.
WITH e AS ({{all_maintenance_events}})
SELECT *, duration_seconds IS NULL AS open FROM (
    SELECT * FROM e WHERE maintenance_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY maintenance_id ORDER BY loaded_at DESC, aircraft_registration DESC NULLS LAST,
        airport DESC NULLS LAST, subsystem DESC NULLS LAST, start_time DESC NULLS LAST, duration_seconds DESC NULLS LAST,
        kind DESC NULLS LAST, is_interruption DESC NULLS LAST) = 1
    UNION ALL
    SELECT * FROM e WHERE maintenance_id IS NULL
)
