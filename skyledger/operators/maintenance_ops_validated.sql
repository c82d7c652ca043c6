-- Quarantined maintenance rows with the first rule they break.
SELECT 'maintenance_events' AS table_name, maintenance_id AS id,
       CASE WHEN kind NOT IN ('Delay', 'Safety', 'AircraftOnGround', 'Maintenance', 'Revision') THEN 'kind' ELSE 'width' END AS reason
FROM maintenance_events
WHERE coalesce(kind NOT IN ('Delay', 'Safety', 'AircraftOnGround', 'Maintenance', 'Revision'), false)
   OR coalesce(length(rtrim(maintenance_id)) > 30, false) OR coalesce(length(rtrim(subsystem)) > 4, false)
   OR coalesce(length(rtrim(airport)) > 3, false) OR coalesce(length(rtrim(aircraft_registration)) > 6, false)
UNION ALL
SELECT 'operation_interruptions', maintenance_id,
       CASE WHEN kind NOT IN ('Delay', 'Safety', 'AircraftOnGround', 'Maintenance', 'Revision') THEN 'kind' ELSE 'width' END
FROM operation_interruptions
WHERE coalesce(kind NOT IN ('Delay', 'Safety', 'AircraftOnGround', 'Maintenance', 'Revision'), false)
   OR coalesce(length(rtrim(maintenance_id)) > 30, false) OR coalesce(length(rtrim(subsystem)) > 4, false)
   OR coalesce(length(rtrim(airport)) > 3, false) OR coalesce(length(rtrim(aircraft_registration)) > 6, false)
   OR coalesce(length(rtrim(flight_id)) > 26, false)
UNION ALL
SELECT 'logbook_orders', CAST(work_order_id AS VARCHAR),
       CASE WHEN coalesce(kind NOT IN ('Forecast', 'TechnicalLogBook'), false)
                 OR coalesce(reporter_class NOT IN ('PIREP', 'MAREP'), false) THEN 'kind'
            WHEN mel IS NOT NULL AND mel NOT IN ('A', 'B', 'C', 'D') THEN 'mel' ELSE 'width' END
FROM logbook_orders
WHERE coalesce(kind NOT IN ('Forecast', 'TechnicalLogBook'), false) OR coalesce(reporter_class NOT IN ('PIREP', 'MAREP'), false)
   OR (mel IS NOT NULL AND mel NOT IN ('A', 'B', 'C', 'D'))
   OR coalesce(length(rtrim(execution_place)) > 3, false) OR coalesce(length(rtrim(aircraft_registration)) > 6, false)
