-- Every event id of three tables, with its newest record and its lists.
WITH records AS (
    SELECT rtrim(maintenance_id) AS id, * EXCLUDE (maintenance_id)
    FROM (SELECT * FROM maintenance_events UNION ALL BY NAME SELECT * FROM operation_interruptions) WHERE maintenance_id IS NOT NULL
), newest AS (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC NULLS LAST, duration_seconds DESC NULLS LAST,
        start_time DESC NULLS LAST, aircraft_registration DESC NULLS LAST, kind DESC NULLS LAST) = 1
), files AS (
    SELECT rtrim(event) AS id, list(DISTINCT lower(file) ORDER BY lower(file)) FILTER (file IS NOT NULL) AS files
    FROM attachments WHERE event IS NOT NULL GROUP BY 1
), hit AS (
    SELECT rtrim(maintenance_id) AS id, list(DISTINCT flight_id ORDER BY flight_id) FILTER (flight_id IS NOT NULL) AS flight_ids
    FROM operation_interruptions WHERE maintenance_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(n.id, f.id) AS maintenance_id, n.id IS NOT NULL AS known, n.aircraft_registration, n.kind, n.start_time, n.duration_seconds,
       coalesce(h.flight_ids, []) AS flight_ids, coalesce(f.files, []) AS files
FROM newest n FULL JOIN files f ON n.id = f.id LEFT JOIN hit h ON h.id = n.id
