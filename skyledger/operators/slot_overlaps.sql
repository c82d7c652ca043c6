WITH slots AS (
  SELECT DISTINCT aircraft_registration AS r, scheduled_departure AS s, scheduled_arrival AS e
  FROM maintenance_slots WHERE scheduled_arrival > scheduled_departure
), latest AS (
  SELECT DISTINCT ON (flight_id) flight_id, aircraft_registration AS r, scheduled_departure AS s, scheduled_arrival AS e
  FROM flights ORDER BY flight_id, loaded_at DESC
), pairs AS (
  SELECT a.r, a.s, a.e, 'maintenance' AS other, NULL::VARCHAR AS flight_id, b.s AS s2, b.e AS e2
  FROM slots a JOIN slots b ON a.r = b.r AND (a.s < b.s OR (a.s = b.s AND a.e < b.e)) AND b.s < a.e AND a.s < b.e
  UNION ALL
  SELECT a.r, a.s, a.e, 'flight', f.flight_id, f.s, f.e
  FROM slots a JOIN latest f ON a.r = f.r AND f.s < a.e AND a.s < f.e AND f.s < f.e
)
SELECT r AS aircraft_registration, s AS slot_start, e AS slot_end, other, flight_id, s2 AS other_start, e2 AS other_end,
       date_sub('second', greatest(s, s2), least(e, e2)) AS overlap_seconds
FROM pairs
