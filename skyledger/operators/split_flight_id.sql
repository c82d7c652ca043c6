-- Flight id parts by position and whether every row with the id agrees.
WITH p AS (
    SELECT *, CASE WHEN length(flight_id) = 26 THEN try_strptime(substr(flight_id, 1, 6), '%y%m%d') END AS ts,
           CASE WHEN length(flight_id) = 26 THEN substr(flight_id, 8, 3) END AS origin,
           CASE WHEN length(flight_id) = 26 THEN substr(flight_id, 12, 3) END AS destination,
           CASE WHEN length(flight_id) = 26 THEN substr(flight_id, 16, 4) END AS flight_number,
           CASE WHEN length(flight_id) = 26 THEN substr(flight_id, 21, 6) END AS registration
    FROM flights
)
SELECT flight_id, CAST(ts AS DATE) AS id_date, origin, destination, flight_number, registration,
       bool_and(coalesce(origin = departure_airport AND destination = arrival_airport
                         AND registration = aircraft_registration
                         AND CAST(ts AS DATE) = CAST(scheduled_departure AS DATE), false)) AS matches
FROM p GROUP BY flight_id, ts, origin, destination, flight_number, registration
