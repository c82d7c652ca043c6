-- Missing passenger counts filled with the route mean.
WITH m AS (SELECT departure_airport, arrival_airport, avg(passengers) AS mean FROM flights GROUP BY 1, 2)
SELECT f.flight_id, f.loaded_at, coalesce(CAST(f.passengers AS DOUBLE), m.mean) AS passengers_filled,
       f.passengers IS NULL AND m.mean IS NOT NULL AS imputed
FROM flights f JOIN m ON f.departure_airport = m.departure_airport AND f.arrival_airport = m.arrival_airport
