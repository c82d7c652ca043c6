-- Share of flight rows meeting each business rule; a rule with a NULL input passes.
WITH r AS (
    SELECT coalesce(actual_arrival >= actual_departure, true) AS r1,
           coalesce(CASE WHEN cancelled THEN actual_departure IS NULL ELSE true END, true) AS r2,
           coalesce(substr(flight_id, 21, 6) = aircraft_registration, true) AS r3,
           coalesce(substr(flight_id, 1, 6) = strftime(scheduled_departure, '%y%m%d'), true) AS r4,
           coalesce(scheduled_arrival > scheduled_departure, true) AS r5,
           coalesce(substr(flight_id, 8, 3) = departure_airport AND substr(flight_id, 12, 3) = arrival_airport, true) AS r6
    FROM flights
), a AS (SELECT *, r1 AND r2 AND r3 AND r4 AND r5 AND r6 AS "all" FROM r)
SELECT rule, CAST(checked AS BIGINT) AS checked, CAST(passing AS BIGINT) AS passing, passing / checked AS share FROM (
    SELECT count(*) AS checked, count(*) FILTER (WHERE r1) AS r1, count(*) FILTER (WHERE r2) AS r2,
           count(*) FILTER (WHERE r3) AS r3, count(*) FILTER (WHERE r4) AS r4, count(*) FILTER (WHERE r5) AS r5,
           count(*) FILTER (WHERE r6) AS r6, count(*) FILTER (WHERE "all") AS "all" FROM a
) UNPIVOT (passing FOR rule IN (r1, r2, r3, r4, r5, r6, "all"))
