-- Stored daily summary (rows loaded before 2024-07-01) against a rebuild from all rows.
WITH pairs AS (
    SELECT nullif(trim(aircraft_reg_code), '') AS reg, nullif(trim(aircraft_model), '') AS model,
           nullif(trim(manufacturer), '') AS manu, count(*) AS n
    FROM fleet GROUP BY 1, 2, 3
), dim AS (
    SELECT reg AS aircraft_registration, model FROM (
        SELECT *, row_number() OVER (PARTITION BY reg ORDER BY n DESC, model ASC NULLS LAST, manu ASC NULLS LAST) AS rk
        FROM pairs) WHERE rk = 1
), f AS (
    SELECT aircraft_registration, CAST(scheduled_departure AS DATE) AS d, loaded_at < TIMESTAMP '2024-07-01 00:00:00' AS old,
           date_diff('second', actual_departure, actual_arrival) AS fs,
           date_diff('second', scheduled_departure, actual_departure) AS ds, cancelled
    FROM flights
), s AS (
    SELECT f.aircraft_registration, dim.model, CAST(year(d) AS SMALLINT) AS year, CAST(month(d) AS SMALLINT) AS month,
           CAST(day(d) AS SMALLINT) AS day, v.old_only,
           CAST(sum(fs) AS DOUBLE) / 3600 AS flight_hours,
           CAST(count(CASE WHEN NOT cancelled THEN 1 END) AS BIGINT) AS total_operations,
           CAST(count(CASE WHEN cancelled THEN 1 END) AS BIGINT) AS cn,
           CAST(count(CASE WHEN ds BETWEEN 900 AND 21600 THEN 1 END) AS BIGINT) AS dy,
           CAST(coalesce(sum(CASE WHEN ds BETWEEN 900 AND 21600 THEN ds END), 0) AS DOUBLE) / 60 AS tdd
    FROM f JOIN dim ON f.aircraft_registration = dim.aircraft_registration
    CROSS JOIN (VALUES (true), (false)) AS v(old_only)
    WHERE f.old OR NOT v.old_only
    GROUP BY f.aircraft_registration, dim.model, d, v.old_only
), o AS (SELECT * FROM s WHERE old_only), n AS (SELECT * FROM s WHERE NOT old_only)
SELECT 'stale' AS side, o.aircraft_registration, o.model, o.year, o.month, o.day, o.flight_hours, o.total_operations,
       o.cn, o.dy, o.tdd
FROM o LEFT JOIN n ON o.aircraft_registration = n.aircraft_registration AND o.year = n.year AND o.month = n.month AND o.day = n.day
WHERE n.aircraft_registration IS NULL OR o.total_operations <> n.total_operations OR o.cn <> n.cn OR o.dy <> n.dy
   OR abs(o.tdd - n.tdd) > 1e-9 * greatest(1, abs(n.tdd))
   OR (o.flight_hours IS NULL) <> (n.flight_hours IS NULL) OR abs(o.flight_hours - n.flight_hours) > 1e-9 * greatest(1, abs(n.flight_hours))
UNION ALL
SELECT 'missing', n.aircraft_registration, n.model, n.year, n.month, n.day, n.flight_hours, n.total_operations,
       n.cn, n.dy, n.tdd
FROM n LEFT JOIN o ON o.aircraft_registration = n.aircraft_registration AND o.year = n.year AND o.month = n.month AND o.day = n.day
WHERE o.aircraft_registration IS NULL OR o.total_operations <> n.total_operations OR o.cn <> n.cn OR o.dy <> n.dy
   OR abs(o.tdd - n.tdd) > 1e-9 * greatest(1, abs(n.tdd))
   OR (o.flight_hours IS NULL) <> (n.flight_hours IS NULL) OR abs(o.flight_hours - n.flight_hours) > 1e-9 * greatest(1, abs(n.flight_hours))
