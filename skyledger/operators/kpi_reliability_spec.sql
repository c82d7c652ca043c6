-- Monthly delay KPIs under the prose rule (delay code, 15 min < delay < 6 h).
WITH ms AS ({{monthly_summary}}), dim AS ({{dim_aircraft}}), d AS (
    SELECT f.aircraft_registration, year(scheduled_departure) AS y, month(scheduled_departure) AS m,
           count(*) AS dy, CAST(sum(date_diff('second', scheduled_departure, actual_departure)) AS DOUBLE) / 60 AS tdd
    FROM flights f JOIN dim ON f.aircraft_registration = dim.aircraft_registration
    WHERE delay_code IS NOT NULL AND date_diff('second', scheduled_departure, actual_departure) > 900
      AND date_diff('second', scheduled_departure, actual_departure) < 21600
    GROUP BY 1, 2, 3
), j AS (
    SELECT ms.aircraft_registration, ms.year, ms.month, coalesce(ms.total_operations, 0) AS "to",
           coalesce(ms.cancellation_count, 0) AS cn, coalesce(d.dy, 0) AS dy, coalesce(d.tdd, 0) AS tdd
    FROM ms LEFT JOIN d ON ms.aircraft_registration = d.aircraft_registration AND ms.year = d.y AND ms.month = d.m
)
SELECT aircraft_registration, year, month, CAST("to" AS BIGINT) AS "to", CAST(cn AS BIGINT) AS cn,
       CAST(dy AS BIGINT) AS dy, CAST(tdd AS DOUBLE) AS tdd, 100.0 * dy / nullif("to", 0) AS dyr,
       100 - 100.0 * (dy + cn) / nullif("to", 0) AS tdr, tdd / nullif(dy, 0) AS add_minutes
FROM j
