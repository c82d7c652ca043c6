-- Every aircraft in every month of the activity range, idle months as phantoms.
WITH ms AS ({{monthly_summary}}), d AS ({{dim_aircraft}}), days AS ({{activity_days}}),
r AS (SELECT date_trunc('month', min(date)) AS lo, date_trunc('month', max(date)) AS hi FROM days),
months AS (SELECT year(g.generate_series) AS y, month(g.generate_series) AS m FROM r, generate_series(r.lo, r.hi, INTERVAL 1 MONTH) AS g),
grid AS (SELECT d.aircraft_registration, months.y, months.m FROM d CROSS JOIN months)
SELECT g.aircraft_registration, CAST(g.y AS SMALLINT) AS year, CAST(g.m AS SMALLINT) AS month,
       coalesce(ms.flight_hours, 0) AS fh, CAST(coalesce(ms.total_operations, 0) AS BIGINT) AS "to",
       CAST(coalesce(ms.cancellation_count, 0) AS BIGINT) AS cn, CAST(coalesce(ms.delay_count, 0) AS BIGINT) AS dy,
       coalesce(ms.total_delay_duration, 0) AS tdd, coalesce(ms.ados, 0) AS ados,
       day(last_day(make_date(CAST(g.y AS INT), CAST(g.m AS INT), 1))) - coalesce(ms.ados, 0) AS adis,
       CAST(coalesce(ms.total_logbook_count, 0) AS BIGINT) AS total_logbook_count,
       CAST(coalesce(ms.pilot_logbook_count, 0) AS BIGINT) AS pilot_logbook_count,
       ms.aircraft_registration IS NULL AS phantom
FROM grid g LEFT JOIN ms ON ms.aircraft_registration = g.aircraft_registration AND ms.year = g.y AND ms.month = g.m
