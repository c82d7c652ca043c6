-- Monthly summary per aircraft and month: flights, out-of-service events and
-- logbook reports stacked as dated rows and reduced by one grouping.
WITH activity AS (
    SELECT aircraft_registration AS reg, CAST(scheduled_departure AS DATE) AS dated, 'flight' AS what, cancelled,
           date_diff('second', actual_departure, actual_arrival) AS flown,
           date_diff('second', scheduled_departure, actual_departure) AS late,
           NULL AS planned, NULL AS unplanned, NULL AS class
    FROM flights
    UNION ALL BY NAME
    SELECT aircraft_registration AS reg, CAST(start_time AS DATE) AS dated, 'event' AS what,
           CASE WHEN kind IN ('Maintenance', 'Revision') THEN duration_seconds ELSE 0 END AS planned,
           CASE WHEN kind IN ('Delay', 'Safety', 'AircraftOnGround') THEN duration_seconds ELSE 0 END AS unplanned
    FROM (SELECT * FROM maintenance_events UNION ALL BY NAME SELECT * FROM operation_interruptions)
    WHERE start_time IS NOT NULL
    UNION ALL BY NAME
    SELECT aircraft_registration AS reg, reporting_date AS dated, 'report' AS what, reporter_class AS class
    FROM logbook_orders
), totals AS (
    SELECT reg, date_trunc('month', dated) AS first_day, CAST(sum(flown) AS DOUBLE) / 3600 AS flight_hours,
           count(*) FILTER (what = 'flight') AS flights, count(*) FILTER (NOT cancelled) AS operated,
           count(*) FILTER (cancelled) AS cancelled, count(*) FILTER (late BETWEEN 900 AND 21600) AS delayed,
           CAST(coalesce(sum(late) FILTER (late BETWEEN 900 AND 21600), 0) AS DOUBLE) / 60 AS minutes_late,
           count(*) FILTER (what = 'event') AS events, CAST(sum(planned) AS DOUBLE) / 86400 AS adoss,
           CAST(sum(unplanned) AS DOUBLE) / 86400 AS adosu, count(*) FILTER (what = 'report') AS reports,
           count(*) FILTER (class = 'PIREP') AS pilot_reports
    FROM activity GROUP BY ALL
)
SELECT reg AS aircraft_registration, model, CAST(year(first_day) AS SMALLINT) AS year, CAST(month(first_day) AS SMALLINT) AS month,
       flight_hours, CASE WHEN flights > 0 THEN operated END AS total_operations,
       CASE WHEN flights > 0 THEN cancelled END AS cancellation_count, CASE WHEN flights > 0 THEN delayed END AS delay_count,
       CASE WHEN flights > 0 THEN minutes_late END AS total_delay_duration, adoss, adosu, adoss + adosu AS ados,
       CASE WHEN events > 0 THEN day(last_day(first_day)) - coalesce(adoss + adosu, 0) END AS adis,
       CASE WHEN reports > 0 THEN reports END AS total_logbook_count, CASE WHEN reports > 0 THEN pilot_reports END AS pilot_logbook_count
FROM totals JOIN ({{dim_aircraft}}) AS aircraft ON reg = aircraft.aircraft_registration
