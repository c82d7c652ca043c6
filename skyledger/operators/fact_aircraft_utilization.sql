-- Snowflake daily fact: flight side and per-day out-of-service side, full outer joined.
WITH dim AS ({{dim_aircraft}}), oos AS ({{out_of_service_by_day}}), fl AS (
    SELECT aircraft_registration, CAST(scheduled_departure AS DATE) AS date,
           CAST(coalesce(sum(date_diff('second', actual_departure, actual_arrival)), 0) AS DOUBLE) / 3600 AS flight_hours,
           count(CASE WHEN NOT cancelled THEN 1 END) AS flight_cycles,
           count(CASE WHEN date_diff('second', scheduled_departure, actual_departure) BETWEEN 900 AND 21600 THEN 1 END) AS delays,
           CAST(coalesce(sum(CASE WHEN date_diff('second', scheduled_departure, actual_departure) BETWEEN 900 AND 21600
                            THEN date_diff('second', scheduled_departure, actual_departure) END), 0) AS DOUBLE) / 60 AS delayed_minutes,
           count(CASE WHEN cancelled THEN 1 END) AS cancellations
    FROM flights GROUP BY 1, 2
), mx AS (
    SELECT aircraft_registration, date,
           CAST(coalesce(sum(CASE WHEN kind IN ('Maintenance', 'Revision') THEN seconds END), 0) AS DOUBLE) / 86400 AS sched,
           CAST(coalesce(sum(CASE WHEN kind IN ('Delay', 'Safety', 'AircraftOnGround') THEN seconds END), 0) AS DOUBLE) / 86400 AS unsched
    FROM oos GROUP BY 1, 2
)
SELECT coalesce(fl.aircraft_registration, mx.aircraft_registration) AS aircraft_registration,
       coalesce(fl.date, mx.date) AS date, coalesce(mx.sched, 0) AS scheduled_out_of_service,
       coalesce(mx.unsched, 0) AS unscheduled_out_of_service, coalesce(fl.flight_hours, 0) AS flight_hours,
       CAST(coalesce(fl.flight_cycles, 0) AS BIGINT) AS flight_cycles, CAST(coalesce(fl.delays, 0) AS BIGINT) AS delays,
       coalesce(fl.delayed_minutes, 0) AS delayed_minutes, CAST(coalesce(fl.cancellations, 0) AS BIGINT) AS cancellations
FROM fl FULL OUTER JOIN mx ON fl.aircraft_registration = mx.aircraft_registration AND fl.date = mx.date
WHERE coalesce(fl.aircraft_registration, mx.aircraft_registration) IN (SELECT aircraft_registration FROM dim)
