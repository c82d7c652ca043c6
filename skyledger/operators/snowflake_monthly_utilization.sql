-- Monthly utilization and reliability from the snowflake daily fact.
WITH u AS ({{fact_aircraft_utilization}}), m AS (
    SELECT aircraft_registration, strftime(date, '%Y-%m') AS month_id, CAST(year(date) AS INTEGER) AS year,
           month(date) AS mo, sum(flight_hours) AS flight_hours, sum(flight_cycles) AS flight_cycles,
           sum(delays) AS delays, sum(delayed_minutes) AS delayed_minutes, sum(cancellations) AS cancellations,
           sum(scheduled_out_of_service) AS s, sum(unscheduled_out_of_service) AS us
    FROM u GROUP BY 1, 2, 3, 4
), d AS (SELECT *, day(last_day(make_date(year, CAST(mo AS INT), 1))) - (s + us) AS dis FROM m)
SELECT aircraft_registration, month_id, year, flight_hours, CAST(flight_cycles AS BIGINT) AS flight_cycles,
       CAST(delays AS BIGINT) AS delays, delayed_minutes, CAST(cancellations AS BIGINT) AS cancellations,
       s AS scheduled_out_of_service, us AS unscheduled_out_of_service, dis AS days_in_service,
       CASE WHEN dis > 0 THEN flight_hours / dis END AS du, CASE WHEN dis > 0 THEN flight_cycles / dis END AS dc,
       100.0 * delays / nullif(flight_cycles, 0) AS dyr, 100.0 * cancellations / nullif(flight_cycles, 0) AS cnr,
       100 - 100.0 * (delays + cancellations) / nullif(flight_cycles, 0) AS tdr
FROM d
