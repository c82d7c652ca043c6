-- Aircraft-months where star and snowflake measures disagree (missing and NULL as 0).
WITH s AS ({{monthly_summary}}), w AS ({{snowflake_monthly_utilization}}), j AS (
    SELECT coalesce(s.aircraft_registration, w.aircraft_registration) AS aircraft_registration,
           coalesce(s.year, CAST(substr(w.month_id, 1, 4) AS SMALLINT)) AS year,
           coalesce(s.month, CAST(substr(w.month_id, 6, 2) AS SMALLINT)) AS month,
           coalesce(s.flight_hours, 0) AS star_flight_hours, coalesce(w.flight_hours, 0) AS snow_flight_hours,
           CAST(coalesce(s.total_operations, 0) AS BIGINT) AS star_operations, CAST(coalesce(w.flight_cycles, 0) AS BIGINT) AS snow_cycles,
           CAST(coalesce(s.delay_count, 0) AS BIGINT) AS star_delays, CAST(coalesce(w.delays, 0) AS BIGINT) AS snow_delays,
           CAST(coalesce(s.cancellation_count, 0) AS BIGINT) AS star_cancellations,
           CAST(coalesce(w.cancellations, 0) AS BIGINT) AS snow_cancellations,
           coalesce(s.ados, 0) AS star_ados,
           coalesce(w.scheduled_out_of_service + w.unscheduled_out_of_service, 0) AS snow_ados
    FROM s FULL OUTER JOIN w ON s.aircraft_registration = w.aircraft_registration
        AND s.year = CAST(substr(w.month_id, 1, 4) AS SMALLINT) AND s.month = CAST(substr(w.month_id, 6, 2) AS SMALLINT)
)
SELECT * FROM j
WHERE (CASE WHEN star_flight_hours = 0 OR snow_flight_hours = 0 THEN abs(star_flight_hours - snow_flight_hours) > 1e-9
            ELSE abs(star_flight_hours - snow_flight_hours) > 1e-9 * greatest(abs(star_flight_hours), abs(snow_flight_hours)) END)
   OR star_operations <> snow_cycles OR star_delays <> snow_delays OR star_cancellations <> snow_cancellations
   OR (CASE WHEN star_ados = 0 OR snow_ados = 0 THEN abs(star_ados - snow_ados) > 1e-9
            ELSE abs(star_ados - snow_ados) > 1e-9 * greatest(abs(star_ados), abs(snow_ados)) END)
