-- Every calendar day from the first to the last activity day.
WITH d AS (
    SELECT CAST(scheduled_departure AS DATE) AS d FROM flights
    UNION ALL SELECT reporting_date FROM logbook_orders
    UNION ALL SELECT CAST(start_time AS DATE) FROM maintenance_events
    UNION ALL SELECT CAST(start_time AS DATE) FROM operation_interruptions
), r AS (SELECT min(d) AS lo, max(d) AS hi FROM d)
SELECT CAST(g.generate_series AS DATE) AS date FROM r, generate_series(r.lo, r.hi, INTERVAL 1 DAY) AS g
