-- Freshness per table at 2025-01-01 00:00:00, one update per day.
WITH t AS (
    SELECT 'flights' AS table_name, loaded_at, scheduled_arrival AS ev FROM flights
    UNION ALL SELECT 'maintenance_events', loaded_at, start_time FROM maintenance_events
    UNION ALL SELECT 'operation_interruptions', loaded_at, start_time FROM operation_interruptions
    UNION ALL SELECT 'logbook_orders', loaded_at, CAST(reporting_date AS TIMESTAMP) FROM logbook_orders
), a AS (
    SELECT table_name, date_diff('second', loaded_at, TIMESTAMP '2025-01-01 00:00:00') / 86400.0 AS age,
           date_diff('second', ev, loaded_at) > 172800 AS late
    FROM t WHERE loaded_at <= TIMESTAMP '2025-01-01 00:00:00'
)
SELECT table_name, CAST(count(*) AS BIGINT) AS rows, avg(age) AS mean_age_days, avg(1 / (1 + age)) AS mean_score,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows
FROM a GROUP BY table_name
