WITH days AS (
  SELECT unnest(generate_series(min(reporting_date), max(reporting_date), INTERVAL 1 DAY))::DATE AS date FROM logbook_orders
), reports AS (
  SELECT DISTINCT * FROM logbook_orders WHERE deferred
)
SELECT aircraft_registration, date, count(*) AS open_reports, count(*) FILTER (WHERE due < date) AS overdue_reports,
       min(reporting_date) AS oldest_reporting_date
FROM reports JOIN days ON date >= reporting_date AND (execution_date IS NULL OR date < execution_date)
GROUP BY aircraft_registration, date
