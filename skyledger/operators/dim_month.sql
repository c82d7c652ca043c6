-- Snowflake month dimension with its year.
SELECT DISTINCT strftime(date, '%Y-%m') AS month_id, CAST(year(date) AS INTEGER) AS year FROM ({{activity_days}})
