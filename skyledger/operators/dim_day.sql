-- Snowflake day dimension with its 'yyyy-MM' month key.
SELECT date, strftime(date, '%Y-%m') AS month_id FROM ({{activity_days}})
