-- Star calendar: yyyyMMdd key with day, month and year.
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS time_id, CAST(day(date) AS SMALLINT) AS day,
       CAST(month(date) AS SMALLINT) AS month, CAST(year(date) AS SMALLINT) AS year
FROM ({{activity_days}})
