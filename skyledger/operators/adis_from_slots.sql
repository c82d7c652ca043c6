-- Days in service per aircraft-month from maintenance slots split at midnights.
WITH dim AS ({{dim_aircraft}}), s AS (
    SELECT aircraft_registration, scheduled_departure AS a, scheduled_arrival AS b FROM maintenance_slots
    WHERE scheduled_arrival > scheduled_departure
      AND aircraft_registration IN (SELECT aircraft_registration FROM dim)
), d AS (
    SELECT s.*, CAST(g.generate_series AS DATE) AS date
    FROM s, generate_series(CAST(CAST(a AS DATE) AS TIMESTAMP), CAST(CAST(b - INTERVAL 1 SECOND AS DATE) AS TIMESTAMP),
                            INTERVAL 1 DAY) AS g
), p AS (
    SELECT aircraft_registration, year(date) AS y, month(date) AS m,
           date_diff('second', greatest(a, CAST(date AS TIMESTAMP)), least(b, CAST(date AS TIMESTAMP) + INTERVAL 1 DAY)) AS sec
    FROM d
)
SELECT aircraft_registration, CAST(y AS SMALLINT) AS year, CAST(m AS SMALLINT) AS month,
       CAST(sum(sec) AS DOUBLE) / 86400 AS slot_days,
       day(last_day(make_date(CAST(y AS INT), CAST(m AS INT), 1))) - CAST(sum(sec) AS DOUBLE) / 86400 AS adis_slots
FROM p GROUP BY aircraft_registration, y, m
