-- Summed measures at every aircraft level x time level, one branch per combination.
WITH r AS ({{kpi_reliability}}), d AS ({{dim_aircraft}}), k AS (
    SELECT r.*, d.manufacturer FROM r LEFT JOIN d ON r.aircraft_registration = d.aircraft_registration)
SELECT 'aircraft' AS level_aircraft, 'month' AS level_time, manufacturer, model, aircraft_registration, year, month,
       sum(fh) AS fh, CAST(sum("to") AS BIGINT) AS "to", CAST(sum(cn) AS BIGINT) AS cn, CAST(sum(dy) AS BIGINT) AS dy,
       sum(tdd) AS tdd, sum(ados) AS ados, sum(adis) AS adis,
       100.0 * sum(dy) / nullif(sum("to"), 0) AS dyr, 100 - 100.0 * (sum(dy) + sum(cn)) / nullif(sum("to"), 0) AS tdr
FROM k GROUP BY manufacturer, model, aircraft_registration, year, month
UNION ALL
SELECT 'aircraft' AS level_aircraft, 'year' AS level_time, manufacturer, model, aircraft_registration, year, CAST(NULL AS SMALLINT) AS month,
       sum(fh) AS fh, CAST(sum("to") AS BIGINT) AS "to", CAST(sum(cn) AS BIGINT) AS cn, CAST(sum(dy) AS BIGINT) AS dy,
       sum(tdd) AS tdd, sum(ados) AS ados, sum(adis) AS adis,
       100.0 * sum(dy) / nullif(sum("to"), 0) AS dyr, 100 - 100.0 * (sum(dy) + sum(cn)) / nullif(sum("to"), 0) AS tdr
FROM k GROUP BY manufacturer, model, aircraft_registration, year
UNION ALL
SELECT 'aircraft' AS level_aircraft, 'all' AS level_time, manufacturer, model, aircraft_registration, CAST(NULL AS SMALLINT) AS year, CAST(NULL AS SMALLINT) AS month,
       sum(fh) AS fh, CAST(sum("to") AS BIGINT) AS "to", CAST(sum(cn) AS BIGINT) AS cn, CAST(sum(dy) AS BIGINT) AS dy,
       sum(tdd) AS tdd, sum(ados) AS ados, sum(adis) AS adis,
       100.0 * sum(dy) / nullif(sum("to"), 0) AS dyr, 100 - 100.0 * (sum(dy) + sum(cn)) / nullif(sum("to"), 0) AS tdr
FROM k GROUP BY manufacturer, model, aircraft_registration
UNION ALL
SELECT 'model' AS level_aircraft, 'month' AS level_time, manufacturer, model, CAST(NULL AS VARCHAR) AS aircraft_registration, year, month,
       sum(fh) AS fh, CAST(sum("to") AS BIGINT) AS "to", CAST(sum(cn) AS BIGINT) AS cn, CAST(sum(dy) AS BIGINT) AS dy,
       sum(tdd) AS tdd, sum(ados) AS ados, sum(adis) AS adis,
       100.0 * sum(dy) / nullif(sum("to"), 0) AS dyr, 100 - 100.0 * (sum(dy) + sum(cn)) / nullif(sum("to"), 0) AS tdr
FROM k GROUP BY manufacturer, model, year, month
UNION ALL
SELECT 'model' AS level_aircraft, 'year' AS level_time, manufacturer, model, CAST(NULL AS VARCHAR) AS aircraft_registration, year, CAST(NULL AS SMALLINT) AS month,
       sum(fh) AS fh, CAST(sum("to") AS BIGINT) AS "to", CAST(sum(cn) AS BIGINT) AS cn, CAST(sum(dy) AS BIGINT) AS dy,
       sum(tdd) AS tdd, sum(ados) AS ados, sum(adis) AS adis,
       100.0 * sum(dy) / nullif(sum("to"), 0) AS dyr, 100 - 100.0 * (sum(dy) + sum(cn)) / nullif(sum("to"), 0) AS tdr
FROM k GROUP BY manufacturer, model, year
UNION ALL
SELECT 'model' AS level_aircraft, 'all' AS level_time, manufacturer, model, CAST(NULL AS VARCHAR) AS aircraft_registration, CAST(NULL AS SMALLINT) AS year, CAST(NULL AS SMALLINT) AS month,
       sum(fh) AS fh, CAST(sum("to") AS BIGINT) AS "to", CAST(sum(cn) AS BIGINT) AS cn, CAST(sum(dy) AS BIGINT) AS dy,
       sum(tdd) AS tdd, sum(ados) AS ados, sum(adis) AS adis,
       100.0 * sum(dy) / nullif(sum("to"), 0) AS dyr, 100 - 100.0 * (sum(dy) + sum(cn)) / nullif(sum("to"), 0) AS tdr
FROM k GROUP BY manufacturer, model
UNION ALL
SELECT 'manufacturer' AS level_aircraft, 'month' AS level_time, manufacturer, CAST(NULL AS VARCHAR) AS model, CAST(NULL AS VARCHAR) AS aircraft_registration, year, month,
       sum(fh) AS fh, CAST(sum("to") AS BIGINT) AS "to", CAST(sum(cn) AS BIGINT) AS cn, CAST(sum(dy) AS BIGINT) AS dy,
       sum(tdd) AS tdd, sum(ados) AS ados, sum(adis) AS adis,
       100.0 * sum(dy) / nullif(sum("to"), 0) AS dyr, 100 - 100.0 * (sum(dy) + sum(cn)) / nullif(sum("to"), 0) AS tdr
FROM k GROUP BY manufacturer, year, month
UNION ALL
SELECT 'manufacturer' AS level_aircraft, 'year' AS level_time, manufacturer, CAST(NULL AS VARCHAR) AS model, CAST(NULL AS VARCHAR) AS aircraft_registration, year, CAST(NULL AS SMALLINT) AS month,
       sum(fh) AS fh, CAST(sum("to") AS BIGINT) AS "to", CAST(sum(cn) AS BIGINT) AS cn, CAST(sum(dy) AS BIGINT) AS dy,
       sum(tdd) AS tdd, sum(ados) AS ados, sum(adis) AS adis,
       100.0 * sum(dy) / nullif(sum("to"), 0) AS dyr, 100 - 100.0 * (sum(dy) + sum(cn)) / nullif(sum("to"), 0) AS tdr
FROM k GROUP BY manufacturer, year
UNION ALL
SELECT 'manufacturer' AS level_aircraft, 'all' AS level_time, manufacturer, CAST(NULL AS VARCHAR) AS model, CAST(NULL AS VARCHAR) AS aircraft_registration, CAST(NULL AS SMALLINT) AS year, CAST(NULL AS SMALLINT) AS month,
       sum(fh) AS fh, CAST(sum("to") AS BIGINT) AS "to", CAST(sum(cn) AS BIGINT) AS cn, CAST(sum(dy) AS BIGINT) AS dy,
       sum(tdd) AS tdd, sum(ados) AS ados, sum(adis) AS adis,
       100.0 * sum(dy) / nullif(sum("to"), 0) AS dyr, 100 - 100.0 * (sum(dy) + sum(cn)) / nullif(sum("to"), 0) AS tdr
FROM k GROUP BY manufacturer
UNION ALL
SELECT 'all' AS level_aircraft, 'month' AS level_time, CAST(NULL AS VARCHAR) AS manufacturer, CAST(NULL AS VARCHAR) AS model, CAST(NULL AS VARCHAR) AS aircraft_registration, year, month,
       sum(fh) AS fh, CAST(sum("to") AS BIGINT) AS "to", CAST(sum(cn) AS BIGINT) AS cn, CAST(sum(dy) AS BIGINT) AS dy,
       sum(tdd) AS tdd, sum(ados) AS ados, sum(adis) AS adis,
       100.0 * sum(dy) / nullif(sum("to"), 0) AS dyr, 100 - 100.0 * (sum(dy) + sum(cn)) / nullif(sum("to"), 0) AS tdr
FROM k GROUP BY year, month
UNION ALL
SELECT 'all' AS level_aircraft, 'year' AS level_time, CAST(NULL AS VARCHAR) AS manufacturer, CAST(NULL AS VARCHAR) AS model, CAST(NULL AS VARCHAR) AS aircraft_registration, year, CAST(NULL AS SMALLINT) AS month,
       sum(fh) AS fh, CAST(sum("to") AS BIGINT) AS "to", CAST(sum(cn) AS BIGINT) AS cn, CAST(sum(dy) AS BIGINT) AS dy,
       sum(tdd) AS tdd, sum(ados) AS ados, sum(adis) AS adis,
       100.0 * sum(dy) / nullif(sum("to"), 0) AS dyr, 100 - 100.0 * (sum(dy) + sum(cn)) / nullif(sum("to"), 0) AS tdr
FROM k GROUP BY year
UNION ALL
SELECT 'all' AS level_aircraft, 'all' AS level_time, CAST(NULL AS VARCHAR) AS manufacturer, CAST(NULL AS VARCHAR) AS model, CAST(NULL AS VARCHAR) AS aircraft_registration, CAST(NULL AS SMALLINT) AS year, CAST(NULL AS SMALLINT) AS month,
       sum(fh) AS fh, CAST(sum("to") AS BIGINT) AS "to", CAST(sum(cn) AS BIGINT) AS cn, CAST(sum(dy) AS BIGINT) AS dy,
       sum(tdd) AS tdd, sum(ados) AS ados, sum(adis) AS adis,
       100.0 * sum(dy) / nullif(sum("to"), 0) AS dyr, 100 - 100.0 * (sum(dy) + sum(cn)) / nullif(sum("to"), 0) AS tdr
FROM k
