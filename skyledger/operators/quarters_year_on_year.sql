-- Quarters per model and per manufacturer, each joined to the one a year before.
WITH months AS (
    SELECT k.*, d.manufacturer, CAST(ceil(k.month / 3.0) AS SMALLINT) AS quarter
    FROM ({{kpi_reliability}}) AS k LEFT JOIN ({{dim_aircraft}}) AS d ON k.aircraft_registration = d.aircraft_registration
), named AS (
    SELECT 'model' AS level, model AS name, * EXCLUDE (model, manufacturer) FROM months
    UNION ALL BY NAME
    SELECT 'manufacturer' AS level, manufacturer AS name, * EXCLUDE (model, manufacturer) FROM months
), quarters AS (
    SELECT level, name, year, quarter, sum(fh) AS fh, CAST(sum("to") AS BIGINT) AS "to",
           CASE WHEN sum(adis) > 0 THEN sum(fh) / sum(adis) END AS du,
           100.0 * sum(dy) / nullif(sum("to"), 0) AS dyr, 100.0 * sum(cn) / nullif(sum("to"), 0) AS cnr,
           100 - 100.0 * (sum(dy) + sum(cn)) / nullif(sum("to"), 0) AS tdr
    FROM named GROUP BY level, name, year, quarter
)
SELECT q.*, b.fh AS before_fh, b."to" AS before_to, b.du AS before_du, b.dyr AS before_dyr, b.cnr AS before_cnr,
       b.tdr AS before_tdr, q.tdr - b.tdr AS tdr_change
FROM quarters q LEFT JOIN quarters b
  ON q.level = b.level AND q.name IS NOT DISTINCT FROM b.name AND q.year = b.year + 1 AND q.quarter = b.quarter
