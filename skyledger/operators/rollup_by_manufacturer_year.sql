-- Reliability per manufacturer and year, ratios recomputed from summed measures.
WITH k AS ({{kpi_reliability}}), d AS ({{dim_aircraft}}), s AS (
    SELECT d.manufacturer, k.year, count(DISTINCT k.aircraft_registration) AS aircraft, sum(fh) AS fh, sum("to") AS "to",
           sum(cn) AS cn, sum(dy) AS dy, sum(tdd) AS tdd, sum(ados) AS ados, sum(adis) AS adis
    FROM k LEFT JOIN d ON k.aircraft_registration = d.aircraft_registration GROUP BY d.manufacturer, k.year
)
SELECT manufacturer, year, CAST(aircraft AS BIGINT) AS aircraft, fh, CAST("to" AS BIGINT) AS "to", CAST(cn AS BIGINT) AS cn,
       CAST(dy AS BIGINT) AS dy, tdd, ados, adis,
       CASE WHEN adis > 0 THEN fh / adis END AS du, CASE WHEN adis > 0 THEN "to" / adis END AS dc,
       100.0 * dy / nullif("to", 0) AS dyr, 100.0 * cn / nullif("to", 0) AS cnr,
       100 - 100.0 * (dy + cn) / nullif("to", 0) AS tdr, tdd / nullif(dy, 0) AS add_minutes
FROM s
