-- Monthly reliability KPIs after filling missing measures with 0.
WITH ms AS ({{monthly_summary}}), f AS (
    SELECT aircraft_registration, model, year, month, coalesce(flight_hours, 0) AS fh,
           coalesce(total_operations, 0) AS "to", coalesce(cancellation_count, 0) AS cn,
           coalesce(delay_count, 0) AS dy, coalesce(total_delay_duration, 0) AS tdd,
           coalesce(adoss, 0) AS adoss, coalesce(adosu, 0) AS adosu,
           day(last_day(make_date(CAST(year AS INT), CAST(month AS INT), 1))) AS dim
    FROM ms
), g AS (SELECT *, adoss + adosu AS ados, dim - (adoss + adosu) AS adis FROM f)
SELECT aircraft_registration, model, year, month, CAST(fh AS DOUBLE) AS fh, CAST("to" AS BIGINT) AS "to",
       CAST(cn AS BIGINT) AS cn, CAST(dy AS BIGINT) AS dy, CAST(tdd AS DOUBLE) AS tdd,
       CAST(adoss AS DOUBLE) AS adoss, CAST(adosu AS DOUBLE) AS adosu, CAST(ados AS DOUBLE) AS ados,
       CAST(adis AS DOUBLE) AS adis,
       CASE WHEN adis > 0 THEN fh / adis END AS du, CASE WHEN adis > 0 THEN "to" / adis END AS dc,
       100.0 * dy / nullif("to", 0) AS dyr, 100.0 * cn / nullif("to", 0) AS cnr,
       100 - 100.0 * (dy + cn) / nullif("to", 0) AS tdr,
       tdd / nullif(dy, 0) AS add_minutes, 10 * tdd / nullif(dy, 0) AS add_x10
FROM g
