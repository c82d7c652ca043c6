-- Fleet models compared with the single model the masters give a serial.
WITH m AS (
    SELECT regexp_replace(upper(trim(manufacturer_serial_number)), ' +', ' ', 'g') AS serial, trim(aircraft_model) AS model,
           source_file FROM airframe_masters
), t AS (
    SELECT serial, min(model) AS model,
           CASE WHEN count(DISTINCT source_file) = 1 AND count(source_file) = count(*) THEN min(source_file) END AS source_file
    FROM m GROUP BY serial HAVING count(DISTINCT model) = 1 AND count(model) = count(*)
), c AS (
    SELECT t.source_file, coalesce(trim(f.aircraft_model) = t.model, false) AS ok
    FROM fleet f JOIN t ON regexp_replace(upper(trim(f.manufacturer_serial_number)), ' +', ' ', 'g') = t.serial
)
SELECT source_file, CAST(count(*) AS BIGINT) AS compared, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS accurate,
       count(*) FILTER (WHERE ok) / count(*) AS accuracy FROM c GROUP BY source_file
UNION ALL
SELECT '*', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE ok) AS BIGINT), count(*) FILTER (WHERE ok) / count(*)
FROM c HAVING count(*) > 0
