-- Fleet registrations resolved to model and master file through normalized serials.
WITH pairs AS (
    SELECT DISTINCT trim(aircraft_reg_code) AS aircraft_registration,
           regexp_replace(upper(trim(manufacturer_serial_number)), ' +', ' ', 'g') AS serial_number
    FROM fleet WHERE manufacturer_serial_number IS NOT NULL
), m AS (
    SELECT regexp_replace(upper(trim(manufacturer_serial_number)), ' +', ' ', 'g') AS serial_number,
           trim(aircraft_model) AS model, source_file
    FROM airframe_masters
), t AS (
    SELECT serial_number,
           CASE WHEN count(DISTINCT model) = 1 AND count(model) = count(*) THEN min(model) END AS model,
           CASE WHEN count(DISTINCT source_file) = 1 AND count(source_file) = count(*) THEN min(source_file) END AS source_file
    FROM m GROUP BY 1
)
SELECT p.aircraft_registration, p.serial_number, t.model, t.source_file
FROM pairs p LEFT JOIN t ON p.serial_number = t.serial_number
