-- Monthly summary re-keyed to serial number through one-to-one fleet pairs.
WITH ms AS ({{monthly_summary}}), p AS (
    SELECT DISTINCT trim(aircraft_reg_code) AS reg, regexp_replace(upper(trim(manufacturer_serial_number)), ' +', ' ', 'g') AS serial
    FROM fleet WHERE manufacturer_serial_number IS NOT NULL
), u AS (
    SELECT reg, serial FROM p
    WHERE reg IN (SELECT reg FROM p GROUP BY reg HAVING count(*) = 1)
      AND serial IN (SELECT serial FROM p GROUP BY serial HAVING count(*) = 1)
)
SELECT u.serial AS serial_number, year, month, flight_hours, total_operations, cancellation_count, delay_count,
       total_delay_duration, adoss, adosu, ados, adis, total_logbook_count, pilot_logbook_count
FROM ms JOIN u ON ms.aircraft_registration = u.reg
