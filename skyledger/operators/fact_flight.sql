-- One row per flights row with durations in seconds and the prose-rule flags.
SELECT flight_id, aircraft_registration,
       CAST(strftime(CAST(scheduled_departure AS DATE), '%Y%m%d') AS INTEGER) AS time_id,
       departure_airport AS airport_id,
       date_diff('second', actual_departure, actual_arrival) AS flight_seconds,
       date_diff('second', scheduled_departure, actual_departure) AS delay_seconds,
       cancelled,
       coalesce(delay_code IS NOT NULL AND date_diff('second', scheduled_departure, actual_departure) > 900
                AND date_diff('second', scheduled_departure, actual_departure) < 21600, false) AS delayed,
       actual_departure IS NOT NULL AS departed
FROM flights
