-- Flight rows meeting the declared NOT NULL, kind and width rules.
SELECT * FROM flights
WHERE flight_id IS NOT NULL AND aircraft_registration IS NOT NULL AND scheduled_departure IS NOT NULL
  AND scheduled_arrival IS NOT NULL AND kind IS NOT NULL AND departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
  AND kind IN ('Flight', 'Maintenance', 'Buffer', 'Spare')
  AND length(rtrim(flight_id)) <= 26 AND length(rtrim(aircraft_registration)) <= 6
  AND length(rtrim(departure_airport)) <= 3 AND length(rtrim(arrival_airport)) <= 3
  AND coalesce(length(rtrim(delay_code)) <= 2, true)
