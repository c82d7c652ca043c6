-- Parent scan of slots including flights and maintenance slots.
SELECT aircraft_registration, scheduled_departure, scheduled_arrival, kind, 'slots' AS source FROM slots
UNION ALL SELECT aircraft_registration, scheduled_departure, scheduled_arrival, kind, 'flights' FROM flights
UNION ALL SELECT aircraft_registration, scheduled_departure, scheduled_arrival, kind, 'maintenance_slots' FROM maintenance_slots
