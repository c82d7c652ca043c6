-- One row per logbook report booked to its reporting day.
SELECT work_order_id, aircraft_registration, CAST(strftime(reporting_date, '%Y%m%d') AS INTEGER) AS time_id,
       trim(execution_place) AS airport_id, reporter_id, reporter_class
FROM logbook_orders
