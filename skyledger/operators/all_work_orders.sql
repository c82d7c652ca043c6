-- Parent scan of work orders: logbook orders and forecasted orders.
SELECT work_order_id, aircraft_registration, execution_date, execution_place, work_package, kind FROM logbook_orders
UNION ALL
SELECT work_order_id, aircraft_registration, execution_date, execution_place, work_package, kind FROM forecasted_orders
