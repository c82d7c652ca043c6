-- Violations per table and check, combining the individual checks.
WITH nn AS ({{check_not_null}}), pk AS ({{check_primary_key}}), fk AS ({{check_foreign_key}}),
dm AS ({{check_domain}}), wd AS ({{check_width}}), cf AS ({{consistency_flights}}), cw AS ({{consistency_work_orders}}),
v AS (
    SELECT table_name, 'not_null' AS "check", sum(null_rows) AS v FROM nn GROUP BY 1
    UNION ALL SELECT table_name, 'primary_key', sum(rows) FROM pk GROUP BY 1
    UNION ALL SELECT child_table, 'foreign_key', sum(rows) FROM fk GROUP BY 1
    UNION ALL SELECT table_name, 'domain', sum(rows) FROM dm GROUP BY 1
    UNION ALL SELECT table_name, 'width', sum(rows) FROM wd GROUP BY 1
    UNION ALL SELECT 'flights', 'consistency', checked - passing FROM cf WHERE rule = 'all'
    UNION ALL SELECT table_name, 'consistency', checked - passing FROM cw WHERE rule = 'all'
), pairs(table_name, "check") AS (VALUES
    ('fleet', 'not_null'), ('flights', 'not_null'), ('maintenance_events', 'not_null'),
    ('operation_interruptions', 'not_null'), ('logbook_orders', 'not_null'),
    ('fleet', 'primary_key'), ('airframe_masters', 'primary_key'), ('flights', 'primary_key'),
    ('maintenance_events', 'primary_key'), ('operation_interruptions', 'primary_key'), ('logbook_orders', 'primary_key'),
    ('forecasted_orders', 'primary_key'), ('work_packages', 'primary_key'),
    ('flights', 'foreign_key'), ('slots', 'foreign_key'), ('maintenance_slots', 'foreign_key'),
    ('maintenance_events', 'foreign_key'), ('operation_interruptions', 'foreign_key'), ('logbook_orders', 'foreign_key'),
    ('forecasted_orders', 'foreign_key'),
    ('slots', 'domain'), ('flights', 'domain'), ('maintenance_slots', 'domain'), ('maintenance_events', 'domain'),
    ('operation_interruptions', 'domain'), ('logbook_orders', 'domain'), ('forecasted_orders', 'domain'),
    ('fleet', 'width'), ('flights', 'width'), ('maintenance_events', 'width'), ('operation_interruptions', 'width'),
    ('logbook_orders', 'width'),
    ('flights', 'consistency'), ('logbook_orders', 'consistency'), ('forecasted_orders', 'consistency')
), totals AS (
    SELECT 'fleet' AS table_name, count(*) AS n FROM fleet UNION ALL SELECT 'airframe_masters', count(*) FROM airframe_masters
    UNION ALL SELECT 'slots', count(*) FROM slots UNION ALL SELECT 'maintenance_slots', count(*) FROM maintenance_slots
    UNION ALL SELECT 'flights', count(*) FROM flights UNION ALL SELECT 'maintenance_events', count(*) FROM maintenance_events
    UNION ALL SELECT 'operation_interruptions', count(*) FROM operation_interruptions
    UNION ALL SELECT 'logbook_orders', count(*) FROM logbook_orders
    UNION ALL SELECT 'forecasted_orders', count(*) FROM forecasted_orders UNION ALL SELECT 'work_packages', count(*) FROM work_packages
)
SELECT p.table_name, p."check", CAST(coalesce(v.v, 0) AS BIGINT) AS violations, CAST(t.n AS BIGINT) AS total_rows
FROM pairs p LEFT JOIN v ON p.table_name = v.table_name AND p."check" = v."check"
LEFT JOIN totals t ON p.table_name = t.table_name
