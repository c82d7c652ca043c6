-- Share of work-order rows meeting the maintenance rules; unknown results pass.
WITH people AS ({{dim_people}}), l AS (
    SELECT coalesce(execution_date >= reporting_date, true) AS l1,
           coalesce(due >= reporting_date, true) AS l2,
           coalesce(CASE WHEN mel IS NOT NULL THEN deferred ELSE true END, true) AS l3,
           coalesce(CASE WHEN reporter_class = 'PIREP' THEN p.role = 'P'
                         WHEN reporter_class = 'MAREP' THEN p.role = 'M' ELSE true END, true) AS l4
    FROM logbook_orders o LEFT JOIN people p ON lpad(CAST(o.reporter_id AS VARCHAR), 6, '0') = p.person_id
), f AS (
    SELECT coalesce(planned <= deadline, true) AS f1, coalesce(frequency > 0, true) AS f2,
           coalesce(forecasted_man_hours > 0, true) AS f3
    FROM forecasted_orders
), lc AS (
    SELECT count(*) AS checked, count(*) FILTER (WHERE l1) AS l1, count(*) FILTER (WHERE l2) AS l2,
           count(*) FILTER (WHERE l3) AS l3, count(*) FILTER (WHERE l4) AS l4,
           count(*) FILTER (WHERE l1 AND l2 AND l3 AND l4) AS "all" FROM l
), fc AS (
    SELECT count(*) AS checked, count(*) FILTER (WHERE f1) AS f1, count(*) FILTER (WHERE f2) AS f2,
           count(*) FILTER (WHERE f3) AS f3, count(*) FILTER (WHERE f1 AND f2 AND f3) AS "all" FROM f
)
SELECT 'logbook_orders' AS table_name, rule, CAST(checked AS BIGINT) AS checked, CAST(passing AS BIGINT) AS passing,
       passing / checked AS share
FROM lc UNPIVOT (passing FOR rule IN (l1, l2, l3, l4, "all"))
UNION ALL
SELECT 'forecasted_orders', rule, CAST(checked AS BIGINT), CAST(passing AS BIGINT), passing / checked
FROM fc UNPIVOT (passing FOR rule IN (f1, f2, f3, "all"))
