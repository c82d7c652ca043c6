-- One row per reporter: person key, most frequent trimmed place, role by most frequent class.
WITH places AS (
    SELECT reporter_id, trim(execution_place) AS place, count(*) AS n
    FROM logbook_orders WHERE execution_place IS NOT NULL GROUP BY 1, 2
), top AS (
    SELECT reporter_id, place FROM (
        SELECT *, row_number() OVER (PARTITION BY reporter_id ORDER BY n DESC, place) AS rk FROM places)
    WHERE rk = 1
), roles AS (
    SELECT reporter_id, count(CASE WHEN reporter_class = 'PIREP' THEN 1 END) AS p,
           count(CASE WHEN reporter_class = 'MAREP' THEN 1 END) AS m
    FROM logbook_orders GROUP BY 1
)
SELECT lpad(CAST(r.reporter_id AS VARCHAR), 6, '0') AS person_id, t.place AS airport,
       CASE WHEN r.p > r.m THEN 'P' WHEN r.m > 0 THEN 'M' END AS role
FROM roles r LEFT JOIN top t ON r.reporter_id = t.reporter_id
