-- Children of the fleet hierarchy with several parents or none.
WITH f AS (
    SELECT nullif(trim(aircraft_reg_code), '') AS reg, nullif(trim(aircraft_model), '') AS model,
           nullif(trim(manufacturer), '') AS manu FROM fleet
), p AS (
    SELECT DISTINCT 'registration_model' AS level, reg AS child, model AS parent FROM f WHERE reg IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'model_manufacturer', model, manu FROM f WHERE model IS NOT NULL
), g AS (
    SELECT level, child, count(parent) AS n, string_agg(parent, '|' ORDER BY parent) AS parents FROM p GROUP BY level, child
)
SELECT level, child, CASE WHEN n >= 2 THEN 'not_disjoint' ELSE 'not_complete' END AS issue,
       CAST(n AS BIGINT) AS parent_count, CASE WHEN n >= 2 THEN parents END AS parents
FROM g WHERE n <> 1
