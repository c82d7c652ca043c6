-- One row per trimmed registration with its most frequent (model, manufacturer).
WITH pairs AS (
    SELECT nullif(trim(aircraft_reg_code), '') AS reg, nullif(trim(aircraft_model), '') AS model,
           nullif(trim(manufacturer), '') AS manu, count(*) AS n
    FROM fleet GROUP BY 1, 2, 3
)
SELECT reg AS aircraft_registration, model, manu AS manufacturer FROM (
    SELECT *, row_number() OVER (PARTITION BY reg ORDER BY n DESC, model ASC NULLS LAST, manu ASC NULLS LAST) AS rk
    FROM pairs) WHERE rk = 1
