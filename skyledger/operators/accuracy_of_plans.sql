-- Absolute differences between planned or earlier and final values, by attribute.
WITH newest AS (SELECT flight_id, max(loaded_at) AS loaded_at FROM flights GROUP BY flight_id),
final AS (SELECT DISTINCT f.* FROM flights f JOIN newest n USING (flight_id, loaded_at)),
earlier AS (SELECT DISTINCT f.* FROM flights f JOIN newest n USING (flight_id) WHERE f.loaded_at < n.loaded_at),
pairs AS (
    SELECT 'departure' AS attribute, abs(date_diff('second', scheduled_departure, actual_departure)) / 60.0 AS error, 15 AS tolerance FROM final
    UNION ALL SELECT 'arrival', abs(date_diff('second', scheduled_arrival, actual_arrival)) / 60.0, 15 FROM final
    UNION ALL SELECT 'work_date', abs(date_diff('day', planned, execution_date)), 0 FROM forecasted_orders
    UNION ALL SELECT 'passengers', abs(CAST(e.passengers AS INT) - f.passengers), 0 FROM earlier e JOIN final f USING (flight_id)
    UNION ALL SELECT 'cabin_crew', abs(CAST(e.cabin_crew AS INT) - f.cabin_crew), 0 FROM earlier e JOIN final f USING (flight_id)
    UNION ALL SELECT 'flight_crew', abs(CAST(e.flight_crew AS INT) - f.flight_crew), 0 FROM earlier e JOIN final f USING (flight_id)
)
SELECT attribute, count(error) AS compared, CAST(avg(error) AS DOUBLE) AS mean_absolute_error,
       count(CASE WHEN error <= tolerance THEN 1 END) AS within_tolerance,
       count(CASE WHEN error <= tolerance THEN 1 END) / nullif(CAST(count(error) AS DOUBLE), 0) AS share
FROM (SELECT * FROM pairs UNION ALL
      SELECT unnest(['departure', 'arrival', 'work_date', 'passengers', 'cabin_crew', 'flight_crew']), NULL, 0)
GROUP BY attribute
