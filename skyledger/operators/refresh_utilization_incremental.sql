-- After the increment the stored utilization fact equals a rebuild over all rows.
{{fact_aircraft_utilization}}
