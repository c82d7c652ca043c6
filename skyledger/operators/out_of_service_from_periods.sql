-- Durations stored as intervals give the same seconds per day.
{{out_of_service_by_day}}
