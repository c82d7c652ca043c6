-- After the increment the stored monthly summary equals a rebuild over all rows.
{{monthly_summary}}
