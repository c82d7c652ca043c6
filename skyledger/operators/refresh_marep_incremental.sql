-- After the increment the stored rates are those of a rebuild from all rows.
{{marep_rate_summary}}
