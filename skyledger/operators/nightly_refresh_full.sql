-- Row counts of the three stored summaries after a full rebuild.
SELECT 'daily_summary' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({{daily_summary}})
UNION ALL SELECT 'monthly_summary', count(*) FROM ({{monthly_summary}})
UNION ALL SELECT 'marep_rate_summary', count(*) FROM ({{marep_rate_summary}})
