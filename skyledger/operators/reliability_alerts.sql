-- Monthly rates per model, each joined to those of the twelve months before.
WITH sums AS (
    SELECT model, year, month, sum(coalesce(total_operations, 0)) AS flown, sum(coalesce(pilot_logbook_count, 0)) AS reports,
           sum(coalesce(delay_count, 0)) AS delayed, sum(coalesce(cancellation_count, 0)) AS cancelled
    FROM ({{monthly_summary}}) GROUP BY ALL
), rates AS (
    SELECT model, year, month, 'pilot_reports' AS measure, 100.0 * reports / nullif(flown, 0) AS rate FROM sums
    UNION ALL SELECT model, year, month, 'delays', 100.0 * delayed / nullif(flown, 0) FROM sums
    UNION ALL SELECT model, year, month, 'cancellations', 100.0 * cancelled / nullif(flown, 0) FROM sums
), levels AS (
    SELECT r.model, r.year, r.month, r.measure, any_value(r.rate) AS rate, count(b.rate) AS baseline_months,
           avg(b.rate) + 2 * stddev_samp(b.rate) AS alert_level
    FROM rates r LEFT JOIN rates b
      ON r.model IS NOT DISTINCT FROM b.model AND r.measure = b.measure
     AND (CAST(r.year AS INT) * 12 + r.month) - (CAST(b.year AS INT) * 12 + b.month) BETWEEN 1 AND 12
    GROUP BY r.model, r.year, r.month, r.measure
)
SELECT *, rate > alert_level * (1 + 1e-9) AS alert FROM levels
