-- uses: unit_weeks
SELECT report_date, level, name, metric,
       coalesce(sum(part) FILTER (back = 0) / nullif(sum(whole) FILTER (back = 0), 0), 0)
           AS current_value,
       coalesce(sum(part) FILTER (back > 0) / nullif(sum(whole) FILTER (back > 0), 0), 0)
           AS baseline,
       coalesce((current_value - baseline) / nullif(baseline, 0), 0) AS delta
FROM (
    SELECT *,
           unnest(['payer_rate', 'day1_retention', 'day7_retention', 'day30_retention']) AS metric,
           unnest([payers, day1_retained, day7_retained, day30_retained]) AS part,
           unnest([daily_active_users, day1_installs, day7_installs, day30_installs]) AS whole
    FROM unit_weeks WHERE back IN (0, 7, 14, 21, 28)
)
GROUP BY report_date, level, name, metric
