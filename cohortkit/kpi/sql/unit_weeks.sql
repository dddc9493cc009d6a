-- uses: days, unit_metrics
-- For each report date, every unit's metrics of that day and of the 28 days `back`.
SELECT day AS report_date, day - event_day AS back, unit_metrics.*
FROM days JOIN unit_metrics ON event_day BETWEEN day - 28 AND day
WHERE day BETWEEN '2023-10-29' AND '2024-06-29'
