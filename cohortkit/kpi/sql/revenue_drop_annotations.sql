-- uses: unit_weeks
WITH weeks AS (
    SELECT report_date, event_day, back, bookings,
           sum(if(back > 0, bookings, 0)) OVER (PARTITION BY report_date) AS four_weeks
    FROM unit_weeks WHERE level = 'total' AND back IN (0, 7, 14, 21, 28)
), judged AS (
    SELECT *, four_weeks - bookings AS others,
           back > 0 AND sign(others) * (3 * bookings - 1.1 * others) > 0 AS high
    FROM weeks
)
SELECT report_date, sum(bookings) FILTER (back = 0) AS revenue,
       4 * revenue / four_weeks - 1 AS pct_change,
       string_agg(event_day::VARCHAR, ',' ORDER BY back) FILTER (high) AS high_days,
       printf('Revenue is %.1f%% below its four-week mean, which was raised by high revenue on %s.',
              round(100 - 400 * revenue / four_weeks, 1),
              string_agg(event_day || ' ($' || bookings || ')', ' and ' ORDER BY back)
                  FILTER (high)) AS annotation
FROM judged
GROUP BY report_date, four_weeks
HAVING bool_or(high) AND four_weeks <> 0 AND sign(four_weeks) * (4 * revenue - 0.95 * four_weeks) <= 0
