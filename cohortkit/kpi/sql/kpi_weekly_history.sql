-- uses: unit_weeks
SELECT name AS app_name, report_date, sum(u.bookings) FILTER (back = 0) AS bookings,
       sum(u.bookings) FILTER (back = 7) AS bookings_7_days_ago,
       sum(u.bookings) FILTER (back = 14) AS bookings_14_days_ago,
       sum(u.bookings) FILTER (back = 21) AS bookings_21_days_ago,
       sum(u.bookings) FILTER (back = 28) AS bookings_28_days_ago
FROM unit_weeks u
WHERE level = 'app'
GROUP BY ALL
