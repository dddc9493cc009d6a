-- Every day from the first of reporting to the one after the run date.
SELECT unnest(generate_series(DATE '2023-10-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS day
