-- uses: summary_snapshots
SELECT * EXCLUDE (run_date) FROM summary_snapshots WHERE run_date = '2024-06-29'
EXCEPT
SELECT * EXCLUDE (run_date) FROM summary_snapshots WHERE run_date = '2024-06-28'
