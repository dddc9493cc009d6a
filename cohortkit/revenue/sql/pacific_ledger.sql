-- uses: ledger
-- The ledger with Pacific times. DuckDB reads a repeated hour as its later instant, so the
-- instant an hour before is taken wherever that shows the same Eastern time.
SELECT * EXCLUDE (instant),
       if((instant - INTERVAL 1 HOUR) AT TIME ZONE 'America/New_York' = trans_date,
          instant - INTERVAL 1 HOUR, instant) AT TIME ZONE 'America/Los_Angeles' AS pacific_time
FROM (SELECT *, trans_date AT TIME ZONE 'America/New_York' AS instant FROM ledger)
