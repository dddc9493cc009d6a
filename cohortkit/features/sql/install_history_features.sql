-- uses: first_events, first_week_events, ledger, distinct_events
WITH seen AS (
    SELECT idfv, user_id, min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM first_week_events WHERE user_id IS NOT NULL GROUP BY ALL
), paid AS (
    SELECT s.*, sum(if(trans_date < first_seen, cash_fee, 0)) AS fees
    FROM seen s LEFT JOIN ledger USING (user_id) GROUP BY ALL
), earlier AS (
    SELECT idfv, count(*) AS users, sum(fees) AS prior_cef,
           first(fees ORDER BY last_seen DESC, user_id) AS last_user_prior_cef
    FROM paid GROUP BY ALL
), elsewhere AS (
    SELECT d.idfv, count(DISTINCT app_name) AS other_apps, count(*) AS other_purchases,
           sum(num_attr1) AS other_revenue
    FROM (SELECT DISTINCT idfv, synthetic_id, installed_app, install_time FROM first_week_events) d
    JOIN distinct_events USING (synthetic_id)
    WHERE event_name = 'iapPurchase' AND app_name <> installed_app
      AND event_day - install_time::DATE BETWEEN -730 AND 7
    GROUP BY ALL
)
SELECT idfv, coalesce(COLUMNS(* EXCLUDE (idfv)), 0) AS "\0"
FROM (SELECT idfv FROM first_events) LEFT JOIN earlier USING (idfv) LEFT JOIN elsewhere USING (idfv)
