-- uses: ledger, distinct_events
WITH cohort AS (
    SELECT user_id, real_money_date::DATE AS day FROM dim_users WHERE real_money_date IS NOT NULL
), booked AS (
    SELECT user_id, dayofweek(day) + 1 AS day_of_week, dayofyear(day) AS day_of_year,
           week(day) AS iso_week, quarter(day) AS quarter_no,
           day - DATE '2008-01-01' AS days_since_2008,
           count(DISTINCT event_day) FILTER (is_entry AND age BETWEEN 0 AND 6) AS entry_days,
           sum(if(age BETWEEN 0 AND 6, cash_fee, 0)) AS cef,
           count(*) FILTER (is_deposit AND age BETWEEN 0 AND 6) AS deposit_count,
           sum(if(age BETWEEN 0 AND 6, deposited, 0)) AS deposit_amount,
           max(if(is_entry AND age BETWEEN 7 AND 44, 1, 0)) AS retained
    FROM (SELECT *, event_day - day AS age FROM cohort LEFT JOIN ledger USING (user_id))
    GROUP BY ALL
), early AS (
    SELECT * FROM distinct_events JOIN cohort USING (user_id) WHERE event_day - day BETWEEN 0 AND 6
)
SELECT b.* EXCLUDE (retained), count(*) FILTER (event_name = 'awardRedeemEvent') AS awards,
       count(*) FILTER (event_name = 'tutorialClickEvent' AND starts_with(str_attr1, 'intro_p1_'))
           AS intro_p1_events,
       count(*) FILTER (event_name = 'tutorialClickEvent' AND starts_with(str_attr1, 'intro_p2_'))
           AS intro_p2_events,
       max(if(event_name = 'cashDeposit' AND str_attr1 = 'wallet', 1, 0)) AS used_wallet, retained
FROM booked b LEFT JOIN early USING (user_id)
GROUP BY ALL
