-- uses: fraud_idle_depositors, fraud_deposit_spike, fraud_large_prize
WITH on_users AS (
    SELECT alert_day AS alert_date, 'idle_depositor' AS rule, user_id, deposit_amount AS amount
    FROM fraud_idle_depositors
    UNION ALL
    SELECT event_day + 1, 'deposit_spike', user_id, day_total FROM fraud_deposit_spike
), alerts AS (
    SELECT alert_date, rule, user_id AS subject_id, username AS subject_name, email, advertiser_id,
           amount
    FROM on_users JOIN dim_users USING (user_id)
    UNION ALL
    SELECT close_day + later, rule, tournament_id, game_name, NULL, NULL, prize
    FROM fraud_large_prize JOIN (VALUES
        ('Open Entry', 'open_entry_prize', 0),
        ('Progressive', 'progressive_prize', 1),
        ('Progressive', 'progressive_prize', 2)) AS due(type_name, rule, later) USING (type_name)
)
FROM alerts WHERE alert_date BETWEEN '2023-10-01' AND '2024-06-30'
