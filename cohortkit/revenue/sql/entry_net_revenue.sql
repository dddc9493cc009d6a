-- uses: pacific_ledger, entry_device_asof
WITH paid_out AS (
    SELECT product_id AS tournament_id, count(*) FILTER (is_entry) AS total_entries,
           sum(won) AS total_winnings, max(pacific_time) FILTER (is_prize) AS close_time
    FROM pacific_ledger GROUP BY ALL HAVING bool_or(is_prize)
), scaled AS (
    SELECT *, ((cef * total_entries - total_winnings) * 10000)::HUGEINT AS net
    FROM entry_device_asof JOIN paid_out USING (tournament_id)
)
SELECT int_trans_id, user_id, tournament_id, idfv, channel, cef, total_entries, total_winnings,
       close_time,
       (sign(net) * ((2 * abs(net) + total_entries) // (2 * total_entries)))::BIGINT * 0.0001
           AS entry_nar
FROM scaled
