WITH cards AS (
    SELECT sk_id_curr, coalesce(max(if(isnan(cnt_instalment_mature_cum), NULL, cnt_instalment_mature_cum)), 0) AS paid
    FROM credit_card_balance
    GROUP BY sk_id_curr, sk_id_prev
)
SELECT sk_id_curr, trunc(sum(paid) / count(*))::BIGINT AS cc_bal_installments_per_loan
FROM cards
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
