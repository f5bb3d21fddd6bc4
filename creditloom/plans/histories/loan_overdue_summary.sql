WITH months AS (
    SELECT 'pos_cash_balance' AS table_name, * FROM pos_cash_balance
    UNION ALL BY NAME
    SELECT 'credit_card_balance' AS table_name, * FROM credit_card_balance
)
SELECT table_name, sk_id_curr, sk_id_prev,
       count(*) AS row_count,
       count(*) FILTER (sk_dpd IS DISTINCT FROM 0) AS no_dpd,
       max(sk_dpd) AS max_dpd,
       max(if(isnan(cnt_instalment_mature_cum), NULL, cnt_instalment_mature_cum)) AS no_instalments
FROM months
WHERE sk_id_curr IS NOT NULL
GROUP BY table_name, sk_id_curr, sk_id_prev
