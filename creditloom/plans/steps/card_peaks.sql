SELECT sk_id_curr, sk_id_prev,
       max(if(isnan(amt_balance), NULL, amt_balance)) AS amt_balance,
       max(if(isnan(cnt_instalment_mature_cum), NULL, cnt_instalment_mature_cum)) AS cnt_instalment_mature_cum
FROM credit_card_balance
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr, sk_id_prev
