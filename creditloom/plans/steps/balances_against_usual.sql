WITH months AS (
    SELECT sk_id_prev, sk_id_curr, months_balance, if(isnan(amt_balance), NULL, amt_balance) AS amt_balance
    FROM credit_card_balance
), usual AS (
    SELECT sk_id_curr, avg(amt_balance) AS mean_balance, max(amt_balance) AS peak_balance
    FROM months GROUP BY sk_id_curr
)
SELECT * FROM months LEFT JOIN usual USING (sk_id_curr)
