WITH payments AS (
    SELECT sk_id_prev, sk_id_curr, num_instalment_number,
           if(isnan(amt_instalment), NULL, amt_instalment) AS amt_instalment,
           if(isnan(amt_payment), NULL, amt_payment) AS amt_payment
    FROM installments_payments
), totals AS (
    SELECT sk_id_curr, count(*) AS applicant_rows,
           coalesce(sum(amt_instalment), 0) AS amt_instalment_actual, coalesce(sum(amt_payment), 0) AS amt_payment_done
    FROM payments
    GROUP BY sk_id_curr
)
SELECT *, amt_instalment_actual - amt_payment_done AS shortfall
FROM payments LEFT JOIN totals USING (sk_id_curr)
