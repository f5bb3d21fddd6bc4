SELECT as_of_day, sk_id_curr,
       count(*) AS due_rows,
       count(*) FILTER (if(isnan(days_entry_payment), NULL, days_entry_payment) <= as_of_day) AS paid_rows,
       sum(if(NOT isnan(amt_instalment), amt_instalment, 0)) AS amt_due,
       coalesce(sum(if(isnan(amt_payment), NULL, amt_payment))
           FILTER (if(isnan(days_entry_payment), NULL, days_entry_payment) <= as_of_day), 0) AS amt_paid,
       amt_due - amt_paid AS diff_instalment_payment
FROM (SELECT *, unnest([0, -180, -360, -720]) AS as_of_day FROM installments_payments)
WHERE sk_id_curr IS NOT NULL AND if(isnan(days_instalment), NULL, days_instalment) <= as_of_day
GROUP BY as_of_day, sk_id_curr
