SELECT sk_id_curr,
       sum(if(NOT isnan(amt_credit), amt_credit, 0))
           - sum(if(NOT isnan(amt_annuity), amt_annuity, 0)) AS diff_credit_annuity
FROM previous_application
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
