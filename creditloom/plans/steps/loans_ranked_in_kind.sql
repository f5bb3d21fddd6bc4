SELECT *, row_number() OVER (PARTITION BY credit_type ORDER BY amt_credit_sum DESC NULLS LAST, sk_id_bureau) AS position
FROM (SELECT sk_id_bureau, credit_type, if(isnan(amt_credit_sum), NULL, amt_credit_sum) AS amt_credit_sum FROM bureau)
