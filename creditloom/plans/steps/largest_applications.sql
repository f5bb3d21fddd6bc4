WITH amounts AS (
    SELECT sk_id_curr,
           if(isnan(amt_credit), NULL, amt_credit) AS amt_credit,
           if(isnan(amt_income_total), NULL, amt_income_total) AS amt_income_total
    FROM application_test
)
SELECT *, (row_number() OVER (ORDER BY amt_credit DESC NULLS LAST, sk_id_curr))::INT AS position
FROM amounts
QUALIFY position <= 50
