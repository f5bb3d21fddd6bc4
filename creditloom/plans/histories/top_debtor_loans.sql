WITH loans AS (
    SELECT sk_id_bureau, sk_id_curr, if(NOT isnan(amt_credit_sum_debt), amt_credit_sum_debt, 0) AS debt
    FROM bureau
    WHERE sk_id_curr IS NOT NULL
), debtors AS (
    SELECT sk_id_curr, sum(debt) AS total_debt,
           (row_number() OVER (ORDER BY sum(debt) DESC, sk_id_curr))::INT AS position
    FROM loans
    GROUP BY sk_id_curr
)
SELECT * FROM loans JOIN debtors USING (sk_id_curr) WHERE position <= 50
