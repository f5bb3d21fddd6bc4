WITH loans AS (
    SELECT sk_id_bureau, sk_id_curr,
           if(NOT isnan(amt_credit_sum), amt_credit_sum, 0) AS amt_credit_sum,
           if(NOT isnan(amt_credit_sum_debt), amt_credit_sum_debt, 0) AS amt_credit_sum_debt
    FROM bureau
), totals AS (
    SELECT sk_id_curr, count(*) AS loan_count,
           sum(amt_credit_sum) AS total_customer_credit, sum(amt_credit_sum_debt) AS total_customer_debt
    FROM loans
    GROUP BY sk_id_curr
), monthly AS (
    SELECT sk_id_bureau, count(months_balance) AS avg_buro_buro_count, avg(months_balance) AS avg_buro_months_balance
    FROM bureau_balance
    GROUP BY sk_id_bureau
)
SELECT * FROM loans LEFT JOIN totals USING (sk_id_curr) LEFT JOIN monthly USING (sk_id_bureau)
