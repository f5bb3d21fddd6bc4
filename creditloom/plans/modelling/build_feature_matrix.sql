WITH applications AS (
    SELECT split, COLUMNS('^(sk|target|name|code)'),
           if(isnan(COLUMNS('^(amt|cnt|days|def|ext|flag|obs|own)_')), NULL,
               COLUMNS('^(amt|cnt|days|def|ext|flag|obs|own)_'))
    FROM (SELECT 'train' AS split, * FROM application_train
          UNION ALL BY NAME
          SELECT 'test' AS split, * FROM application_test)
), monthly AS (
    SELECT sk_id_bureau, count(months_balance) AS months FROM bureau_balance GROUP BY sk_id_bureau
), loans AS (
    SELECT sk_id_curr, count(*) AS bureau_loans, avg(months) AS avg_buro_buro_count,
           nullif(sum(if(NOT isnan(amt_credit_sum_debt), amt_credit_sum_debt, 0))
                  / sum(if(NOT isnan(amt_credit_sum), amt_credit_sum, 0)), 'NaN') AS debt_credit_ratio
    FROM bureau LEFT JOIN monthly USING (sk_id_bureau)
    GROUP BY sk_id_curr
), previous AS (
    SELECT sk_id_curr, count(*) AS prev_rows,
           sum(if(NOT isnan(amt_credit), amt_credit, 0))
               - sum(if(NOT isnan(amt_application), amt_application, 0)) AS diff_credit_applied
    FROM previous_application
    GROUP BY sk_id_curr
), pos AS (
    SELECT sk_id_curr, count(*) AS pos_rows, avg(sk_dpd) AS avg_dpd FROM pos_cash_balance GROUP BY sk_id_curr
), cards AS (
    SELECT sk_id_curr, count(*) AS card_rows, avg(amt_balance) FILTER (NOT isnan(amt_balance)) AS balance
    FROM credit_card_balance
    GROUP BY sk_id_curr
), payments AS (
    SELECT sk_id_curr, count(*) AS inst_rows,
           sum(if(NOT isnan(amt_instalment), amt_instalment, 0))
               - sum(if(NOT isnan(amt_payment), amt_payment, 0)) AS inst_diff_instalment_payment
    FROM installments_payments
    GROUP BY sk_id_curr
)
SELECT split, sk_id_curr, target, bureau_loans, prev_rows, pos_rows, card_rows, inst_rows,
       debt_credit_ratio, avg_buro_buro_count, diff_credit_applied, avg_dpd,
       nullif(balance / amt_income_total, 'NaN') AS cc_bal_income_ratio,
       inst_diff_instalment_payment,
       nullif(amt_income_total / amt_credit, 'NaN') AS income_credit_perc
FROM applications
LEFT JOIN loans USING (sk_id_curr)
LEFT JOIN previous USING (sk_id_curr)
LEFT JOIN pos USING (sk_id_curr)
LEFT JOIN cards USING (sk_id_curr)
LEFT JOIN payments USING (sk_id_curr)
