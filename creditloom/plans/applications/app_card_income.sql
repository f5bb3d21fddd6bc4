WITH applications AS (
    SELECT split, COLUMNS('^(sk|target|name|code)'),
           if(isnan(COLUMNS('^(amt|cnt|days|def|ext|flag|obs|own)_')), NULL,
               COLUMNS('^(amt|cnt|days|def|ext|flag|obs|own)_'))
    FROM (SELECT 'train' AS split, * FROM application_train
          UNION ALL BY NAME
          SELECT 'test' AS split, * FROM application_test)
), cards AS (
    SELECT sk_id_curr, avg(amt_balance) FILTER (NOT isnan(amt_balance)) AS balance,
           avg(amt_drawings_atm_current) FILTER (NOT isnan(amt_drawings_atm_current)) AS cash
    FROM credit_card_balance
    GROUP BY sk_id_curr
)
SELECT split, sk_id_curr,
       nullif(balance / amt_income_total, 'NaN') AS cc_bal_income_ratio,
       nullif(cash / amt_income_total, 'NaN') AS cc_payment_income_ratio
FROM applications
LEFT JOIN cards USING (sk_id_curr)
