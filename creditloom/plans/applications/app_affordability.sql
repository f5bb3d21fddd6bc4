WITH applications AS (
    SELECT split, COLUMNS('^(sk|target|name|code)'),
           if(isnan(COLUMNS('^(amt|cnt|days|def|ext|flag|obs|own)_')), NULL,
               COLUMNS('^(amt|cnt|days|def|ext|flag|obs|own)_'))
    FROM (SELECT 'train' AS split, * FROM application_train
          UNION ALL BY NAME
          SELECT 'test' AS split, * FROM application_test)
), grouped AS (
    SELECT *, CASE WHEN code_gender IN (SELECT code_gender FROM application_train) THEN code_gender END AS gender
    FROM applications
), filled AS (
    SELECT *, coalesce(amt_annuity, median(amt_annuity) OVER peers) AS annuity
    FROM grouped
    WINDOW peers AS (PARTITION BY split, gender)
)
SELECT split, sk_id_curr,
       annuity AS amt_annuity,
       amt_income_total - amt_goods_price AS cost_income,
       nullif((annuity + amt_income_total - amt_goods_price) / amt_credit, 'NaN') AS ratio_of_debt_credit,
       nullif((annuity + amt_income_total - amt_goods_price) / (annuity + amt_income_total),
           'NaN') AS income_debt_ratio,
       nullif(amt_income_total / amt_credit, 'NaN') AS income_credit_perc,
       nullif(annuity / amt_income_total, 'NaN') AS annuity_income_perc,
       nullif(annuity / amt_credit, 'NaN') AS ann_credit_ratio,
       nullif(amt_credit / annuity, 'NaN') AS annuity_length,
       nullif(amt_credit / annuity / days_employed, 'NaN') AS annuity_employed_ratio,
       amt_credit * days_birth AS birth_credit,
       annuity * days_birth AS birth_annuity
FROM filled
