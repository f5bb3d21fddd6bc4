WITH applications AS (
    SELECT split, COLUMNS('^(sk|target|name|code)'),
           if(isnan(COLUMNS('^(amt|cnt|days|def|ext|flag|obs|own)_')), NULL,
               COLUMNS('^(amt|cnt|days|def|ext|flag|obs|own)_'))
    FROM (SELECT 'train' AS split, * FROM application_train
          UNION ALL BY NAME
          SELECT 'test' AS split, * FROM application_test)
)
SELECT split, sk_id_curr,
       amt_credit * days_employed AS credit_employ_pdt,
       nullif(amt_credit / days_employed, 'NaN') AS ratio_of_credit_employment,
       nullif(days_employed / days_birth, 'NaN') AS days_employed_perc,
       nullif(1 - days_employed / days_birth, 'NaN') AS days_unemployed_perc,
       days_birth - days_employed AS days_unemployed
FROM applications
