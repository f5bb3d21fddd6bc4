WITH applications AS (
    SELECT split, COLUMNS('^(sk|target|name|code)'),
           if(isnan(COLUMNS('^(amt|cnt|days|def|ext|flag|obs|own)_')), NULL,
               COLUMNS('^(amt|cnt|days|def|ext|flag|obs|own)_'))
    FROM (SELECT 'train' AS split, * FROM application_train
          UNION ALL BY NAME
          SELECT 'test' AS split, * FROM application_test)
)
SELECT split, sk_id_curr,
       nullif(amt_income_total / cnt_fam_members, 'NaN') AS income_per_person,
       nullif(cnt_children / cnt_fam_members, 'NaN') AS child_ratio,
       nullif(cnt_children / cnt_fam_members, 'NaN') AS children_ratio
FROM applications
