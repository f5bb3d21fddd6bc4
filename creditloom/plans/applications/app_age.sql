WITH applications AS (
    SELECT split, COLUMNS('^(sk|target|name|code)'),
           if(isnan(COLUMNS('^(amt|cnt|days|def|ext|flag|obs|own)_')), NULL,
               COLUMNS('^(amt|cnt|days|def|ext|flag|obs|own)_'))
    FROM (SELECT 'train' AS split, * FROM application_train
          UNION ALL BY NAME
          SELECT 'test' AS split, * FROM application_test)
)
SELECT split, sk_id_curr,
       abs(days_birth) // 365 AS age,
       (age BETWEEN 0 AND 25)::INT AS age_0_25,
       (age BETWEEN 25 AND 35)::INT AS age_25_35,
       (age BETWEEN 35 AND 50)::INT AS age_35_50,
       (age BETWEEN 50 AND 70)::INT AS age_50_70,
       nullif(own_car_age / age, 'NaN') AS car_age_ratio
FROM applications
