WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
), earlier AS (
    SELECT sk_id_curr,
           avg(amt_credit) FILTER (NOT isnan(amt_credit)) AS amt_credit_y,
           avg(amt_annuity) FILTER (NOT isnan(amt_annuity)) AS amt_annuity_y,
           avg(amt_goods_price) FILTER (NOT isnan(amt_goods_price)) AS amt_goods_price_y
    FROM previous_application
    GROUP BY sk_id_curr
)
SELECT sk_id_curr, split,
       if(isnan(amt_credit), NULL, amt_credit) AS amt_credit_x,
       if(isnan(amt_annuity), NULL, amt_annuity) AS amt_annuity_x,
       if(isnan(amt_goods_price), NULL, amt_goods_price) AS amt_goods_price_x,
       amt_credit_y, amt_annuity_y, amt_goods_price_y
FROM applications LEFT JOIN earlier USING (sk_id_curr)
