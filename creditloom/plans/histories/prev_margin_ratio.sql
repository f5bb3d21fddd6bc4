WITH totals AS (
    SELECT sk_id_curr,
           sum(if(NOT isnan(amt_credit), amt_credit, 0)) + sum(if(NOT isnan(amt_annuity), amt_annuity, 0)) AS owed,
           sum(if(NOT isnan(amt_goods_price), amt_goods_price, 0)) AS goods
    FROM previous_application
    WHERE sk_id_curr IS NOT NULL
    GROUP BY sk_id_curr
)
SELECT sk_id_curr, nullif((owed - goods) / owed, 'NaN') AS debt_income_ratio FROM totals
