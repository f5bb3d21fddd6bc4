WITH loans AS (
    SELECT sk_id_curr, count(*) FILTER (sk_dpd IS DISTINCT FROM 0) AS overdue
    FROM pos_cash_balance
    GROUP BY sk_id_curr, sk_id_prev
)
SELECT sk_id_curr,
       count(*) AS row_count,
       avg(months_balance) AS months_balance,
       avg(cnt_instalment) FILTER (NOT isnan(cnt_instalment)) AS cnt_instalment,
       avg(cnt_instalment_future) FILTER (NOT isnan(cnt_instalment_future)) AS cnt_instalment_future,
       avg(sk_dpd) AS sk_dpd,
       avg(sk_dpd_def) AS sk_dpd_def,
       nullif(sum(if(NOT isnan(cnt_instalment), cnt_instalment, 0))
              / sum(if(NOT isnan(cnt_instalment_future), cnt_instalment_future, 0)), 'NaN') AS ratio_pay_topay,
       (SELECT avg(overdue) FROM loans WHERE loans.sk_id_curr = pos_cash_balance.sk_id_curr) AS dpd_count,
       avg(sk_dpd) AS avg_dpd,
       avg(sk_dpd_def) AS avg_dpd_def
FROM pos_cash_balance
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
