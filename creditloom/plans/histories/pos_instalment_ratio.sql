SELECT sk_id_curr,
       nullif(sum(if(NOT isnan(cnt_instalment), cnt_instalment, 0))
              / sum(if(NOT isnan(cnt_instalment_future), cnt_instalment_future, 0)), 'NaN') AS ratio_pay_topay
FROM pos_cash_balance
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
