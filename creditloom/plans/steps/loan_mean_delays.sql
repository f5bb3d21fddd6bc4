SELECT sk_id_prev, avg(sk_dpd) AS sk_dpd, avg(sk_dpd_def) AS sk_dpd_def FROM pos_cash_balance GROUP BY sk_id_prev
