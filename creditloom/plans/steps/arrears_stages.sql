SELECT sk_id_prev, months_balance, sk_dpd,
       coalesce(sk_dpd >= 1, false)::INT AS overdue,
       coalesce(sk_dpd >= 30, false)::INT AS in_collection,
       coalesce(sk_dpd >= 90, false)::INT AS in_default
FROM pos_cash_balance
