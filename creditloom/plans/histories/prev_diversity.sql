SELECT sk_id_curr,
       count(DISTINCT name_contract_type) AS loan_type,
       count(DISTINCT name_contract_status) AS status_kinds,
       count(DISTINCT name_portfolio) AS loan_for_kinds,
       count(DISTINCT if(NOT isnan(nflag_insured_on_approval), nflag_insured_on_approval, 0)) AS insured_kinds,
       count(DISTINCT name_yield_group) AS int_group,
       count(DISTINCT product_combination) AS combination_count,
       count(DISTINCT channel_type) AS channel_kinds
FROM previous_application
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
