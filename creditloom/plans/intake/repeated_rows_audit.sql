WITH history AS (
    SELECT 'bureau_balance' AS table_name, [sk_id_bureau, months_balance] AS natural_key,
           []::BIGINT[] AS integers, []::DOUBLE[] AS doubles, [status] AS texts
    FROM bureau_balance
    UNION ALL
    SELECT 'previous_application', [sk_id_prev], [sk_id_curr, days_decision],
           [amt_application, amt_credit, amt_annuity, amt_goods_price, nflag_insured_on_approval],
           [name_contract_type, name_contract_status, name_portfolio, name_yield_group, product_combination,
               channel_type]
    FROM previous_application
    UNION ALL
    SELECT 'pos_cash_balance', [sk_id_prev, months_balance], [sk_id_curr, sk_dpd, sk_dpd_def],
           [cnt_instalment, cnt_instalment_future], [name_contract_status]
    FROM pos_cash_balance
    UNION ALL
    SELECT 'credit_card_balance', [sk_id_prev, months_balance], [sk_id_curr, sk_dpd],
           [amt_balance, amt_drawings_atm_current, amt_drawings_current, amt_inst_min_regularity, amt_payment_current,
            cnt_instalment_mature_cum], [name_contract_status]
    FROM credit_card_balance
    UNION ALL
    SELECT 'installments_payments', [sk_id_prev, num_instalment_number], [sk_id_curr],
           [days_instalment, days_entry_payment, amt_instalment, amt_payment], []
    FROM installments_payments
), per_key AS (
    SELECT table_name, count(*) AS copies,
           count(DISTINCT (integers, [if(isnan(d), NULL, d) FOR d IN doubles], texts)) AS variants
    FROM history
    GROUP BY table_name, natural_key
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(variants), 0)::BIGINT AS distinct_rows,
       count(variants) AS distinct_keys,
       count(*) FILTER (variants > 1) AS conflicting_keys
FROM (SELECT unnest(['bureau_balance', 'previous_application', 'pos_cash_balance', 'credit_card_balance',
                     'installments_payments']) AS table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
