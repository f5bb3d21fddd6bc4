WITH cards AS (
    SELECT sk_id_curr,
           coalesce(max(if(isnan(cnt_instalment_mature_cum), NULL, cnt_instalment_mature_cum)), 0) AS paid,
           count(*) FILTER (sk_dpd IS DISTINCT FROM 0) AS overdue
    FROM credit_card_balance
    GROUP BY sk_id_curr, sk_id_prev
), holders AS (
    SELECT sk_id_curr, trunc(sum(paid) / count(*))::BIGINT AS paid_per_card, avg(overdue) AS overdue_per_card
    FROM cards
    GROUP BY sk_id_curr
)
SELECT sk_id_curr,
       count(*) AS cc_bal_row_count,
       avg(months_balance) AS cc_bal_months_balance,
       avg(amt_balance) FILTER (NOT isnan(amt_balance)) AS cc_bal_amt_balance,
       avg(amt_drawings_atm_current) FILTER (NOT isnan(amt_drawings_atm_current)) AS cc_bal_amt_drawings_atm_current,
       avg(amt_drawings_current) FILTER (NOT isnan(amt_drawings_current)) AS cc_bal_amt_drawings_current,
       avg(amt_inst_min_regularity) FILTER (NOT isnan(amt_inst_min_regularity)) AS cc_bal_amt_inst_min_regularity,
       avg(amt_payment_current) FILTER (NOT isnan(amt_payment_current)) AS cc_bal_amt_payment_current,
       avg(cnt_instalment_mature_cum) FILTER (NOT isnan(cnt_instalment_mature_cum)) AS cc_bal_cnt_instalment_mature_cum,
       avg(sk_dpd) AS cc_bal_sk_dpd,
       max(paid_per_card) AS cc_bal_installments_per_loan,
       max(overdue_per_card) AS cc_bal_dpd_count,
       avg(sk_dpd) AS cc_bal_avg_dpd,
       100 * count(*) FILTER (amt_payment_current < amt_inst_min_regularity AND NOT isnan(amt_inst_min_regularity))
           / count(*) AS cc_bal_percentage_missed_payments,
       nullif(100 * sum(if(NOT isnan(amt_drawings_atm_current), amt_drawings_atm_current, 0))
              / sum(if(NOT isnan(amt_drawings_current), amt_drawings_current, 0)), 'NaN') AS cc_bal_cash_card_ratio
FROM credit_card_balance JOIN holders USING (sk_id_curr)
GROUP BY sk_id_curr
