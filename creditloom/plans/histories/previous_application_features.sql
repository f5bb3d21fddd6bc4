WITH totals AS (
    SELECT sk_id_curr,
           sum(if(NOT isnan(amt_credit), amt_credit, 0)) AS credit,
           sum(if(NOT isnan(amt_application), amt_application, 0)) AS asked,
           sum(if(NOT isnan(amt_annuity), amt_annuity, 0)) AS annuity,
           sum(if(NOT isnan(amt_goods_price), amt_goods_price, 0)) AS goods
    FROM previous_application
    GROUP BY sk_id_curr
)
SELECT sk_id_curr,
       count(*) AS row_count,
       avg(amt_application) FILTER (NOT isnan(amt_application)) AS amt_application,
       avg(amt_credit) FILTER (NOT isnan(amt_credit)) AS amt_credit,
       avg(amt_annuity) FILTER (NOT isnan(amt_annuity)) AS amt_annuity,
       avg(amt_goods_price) FILTER (NOT isnan(amt_goods_price)) AS amt_goods_price,
       avg(if(NOT isnan(nflag_insured_on_approval), nflag_insured_on_approval, 0)) AS nflag_insured_on_approval,
       avg(days_decision) AS days_decision,
       max(credit - asked) AS diff_credit_applied,
       max(credit - annuity) AS diff_credit_annuity,
       max(nullif((credit + annuity - goods) / (credit + annuity), 'NaN')) AS debt_income_ratio,
       count(DISTINCT name_contract_type) AS loan_type,
       count(DISTINCT name_contract_status) AS status_kinds,
       count(DISTINCT name_portfolio) AS loan_for_kinds,
       count(DISTINCT if(NOT isnan(nflag_insured_on_approval), nflag_insured_on_approval, 0)) AS insured_kinds,
       count(DISTINCT name_yield_group) AS int_group,
       count(DISTINCT product_combination) AS combination_count,
       count(DISTINCT channel_type) AS channel_kinds
FROM previous_application JOIN totals USING (sk_id_curr)
GROUP BY sk_id_curr
