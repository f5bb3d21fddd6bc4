WITH monthly AS (
    SELECT sk_id_bureau, avg(months_balance) AS mean_month, count(months_balance) AS months
    FROM bureau_balance
    GROUP BY sk_id_bureau
), loans AS (
    SELECT *, lag(days_credit) OVER (PARTITION BY sk_id_curr ORDER BY days_credit DESC NULLS LAST) - days_credit AS gap
    FROM bureau LEFT JOIN monthly USING (sk_id_bureau)
    WHERE sk_id_curr IS NOT NULL
)
SELECT sk_id_curr,
       count(*) AS loan_count,
       avg(days_credit) AS days_credit,
       avg(days_credit_enddate) FILTER (NOT isnan(days_credit_enddate)) AS days_credit_enddate,
       avg(if(NOT isnan(amt_credit_sum), amt_credit_sum, 0)) AS amt_credit_sum,
       avg(if(NOT isnan(amt_credit_sum_debt), amt_credit_sum_debt, 0)) AS amt_credit_sum_debt,
       avg(if(NOT isnan(cnt_credit_prolong), cnt_credit_prolong, 0)) AS cnt_credit_prolong,
       avg(coalesce(gap, 0)) AS days_diff,
       avg(CASE WHEN days_credit_enddate < 0 AND NOT isnan(days_credit_enddate) THEN 0 ELSE 1 END)
           AS credit_enddate_percentage,
       nullif(sum(if(NOT isnan(amt_credit_sum_debt), amt_credit_sum_debt, 0))
              / sum(if(NOT isnan(amt_credit_sum), amt_credit_sum, 0)), 'NaN') AS debt_credit_ratio,
       avg(if(NOT isnan(cnt_credit_prolong), cnt_credit_prolong, 0)) AS avg_creditdays_prolonged,
       avg(mean_month) AS avg_buro_months_balance,
       avg(months) AS avg_buro_buro_count
FROM loans
GROUP BY sk_id_curr
