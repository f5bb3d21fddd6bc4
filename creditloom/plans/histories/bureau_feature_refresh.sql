WITH winners AS (
    SELECT *
    FROM bureau_updates
    QUALIFY row_number() OVER (PARTITION BY sk_id_bureau ORDER BY reported_at DESC NULLS LAST, update_id DESC) = 1
), loans AS (
    SELECT * FROM winners
    UNION ALL BY NAME
    SELECT * FROM bureau ANTI JOIN winners USING (sk_id_bureau)
), touched AS (
    SELECT sk_id_curr FROM winners
    UNION
    SELECT sk_id_curr FROM bureau SEMI JOIN winners USING (sk_id_bureau)
)
SELECT sk_id_curr,
       count(*) AS loan_count,
       nullif(sum(if(NOT isnan(amt_credit_sum_debt), amt_credit_sum_debt, 0))
              / sum(if(NOT isnan(amt_credit_sum), amt_credit_sum, 0)), 'NaN') AS debt_credit_ratio,
       avg(CASE WHEN days_credit_enddate < 0 AND NOT isnan(days_credit_enddate) THEN 0 ELSE 1 END)
           AS credit_enddate_percentage,
       avg(if(NOT isnan(cnt_credit_prolong), cnt_credit_prolong, 0)) AS avg_creditdays_prolonged,
       coalesce(max(days_credit) - min(days_credit), 0) / count(*) AS days_diff,
       coalesce(sk_id_curr IN (SELECT sk_id_curr FROM touched), false) AS refreshed
FROM loans
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
