WITH winners AS (
    SELECT *
    FROM bureau_updates
    QUALIFY row_number() OVER (PARTITION BY sk_id_bureau ORDER BY reported_at DESC NULLS LAST, update_id DESC) = 1
), merged AS (
    SELECT *, CASE WHEN sk_id_bureau IN (SELECT sk_id_bureau FROM bureau) THEN 'updated' ELSE 'inserted' END
               AS change_kind
    FROM winners
    UNION ALL BY NAME
    SELECT *, 'kept' AS change_kind FROM bureau ANTI JOIN winners USING (sk_id_bureau)
)
SELECT sk_id_bureau, sk_id_curr, credit_active, credit_currency, credit_type, days_credit,
       if(isnan(days_credit_enddate), NULL, days_credit_enddate) AS days_credit_enddate,
       if(isnan(amt_credit_sum), NULL, amt_credit_sum) AS amt_credit_sum,
       if(isnan(amt_credit_sum_debt), NULL, amt_credit_sum_debt) AS amt_credit_sum_debt,
       if(isnan(cnt_credit_prolong), NULL, cnt_credit_prolong) AS cnt_credit_prolong,
       update_id, change_kind
FROM merged
