WITH conduct AS (
    SELECT sk_id_curr, count(*) AS dated, count(*) FILTER (days_entry_payment > days_instalment) AS late
    FROM installments_payments
    WHERE NOT isnan(days_instalment) AND NOT isnan(days_entry_payment)
    GROUP BY sk_id_curr
)
SELECT coalesce(ceil(10 * late / dated), -1)::INT AS late_band,
       count(*) AS applicants,
       sum(target)::BIGINT AS defaults,
       coalesce(sum(dated), 0)::BIGINT AS payment_rows,
       avg(target) AS default_rate
FROM application_train LEFT JOIN conduct USING (sk_id_curr)
GROUP BY late_band
