SELECT target,
       abs(days_birth) // 365 // 5 * 5 AS bin_start,
       count(*) AS applicants,
       count(*) / sum(count(*)) OVER (PARTITION BY target) AS share,
       count(*) = max(count(*)) OVER (PARTITION BY target) AS is_peak
FROM application_train
GROUP BY target, bin_start
