SELECT organization_type,
       count(*) AS applicants,
       count(*) / sum(count(*)) OVER () AS share,
       organization_type IS NOT NULL AND count(*) = max(count(organization_type)) OVER () AS is_most_common
FROM application_train
GROUP BY organization_type
