SELECT name_housing_type,
       count(*) AS applicants,
       count(*) / sum(count(*)) OVER () AS share,
       name_housing_type IS NOT NULL AND count(*) = max(count(name_housing_type)) OVER () AS is_most_common
FROM application_train
GROUP BY name_housing_type
