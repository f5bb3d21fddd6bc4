SELECT CASE WHEN fold = 1 THEN 'valid' ELSE 'train' END AS role, sk_id_curr, target, fold
FROM (SELECT *, (('0x' || md5('546789:' || sk_id_curr)[:8])::BIGINT % 5 + 1)::INT AS fold FROM application_train)
