SELECT sk_id_curr,
       coalesce(amt_annuity, median(amt_annuity) OVER employer) AS amt_annuity,
       coalesce(amt_goods_price, median(amt_goods_price) OVER employer) AS amt_goods_price
FROM (SELECT sk_id_curr, organization_type, if(isnan(COLUMNS('^amt_')), NULL, COLUMNS('^amt_')) FROM application_train)
WINDOW employer AS (PARTITION BY organization_type)
