-- purchase revenue per catalogue campaign: first touch, last touch and equal shares over all touches up to the purchase
WITH u AS (SELECT DISTINCT ON (touch_id) * FROM touchpoints),
bought AS (SELECT touch_id, customer_id, event_time, coalesce(amount, 0) AS amount FROM u WHERE lower(trim(touch_type)) = 'purchase'),
reached AS (SELECT u.* FROM u JOIN campaign_catalog USING (campaign_code)),
path AS (SELECT b.touch_id AS purchase, b.amount, r.campaign_code, r.event_time, r.touch_id
         FROM bought b JOIN reached r ON (r.customer_id = b.customer_id AND r.event_time <= b.event_time) OR (b.customer_id IS NULL AND r.touch_id = b.touch_id)),
ends AS (SELECT purchase, arg_min(campaign_code, (event_time, touch_id)) AS first, arg_max(campaign_code, (event_time, touch_id)) AS last,
                count(DISTINCT campaign_code) AS n FROM path GROUP BY 1),
credit AS (SELECT DISTINCT p.purchase, p.campaign_code, p.amount, e.first, e.last, e.n FROM path p JOIN ends e USING (purchase)
           UNION ALL SELECT touch_id, NULL, amount, NULL, NULL, 1 FROM bought WHERE touch_id NOT IN (SELECT purchase FROM path)),
summed AS (SELECT campaign_code, count(*) AS n_purchases,
                  sum(CASE WHEN campaign_code IS NOT DISTINCT FROM first THEN amount ELSE 0 END) AS first_touch_revenue,
                  sum(CASE WHEN campaign_code IS NOT DISTINCT FROM last THEN amount ELSE 0 END) AS last_touch_revenue,
                  sum(amount / n) AS shared_revenue FROM credit GROUP BY 1)
SELECT c.campaign_code, coalesce(n_purchases, 0) AS n_purchases, coalesce(first_touch_revenue, 0) AS first_touch_revenue,
       coalesce(last_touch_revenue, 0) AS last_touch_revenue, coalesce(shared_revenue, 0) AS shared_revenue
FROM (SELECT campaign_code FROM campaign_catalog UNION ALL SELECT NULL) c LEFT JOIN summed s ON c.campaign_code IS NOT DISTINCT FROM s.campaign_code
