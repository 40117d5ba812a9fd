-- per catalogue campaign: contacts, cost, attributed revenue, return on cost
WITH u AS (SELECT DISTINCT ON (touch_id) * FROM touchpoints),
contacts AS (SELECT campaign_code, count(DISTINCT customer_id) AS contacts FROM touchpoints WHERE campaign_code IS NOT NULL GROUP BY 1),
rev AS (SELECT campaign_code, sum(amount) AS revenue FROM u WHERE lower(trim(touch_type)) IN ('purchase', 'refund') AND campaign_code IS NOT NULL GROUP BY 1),
j AS (SELECT c.campaign_code, c.channel, coalesce(k.contacts, 0) AS contacts, coalesce(k.contacts, 0) * c.cost_per_contact AS cost,
             coalesce(r.revenue, 0.0) AS revenue
      FROM campaign_catalog c LEFT JOIN contacts k USING (campaign_code) LEFT JOIN rev r USING (campaign_code))
SELECT *, CASE WHEN cost IS NOT NULL AND cost <> 0 THEN round((revenue - cost) / cost, 4) END AS roi FROM j
