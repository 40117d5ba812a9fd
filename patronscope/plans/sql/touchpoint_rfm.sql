-- RFM from purchase events: recency in whole days to the latest event, purchases, amount
WITH u AS (SELECT DISTINCT ON (touch_id) * FROM touchpoints),
as_of AS (SELECT max(event_time) AS t FROM touchpoints),
p AS (SELECT customer_id, max(event_time) AS last_p, count(*) AS frequency, coalesce(sum(amount), 0.0) AS monetary
      FROM u WHERE lower(trim(touch_type)) = 'purchase' AND customer_id IS NOT NULL GROUP BY 1),
base AS (SELECT customer_id, CAST(floor((epoch_us(as_of.t) - epoch_us(last_p)) / 86400000000) AS BIGINT) AS recency_days, frequency, monetary,
  CAST(floor((epoch_us(as_of.t) - epoch_us(last_p)) / 86400000000) AS DOUBLE) AS rv, CAST(frequency AS DOUBLE) AS fv, monetary AS mv FROM p, as_of),
ranked AS (SELECT *, count(*) OVER () AS n,
  row_number() OVER (ORDER BY rv, customer_id) AS rr, row_number() OVER (ORDER BY fv, customer_id) AS fr,
  row_number() OVER (ORDER BY mv, customer_id) AS mr FROM base),
q AS (SELECT *, CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((n - rr) * 5.0 / (n - 1)) AS INTEGER)) END AS r,
  CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((fr - 1) * 5.0 / (n - 1)) AS INTEGER)) END AS f,
  CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((mr - 1) * 5.0 / (n - 1)) AS INTEGER)) END AS m FROM ranked)
SELECT customer_id, recency_days, frequency, monetary, CAST(r AS INTEGER) AS r, CAST(f AS INTEGER) AS f, CAST(m AS INTEGER) AS m, concat(r, f, m) AS rfm_code,
  CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN f >= 4 AND m >= 3 THEN 'Loyal Customers'
       WHEN r >= 4 AND f >= 3 THEN 'Potential Loyalists' WHEN r >= 4 AND f <= 2 THEN 'New Customers'
       WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'Cannot Lose Them' WHEN r <= 2 AND m >= 3 THEN 'At Risk'
       WHEN r <= 2 AND f <= 2 THEN 'Lost' WHEN r = 3 THEN 'Need Attention' ELSE 'Promising' END AS rfm_persona
FROM q
