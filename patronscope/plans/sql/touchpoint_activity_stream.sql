-- per-customer activity totals over distinct touches
WITH u AS (SELECT DISTINCT ON (touch_id) *, lower(trim(touch_type)) AS tt FROM touchpoints WHERE customer_id IS NOT NULL)
SELECT customer_id,
  count(*) AS n_touches,
  count(*) FILTER (WHERE tt = 'page_view') AS n_page_views,
  count(*) FILTER (WHERE tt = 'click') AS n_clicks,
  count(*) FILTER (WHERE tt = 'purchase') AS n_purchases,
  sum(amount) FILTER (WHERE tt = 'purchase') AS purchase_amount,
  sum(amount) FILTER (WHERE tt = 'refund') AS refund_amount,
  min(event_time) AS first_event_time,
  max(event_time) AS last_event_time
FROM u GROUP BY customer_id
