-- per session: span, distinct touches, smallest customer, purchase flag
SELECT session_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(DISTINCT touch_id) AS n_touches,
  min(customer_id) AS customer_id, bool_or(lower(trim(touch_type)) = 'purchase') AS has_purchase
FROM touchpoints WHERE session_id IS NOT NULL GROUP BY session_id
