-- distinct customers per funnel stage and step conversion
WITH t AS (SELECT DISTINCT customer_id, lower(trim(touch_type)) AS tt FROM touchpoints WHERE customer_id IS NOT NULL),
s(stage_no, stage) AS (VALUES (1, 'awareness'), (2, 'engagement'), (3, 'intent'), (4, 'checkout'), (5, 'purchase')),
m AS (SELECT DISTINCT CASE WHEN tt = 'impression' THEN 1 WHEN tt IN ('page_view', 'click', 'session_start') THEN 2
                    WHEN tt = 'add_to_cart' THEN 3 WHEN tt = 'checkout' THEN 4 WHEN tt = 'purchase' THEN 5 END AS stage_no, customer_id FROM t),
c AS (SELECT s.stage_no, s.stage, count(m.customer_id) AS n_customers FROM s LEFT JOIN m USING (stage_no) GROUP BY ALL)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, n_customers,
  CASE WHEN lag(n_customers) OVER (ORDER BY stage_no) > 0 THEN round(n_customers / lag(n_customers) OVER (ORDER BY stage_no), 4) END AS step_rate
FROM c
