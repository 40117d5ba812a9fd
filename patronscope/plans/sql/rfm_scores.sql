-- RFM quintiles (rank-based, ties by customer_id), code and persona of current customers
WITH d AS (SELECT DISTINCT * FROM shopper_profiles),
cur AS (SELECT * FROM (SELECT d.*, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, full_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST, city DESC NULLS LAST, region DESC NULLS LAST, postcode DESC NULLS LAST, country DESC NULLS LAST, income_band DESC NULLS LAST, tier_level DESC NULLS LAST, signup_date DESC NULLS LAST, total_spend DESC NULLS LAST, orders_12m DESC NULLS LAST, days_since_last_order DESC NULLS LAST, refund_count DESC NULLS LAST, session_count DESC NULLS LAST, clicks DESC NULLS LAST, page_views DESC NULLS LAST, email_open_rate DESC NULLS LAST, cart_abandon_rate DESC NULLS LAST, loyalty_points DESC NULLS LAST, complaint_count DESC NULLS LAST, satisfaction_score DESC NULLS LAST, price_sensitivity DESC NULLS LAST, acquisition_channel DESC NULLS LAST, campaign_code DESC NULLS LAST, campaign_cost DESC NULLS LAST, marketing_opt_in DESC NULLS LAST, legacy_segment_code DESC NULLS LAST, feedback_text DESC NULLS LAST, responded DESC NULLS LAST) rn FROM d) WHERE rn = 1),
base AS (SELECT customer_id, CAST(days_since_last_order AS DOUBLE) AS rv, CAST(orders_12m AS DOUBLE) AS fv, ((CASE WHEN regexp_matches(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g') AS DOUBLE) WHEN regexp_matches(lower(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$') THEN CASE WHEN starts_with(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END) / CASE WHEN ends_with(trim(total_spend), '%') THEN 100.0 ELSE 1.0 END) AS mv FROM cur
         WHERE days_since_last_order IS NOT NULL AND orders_12m IS NOT NULL AND ((CASE WHEN regexp_matches(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g') AS DOUBLE) WHEN regexp_matches(lower(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$') THEN CASE WHEN starts_with(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END) / CASE WHEN ends_with(trim(total_spend), '%') THEN 100.0 ELSE 1.0 END) IS NOT NULL),
ranked AS (SELECT *, count(*) OVER () AS n,
  row_number() OVER (ORDER BY rv, customer_id) AS rr, row_number() OVER (ORDER BY fv, customer_id) AS fr,
  row_number() OVER (ORDER BY mv, customer_id) AS mr FROM base),
q AS (SELECT *, CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((n - rr) * 5.0 / (n - 1)) AS INTEGER)) END AS r,
  CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((fr - 1) * 5.0 / (n - 1)) AS INTEGER)) END AS f,
  CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((mr - 1) * 5.0 / (n - 1)) AS INTEGER)) END AS m FROM ranked)
SELECT customer_id, CAST(r AS INTEGER) AS r, CAST(f AS INTEGER) AS f, CAST(m AS INTEGER) AS m, concat(r, f, m) AS rfm_code,
  CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN f >= 4 AND m >= 3 THEN 'Loyal Customers'
       WHEN r >= 4 AND f >= 3 THEN 'Potential Loyalists' WHEN r >= 4 AND f <= 2 THEN 'New Customers'
       WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'Cannot Lose Them' WHEN r <= 2 AND m >= 3 THEN 'At Risk'
       WHEN r <= 2 AND f <= 2 THEN 'Lost' WHEN r = 3 THEN 'Need Attention' ELSE 'Promising' END AS rfm_persona
FROM q
