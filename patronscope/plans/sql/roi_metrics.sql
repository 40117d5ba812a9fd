-- average value, response rate and cost-based return proxy of current customers
WITH d AS (SELECT DISTINCT * FROM shopper_profiles),
cur AS (SELECT * FROM (SELECT d.*, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, full_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST, city DESC NULLS LAST, region DESC NULLS LAST, postcode DESC NULLS LAST, country DESC NULLS LAST, income_band DESC NULLS LAST, tier_level DESC NULLS LAST, signup_date DESC NULLS LAST, total_spend DESC NULLS LAST, orders_12m DESC NULLS LAST, days_since_last_order DESC NULLS LAST, refund_count DESC NULLS LAST, session_count DESC NULLS LAST, clicks DESC NULLS LAST, page_views DESC NULLS LAST, email_open_rate DESC NULLS LAST, cart_abandon_rate DESC NULLS LAST, loyalty_points DESC NULLS LAST, complaint_count DESC NULLS LAST, satisfaction_score DESC NULLS LAST, price_sensitivity DESC NULLS LAST, acquisition_channel DESC NULLS LAST, campaign_code DESC NULLS LAST, campaign_cost DESC NULLS LAST, marketing_opt_in DESC NULLS LAST, legacy_segment_code DESC NULLS LAST, feedback_text DESC NULLS LAST, responded DESC NULLS LAST) rn FROM d) WHERE rn = 1),
v AS (SELECT ((CASE WHEN regexp_matches(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g') AS DOUBLE) WHEN regexp_matches(lower(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$') THEN CASE WHEN starts_with(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END) / CASE WHEN ends_with(trim(total_spend), '%') THEN 100.0 ELSE 1.0 END) AS value, CASE lower(trim(responded)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS response, campaign_cost AS cost FROM cur)
SELECT 'average_value_per_customer' AS metric, round(avg(value), 2) AS value FROM v
UNION ALL SELECT 'response_rate', round(avg(response), 4) FROM v
UNION ALL SELECT 'roi_proxy', round(avg((value - cost) / cost) FILTER (WHERE value IS NOT NULL AND cost IS NOT NULL AND cost <> 0), 4) FROM v
