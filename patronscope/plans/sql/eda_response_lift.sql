-- segment response rate (4 decimals) and lift (2 decimals)
WITH d AS (SELECT DISTINCT * FROM shopper_profiles),
cur AS (SELECT * FROM (SELECT d.*, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, full_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST, city DESC NULLS LAST, region DESC NULLS LAST, postcode DESC NULLS LAST, country DESC NULLS LAST, income_band DESC NULLS LAST, tier_level DESC NULLS LAST, signup_date DESC NULLS LAST, total_spend DESC NULLS LAST, orders_12m DESC NULLS LAST, days_since_last_order DESC NULLS LAST, refund_count DESC NULLS LAST, session_count DESC NULLS LAST, clicks DESC NULLS LAST, page_views DESC NULLS LAST, email_open_rate DESC NULLS LAST, cart_abandon_rate DESC NULLS LAST, loyalty_points DESC NULLS LAST, complaint_count DESC NULLS LAST, satisfaction_score DESC NULLS LAST, price_sensitivity DESC NULLS LAST, acquisition_channel DESC NULLS LAST, campaign_code DESC NULLS LAST, campaign_cost DESC NULLS LAST, marketing_opt_in DESC NULLS LAST, legacy_segment_code DESC NULLS LAST, feedback_text DESC NULLS LAST, responded DESC NULLS LAST) rn FROM d) WHERE rn = 1),
s AS (SELECT *, coalesce(CASE WHEN trim(tier_level) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE trim(tier_level) END, 'Unknown') AS segment,
             CASE lower(trim(responded)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS response FROM cur),
o AS (SELECT avg(response) AS overall FROM s)
SELECT segment, round(avg(response), 4) AS response_rate, round(avg(response) / any_value(o.overall), 2) AS lift
FROM s, o WHERE o.overall IS NOT NULL AND o.overall <> 0 GROUP BY segment
