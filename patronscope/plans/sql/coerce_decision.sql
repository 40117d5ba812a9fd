-- share of rows (after duplicate removal) whose text parses as a number, and the coercion decision
WITH d AS (SELECT DISTINCT CASE WHEN trim(customer_id) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE customer_id END AS customer_id, CASE WHEN trim(full_name) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE full_name END AS full_name, CASE WHEN trim(email) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE email END AS email, CASE WHEN trim(phone) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE phone END AS phone, CASE WHEN trim(gender) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE gender END AS gender, CASE WHEN trim(age) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE age END AS age, CASE WHEN trim(city) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE city END AS city, CASE WHEN trim(region) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE region END AS region, CASE WHEN trim(postcode) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE postcode END AS postcode, CASE WHEN trim(country) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE country END AS country, CASE WHEN trim(income_band) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE income_band END AS income_band, CASE WHEN trim(tier_level) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE tier_level END AS tier_level, CASE WHEN trim(signup_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE signup_date END AS signup_date, CASE WHEN trim(total_spend) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE total_spend END AS total_spend, orders_12m AS orders_12m, days_since_last_order AS days_since_last_order, refund_count AS refund_count, session_count AS session_count, clicks AS clicks, page_views AS page_views, CASE WHEN trim(email_open_rate) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE email_open_rate END AS email_open_rate, CASE WHEN trim(cart_abandon_rate) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE cart_abandon_rate END AS cart_abandon_rate, loyalty_points AS loyalty_points, complaint_count AS complaint_count, satisfaction_score AS satisfaction_score, CASE WHEN trim(price_sensitivity) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE price_sensitivity END AS price_sensitivity, CASE WHEN trim(acquisition_channel) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE acquisition_channel END AS acquisition_channel, CASE WHEN trim(campaign_code) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE campaign_code END AS campaign_code, campaign_cost AS campaign_cost, CASE WHEN trim(marketing_opt_in) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE marketing_opt_in END AS marketing_opt_in, CASE WHEN trim(legacy_segment_code) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE legacy_segment_code END AS legacy_segment_code, CASE WHEN trim(feedback_text) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE feedback_text END AS feedback_text, CASE WHEN trim(responded) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE responded END AS responded, updated_at AS updated_at FROM shopper_profiles),
x AS (SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NOT NULL AND (regexp_matches(regexp_replace(trim(customer_id), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(customer_id), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'full_name' AS column_name, count(*) FILTER (WHERE full_name IS NOT NULL AND (regexp_matches(regexp_replace(trim(full_name), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(full_name), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'email' AS column_name, count(*) FILTER (WHERE email IS NOT NULL AND (regexp_matches(regexp_replace(trim(email), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(email), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'phone' AS column_name, count(*) FILTER (WHERE phone IS NOT NULL AND (regexp_matches(regexp_replace(trim(phone), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(phone), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NOT NULL AND (regexp_matches(regexp_replace(trim(gender), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(gender), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NOT NULL AND (regexp_matches(regexp_replace(trim(age), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(age), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NOT NULL AND (regexp_matches(regexp_replace(trim(city), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(city), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'region' AS column_name, count(*) FILTER (WHERE region IS NOT NULL AND (regexp_matches(regexp_replace(trim(region), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(region), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'postcode' AS column_name, count(*) FILTER (WHERE postcode IS NOT NULL AND (regexp_matches(regexp_replace(trim(postcode), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(postcode), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'country' AS column_name, count(*) FILTER (WHERE country IS NOT NULL AND (regexp_matches(regexp_replace(trim(country), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(country), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'income_band' AS column_name, count(*) FILTER (WHERE income_band IS NOT NULL AND (regexp_matches(regexp_replace(trim(income_band), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(income_band), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'tier_level' AS column_name, count(*) FILTER (WHERE tier_level IS NOT NULL AND (regexp_matches(regexp_replace(trim(tier_level), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(tier_level), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'signup_date' AS column_name, count(*) FILTER (WHERE signup_date IS NOT NULL AND (regexp_matches(regexp_replace(trim(signup_date), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(signup_date), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'total_spend' AS column_name, count(*) FILTER (WHERE total_spend IS NOT NULL AND (regexp_matches(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'email_open_rate' AS column_name, count(*) FILTER (WHERE email_open_rate IS NOT NULL AND (regexp_matches(regexp_replace(trim(email_open_rate), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(email_open_rate), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'cart_abandon_rate' AS column_name, count(*) FILTER (WHERE cart_abandon_rate IS NOT NULL AND (regexp_matches(regexp_replace(trim(cart_abandon_rate), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(cart_abandon_rate), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'price_sensitivity' AS column_name, count(*) FILTER (WHERE price_sensitivity IS NOT NULL AND (regexp_matches(regexp_replace(trim(price_sensitivity), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(price_sensitivity), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'acquisition_channel' AS column_name, count(*) FILTER (WHERE acquisition_channel IS NOT NULL AND (regexp_matches(regexp_replace(trim(acquisition_channel), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(acquisition_channel), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'campaign_code' AS column_name, count(*) FILTER (WHERE campaign_code IS NOT NULL AND (regexp_matches(regexp_replace(trim(campaign_code), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(campaign_code), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'marketing_opt_in' AS column_name, count(*) FILTER (WHERE marketing_opt_in IS NOT NULL AND (regexp_matches(regexp_replace(trim(marketing_opt_in), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(marketing_opt_in), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'legacy_segment_code' AS column_name, count(*) FILTER (WHERE legacy_segment_code IS NOT NULL AND (regexp_matches(regexp_replace(trim(legacy_segment_code), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(legacy_segment_code), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'feedback_text' AS column_name, count(*) FILTER (WHERE feedback_text IS NOT NULL AND (regexp_matches(regexp_replace(trim(feedback_text), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(feedback_text), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d
UNION ALL SELECT 'responded' AS column_name, count(*) FILTER (WHERE responded IS NOT NULL AND (regexp_matches(regexp_replace(trim(responded), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower(regexp_replace(trim(responded), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$'))) / count(*) AS r FROM d)
SELECT column_name, round(r, 4) AS parse_rate, r >= 0.8 AS coerced FROM x
